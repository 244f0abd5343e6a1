import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from flatledger.llm.hard_negatives import mine_hard_negatives
from flatledger.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    BandSearch,
    Points,
    cluster_by_angle,
)
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, label string, embedding array<double>"


def clipped_dot_product(left, right):
    return max(-HIGHEST, min(HIGHEST, sum(map(mul, left, right))))


def brute_force(rows, anchor_modulus):
    points = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor_label, anchor_vector in (
        point for point in points if point[0] % anchor_modulus == 0
    ):
        scored = (
            (clipped_dot_product(anchor_vector, vector), vec_id, label)
            for vec_id, label, vector in points
        )
        ranking = sorted(scored, key=lambda candidate: (-candidate[0], candidate[1]))
        positives = [
            (score, vec_id)
            for score, vec_id, label in ranking
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_score, positive_id in positives[:5]:
            negatives = [
                (s, k)
                for s, k, label in ranking
                if label != anchor_label
                and 30 * positive_score <= 100 * s <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(negatives[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def make_blobs(count, dim, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    return (centres + spread * rng.normal(size=(count, dim))) * rng.uniform(
        0.3, 1, (count, 1)
    )


def make_edge_case_rows():
    rows = [
        (vec_id, f"l{vec_id % 3}", vector)
        for vec_id, vector in enumerate(make_blobs(900, 6, 0.2).tolist())
    ]
    rows[::3] = [(vec_id, f"l{vec_id % 4}", rows[1][2]) for vec_id, _, _ in rows[::3]]
    vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [0.5] * 9,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [1e30],
    ]
    rows += [(1000 + 20 * i, "l1", vector) for i, vector in enumerate(vectors)]
    large_magnitudes = [
        (2000, "huge", 3e6),
        (2001, "huge", 3e6 - 0.3),
        (2002, "l0", 2e6 + 0.1),
    ]
    rows += [
        (vec_id, label, [x + 1 / 256, 1.0]) for vec_id, label, x in large_magnitudes
    ]
    rows += [
        (3000, "alone", [1.0] * 6),
        (-20, "apart", [1.0] * 6),
        (-21, "apart", [-1.0] * 6),
    ]
    return [*rows, rows[20], rows[41], (None, "l0", [1.0] * 6), (4000, None, [1.0] * 6)]


@pytest.mark.parametrize(
    "layout", [{}, {"wave_bytes": 30_000, "block_bytes": 10_000, "cluster_size": 3}]
)
def test_triplets_match_brute_force_regardless_of_partitioning(spark, layout):
    rows = make_edge_case_rows()
    embeddings = table(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS anchor", "3 wave"
    )
    triplets = mine_hard_negatives(embeddings, expr("vec_id % 20 = 0"), **layout)
    assert collect_sorted_tuples(triplets, "*") == sort_rows(brute_force(rows, 20))
    assert triplets.selectExpr("max(positive_score)").first()[0] > 2**53


def test_large_magnitude_vectors_are_scored_exactly(spark):
    vectors = [
        [1, 1, 1],
        [1e7, 0, 0],
        [3e38, -3e38, 2],
        [-3e38, -1e200, 0],
        [1e30, 0, 0],
        [0] * 3,
    ]
    rows = [
        (2 * i + offset, label, [scale * x for x in vector])
        for i, vector in enumerate(vectors)
        for offset, label, scale in ((0, "a", 1.0), (1, "b", 0.5))
    ]
    triplets = collect_sorted_tuples(
        mine_hard_negatives(table(spark, rows, EMBEDDING_SCHEMA), lit(True)), "*"
    )
    assert triplets == sort_rows(brute_force(rows, 1))
    # The large components of rows 4 and 5 cancel out in the dot product with anchor 0.
    assert {
        (0, 2, 1, 3, 2**16 * 10**7, 2**15 * 10**7),
        (0, 4, 2, 5, 2**17, 2**16),
    } < set(triplets)


@pytest.mark.parametrize(
    "rows", [[], [(0, "a", [1.0]), (1, "b", [0.5])], [(0, "a", [math.nan])]]
)
def test_returns_no_triplets_without_rows_or_positives(spark, rows):
    assert mine_hard_negatives(
        table(spark, rows, EMBEDDING_SCHEMA), lit(True)
    ).isEmpty()


def test_search_stops_early_on_clustered_vectors_with_full_recall():
    vectors = np.floor(256 * make_blobs(20_000, 16, 0.1)).astype(np.int32)
    arrow_table = pa.table(
        {"vec_id": range(20_000), "label": [0] * 20_000, "vector": list(vectors)}
    )
    candidates = Points.of(arrow_table, pa.array([0]), 16)
    anchors = candidates.take(np.arange(400))
    lower_bounds = np.full((400, 1), LOWEST + 1)
    upper_bounds = np.full((400, 1), HIGHEST)
    search = BandSearch(
        anchors,
        cluster_by_angle(anchors, 10),
        lower_bounds,
        upper_bounds,
        5,
        alike=True,
    )
    search.visit(candidates)

    scores = anchors.scores(candidates)
    np.fill_diagonal(scores, LOWEST + 1)
    assert (search.ids[:, 0] == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert search.pairs_scored < scores.size / 20
