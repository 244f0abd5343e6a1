import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from flatledger.llm import near_duplicates, queries
from flatledger.llm.count_tree import CountTree, count_vector
from flatledger.llm.near_duplicates import cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    prose,
    split_on_whitespace,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def brute_force(rows, width, percent):
    shingle_sets, postings, labels = (
        [],
        defaultdict(list),
        {doc_id: doc_id for doc_id, _ in rows},
    )
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles = {tuple(words[start : start + width]) for start in starts}
        for other_idx, overlap in Counter(
            n for shingle in shingles for n in postings[shingle]
        ).items():
            pair = {labels[doc_id], labels[rows[other_idx][0]]}
            if None not in pair and 100 * overlap >= percent * len(
                shingles | shingle_sets[other_idx]
            ):
                labels = {
                    key: min(pair) if label in pair else label
                    for key, label in labels.items()
                }
        for shingle in shingles:
            postings[shingle].append(len(shingle_sets))
        shingle_sets.append(shingles)
    return sort_rows(
        (row[0], len(shingles), labels[row[0]])
        for row, shingles in zip(rows, shingle_sets)
    )


def generate_near_duplicates(seed, count, length):
    """Generate texts by making small edits to earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    variants = [prose(seed, length)]
    for _ in range(count):
        words = list(rng.choice([variants[0], rng.choice(variants)]))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(length)] = f"edit{rng.randrange(3)}"
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    ("width", "percent", "tile_weight"), [(4, 85, 2**20), (5, 80, 6000)]
)
def test_matches_brute_force_with_and_without_cell_splitting(
    spark, width, percent, tile_weight
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ttwo",
        "É",
        "é",
        "la " * 50,
        "la " * 7,
    ]
    texts += [
        *generate_near_duplicates(1, 200, 70),
        *generate_near_duplicates(2, 40, 110),
        *generate_near_duplicates(3, 2, 70_000),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (6, texts[7]), (None, texts[8])]
    clusters = cluster_near_duplicates(
        table(spark, rows), width, percent / 100, tile_weight
    )
    assert collect_sorted_tuples(clusters, *COLUMNS) == brute_force(
        rows, width, percent
    )


def test_hot_id_rows_are_not_concentrated_in_one_task(spark, monkeypatch):
    original_connect = near_duplicates._connect

    def connect_with_size_check(rows, threshold):
        assert max(Counter(rows["tile"].to_pylist()).values()) < 60
        return original_connect(rows, threshold)

    monkeypatch.setattr(near_duplicates, "_connect", connect_with_size_check)
    similar_texts = generate_near_duplicates(4, 5, 110)
    base_text = " ".join(prose(5, 110))
    rows = [*enumerate(similar_texts), *[(0, similar_texts[0])] * 100]
    rows += [(20, base_text), *((21, f"{base_text} revision{i}") for i in range(100))]
    clusters = cluster_near_duplicates(table(spark, rows), tile_weight=12_000)
    assert collect_sorted_tuples(clusters, *COLUMNS) == brute_force(rows, 5, 80)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = enumerate(
        [make_text("a", 20), make_text("a", 17), make_text("b", 20), make_text("b", 16)]
    )
    clusters = cluster_near_duplicates(
        table(spark, rows), shingle_words=1, threshold=0.85
    )
    assert collect_sorted_tuples(clusters, *COLUMNS) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def near_copies():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 2**63, 100).astype(np.uint64)
    return sorted(
        (tokens[rng.random(100) < rng.uniform(0.6, 1)] for _ in range(400)), key=len
    )


def test_count_tree_candidates_match_pairs_allowed_by_overlap_bound(near_copies):
    sizes = np.array(list(map(len, near_copies)))
    points = np.arange(400)
    tree = CountTree(points // 300, sizes, list(map(count_vector, near_copies)))
    labels = points // 20
    counts = tree.points.high_counts
    overlap_bound = np.minimum(counts[:, None], counts).sum(axis=2, dtype=np.int64)
    allowed = 5 * overlap_bound >= 4 * (sizes[:, None] + sizes - overlap_bound)
    allowed &= (labels[:, None] != labels) & (points[:, None] // 300 == points // 300)
    actual = tree.candidates(points, Fraction(4, 5), labels)
    assert allowed.any() and sorted(zip(*actual)) == sorted(zip(*np.nonzero(allowed)))


def test_each_near_duplicate_needs_one_similarity_check(near_copies):
    sizes = np.array(list(map(len, near_copies)))
    points = np.arange(400)
    checks = []
    tree = CountTree(points * 0, sizes, list(map(count_vector, near_copies)))
    labels = tree.linked_labels(
        points, Fraction(1, 2), points, lambda *pair: not checks.append(pair)
    )
    assert set(labels) == {0} and len(checks) == 399


def test_query_matches_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_rows(data_dir, "documents")]
    assert collect_sorted_tuples(
        queries.similar_documents(spark, data_dir), *COLUMNS
    ) == brute_force(rows, 4, 85)
