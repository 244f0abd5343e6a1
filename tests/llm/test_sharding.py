import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flatledger.llm import queries
from flatledger.llm.sharding import assign_shards, compute_move_quotas, pack_groups
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples
from tests.support import load_rows


def assert_balanced_and_contiguous(placements, shard_count):
    """Assert that the ``(shard, slot)`` pairs form balanced shards with contiguous slots."""
    expected = [(i % shard_count, i // shard_count) for i in range(len(placements))]
    assert sorted(placements) == sorted(expected)


def cut(assignments, edges):
    return sum(assignments[a] != assignments[b] for a, b in edges)


def get_shard_assignments(spark, ids, edges, shard_count, max_rounds=None):
    docs = table(spark, ((doc_id, "text") for doc_id in ids))
    result = assign_shards(
        docs, table(spark, edges, "a long, b long"), shard_count, max_rounds
    )
    assert set(result.columns) == set(docs.columns)
    actual = collect_sorted_tuples(result, "doc_id", "shard", "slot")
    assert sort_rows(row[0] for row in actual) == sort_rows(ids)
    assert_balanced_and_contiguous([row[1:] for row in actual], shard_count)
    return {doc_id: shard for doc_id, shard, _ in actual}


def test_label_propagation_finds_communities_in_full_shards(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 6 * 6 + rng.randrange(6))
        for node in range(240)
        for _ in range(2)
    ]

    round_robin = {node: node % 3 for node in range(240)}
    initial, converged = (
        get_shard_assignments(spark, range(240), edges, 3, rounds)
        for rounds in (0, None)
    )
    assert (
        cut(converged, edges)
        < 0.5 * cut(initial, edges)
        < 0.25 * cut(round_robin, edges)
    )


@pytest.mark.parametrize(("groups", "size"), [(8, 100), (80, 10)])
def test_groups_that_exactly_fill_shards_are_not_split(spark, groups, size):
    edges = [(node, node % groups) for node in range(groups * size)]
    assert cut(get_shard_assignments(spark, range(groups * size), edges, 8), edges) == 0


@pytest.mark.parametrize(
    "links",
    [
        [*combinations(range(4), 2), *combinations(range(4, 8), 2), (0, 4), (0, 5)],
        [*combinations(range(5), 2), (4, 5), (5, 6), (6, 7), (7, 8), (8, 9), (9, 5)],
    ],
)
def test_finds_minimum_balanced_cut_for_small_graphs(spark, links):
    nodes = sorted({node for link in links for node in link})
    halves = combinations(nodes, len(nodes) // 2)
    min_cut = min(cut({node: node in half for node in nodes}, links) for half in halves)
    assert cut(get_shard_assignments(spark, nodes, links, 2), links) == min_cut


def test_assignment_is_independent_of_row_order(spark):
    rows = [
        (doc_id, f"text {i}")
        for i, doc_id in enumerate([1, 2, 7, 7, 7, None, None, None])
    ]
    edges = table(spark, [(1, 2)], "a long, b long")
    forward_df, reversed_df = (
        assign_shards(table(spark, input_rows), edges, 3)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(
        forward_df, "text", "shard", "slot"
    ) == collect_sorted_tuples(reversed_df, "text", "shard", "slot")


def test_handles_edge_case_ids_and_group_exceeding_shard_capacity(spark, as_if_huge):
    ids = [*range(300), 250, 250, None, None]
    edges = [(node, 0) for node in range(100)] + [
        (0, 5),
        (7, 999),
        (None, 3),
        (250, 251),
    ]
    assignments = get_shard_assignments(spark, ids, edges, 5)
    assert sum(assignments[node] == assignments[0] for node in range(100)) >= 59


def test_empty_input(spark):
    assert get_shard_assignments(spark, [], [], 8) == {}


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda p: tuple(p[:2])), st.integers(1, 50)
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_quotas_respect_capacity_and_reject_moves_only_to_full_shards(
    requested_moves, capacity
):
    quotas, remaining_capacity = compute_move_quotas(requested_moves, capacity)
    for (source, target), quota in quotas.items():
        assert quota == requested_moves[source, target] or (
            quota >= 0 and remaining_capacity[target] == 0
        )
        capacity[source] += quota
        capacity[target] -= quota
    assert remaining_capacity == capacity and min(remaining_capacity) >= 0


def test_full_shards_allow_cyclic_moves():
    requested_moves = {(0, 1): 5, (1, 2): 4, (2, 0): 9}
    assert compute_move_quotas(requested_moves, [0, 0, 0]) == (
        dict.fromkeys(requested_moves, 4),
        [0, 0, 0],
    )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20)), st.integers(1, 5))
def test_packing_assigns_all_members_within_capacity(counts, shard_count):
    total = sum(size * groups for size, groups in counts.items())
    packing = pack_groups(
        counts, [len(range(shard, total, shard_count)) for shard in range(shard_count)]
    )
    assert packing.room == [0] * shard_count
    assert {size: end // size for size, end, _ in packing.runs} == counts
    assert pack_groups({3: 2, 2: 3}, [6, 6]).apart == 0


def test_query_handles_null_empty_and_long_texts(spark, tmp_path):
    texts = [None, "", "ż" * 10**6, "ż" * 10**6, *map(str, range(12))]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.balanced_shards(spark, str(tmp_path)).orderBy("doc_id").take(4)
    assert [row.size for row in rows] == [1, 1, 2_000_001, 2_000_001]
    assert rows[0].shard == rows[1].shard != rows[2].shard == rows[3].shard


def test_query_colocates_duplicate_texts(spark, data_dir):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in load_rows(data_dir, "documents")
    }
    rows = queries.balanced_shards(spark, data_dir).collect()
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 8)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
