"""Balanced graph partitioning that co-locates linked documents, using label propagation.

Implements Ugander and Backstrom (WSDM 2013) in Spark SQL. Documents are first grouped by their hub
(the highest-degree node in their neighbourhood), and the groups are bin-packed into shards by size.
In each later round, every document proposes a move to the shard with most of its neighbours, and
quotas accept as many moves as capacity allows, highest gain first. If full shards block all moves,
documents are swapped when the net gain is positive. Neighbours never move independently in the same
round, so every round reduces the edge cut and the algorithm converges. Unlinked documents then fill
the remaining capacity.

The rounds shuffle only ids, and each round is materialized. The driver collects one count per shard
pair, plus one count per group size during initialisation.
"""

import logging
from collections.abc import Mapping, Sequence
from graphlib import CycleError, TopologicalSorter
from itertools import accumulate, count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from flatledger.llm.tables import with_group_rank, create_literal_table
from flatledger.operators.skew import find_hot_groups, join_lookup
from flatledger.sources.scratch import materialize_narrow

log = logging.getLogger(__name__)

Moves = Mapping[tuple[int, int], int]


class Packing(NamedTuple):
    """Result of bin-packing groups into shards."""

    # Number of members assigned outside their group's first shard.
    apart: int
    # ``(size, end, shard)``: across all groups of ``size``, members ranked from the previous
    # run's end up to ``end`` are assigned to ``shard``.
    runs: list[tuple[int, int, int]]
    room: list[int]


def link_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return edges ``(a, b)`` from each ``doc_id`` to the smallest with the same non-null value."""
    non_null = df.select("doc_id", col(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    groups = non_null.groupBy("value").agg(
        F.min("doc_id").alias("b"), expr("count(*) AS n")
    )
    duplicates = join_lookup(
        non_null, materialize_narrow(groups.filter("n > 1")), ["value"]
    )
    return duplicates.filter("doc_id != b").selectExpr("doc_id AS a", "b")


def assign_shards(
    df: DataFrame, links: DataFrame, shard_count: int, max_rounds: int | None = None
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous 0-based index per shard.

    Shard row counts differ by at most one. ``links`` contains ``doc_id`` pairs ``(a, b)``;
    direction, duplicates and links to unknown ids are ignored. A group too large for one shard is
    split. Iteration continues until convergence, or stops with a warning after ``max_rounds``.
    ``df`` is scanned and sorted several times, so it should be materialized and narrow.

    Every row gets a unique ``(shard, slot)``; rows with a null or duplicate id are treated as
    unlinked. Ties are broken by id and row hashes, so the result is independent of input order and
    partitioning. Empty input returns an empty DataFrame.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    base_df = df.drop("shard", "slot")
    keyed_rows = base_df.select(col("doc_id").alias("node"), struct("*").alias("row"))
    row_count = keyed_rows.count()
    capacities = [
        len(range(shard, row_count, shard_count)) for shard in range(shard_count)
    ]

    edges_expr = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    graph = _Graph(
        materialize_narrow(links.filter("a != b").selectExpr(edges_expr).distinct())
    )
    unique_nodes = keyed_rows.groupBy("node").count().filter("count = 1").select("node")
    assignments, free_slots = _assign_by_hub(graph, unique_nodes, capacities)
    for iteration in count():
        moves, next_free_slots = _plan_next_moves(
            graph, assignments, free_slots, iteration
        )
        if moves is None:
            break
        if iteration == max_rounds:
            log.warning("the shards had not settled after %d rounds", iteration)
            break
        moved = assignments.join(moves.select("node", "target"), "node", "left")
        assignments = materialize_narrow(
            moved.selectExpr("node", "coalesce(target, shard) AS shard")
        )
        free_slots = next_free_slots
    return _assign_slots(keyed_rows, assignments, capacities, free_slots).select(
        "row.*", "shard", "slot"
    )


def pack_groups(
    counts_by_size: Mapping[int, int], capacities: Sequence[int]
) -> Packing:
    """Bin-pack groups into shards, largest first.

    Groups are distributed evenly unless best-fit packing separates fewer members from their group.
    """

    def pack(best_fit: bool) -> Packing:
        free_slots = list(capacities)
        runs = []
        displaced = 0
        for size, group_count in sorted(counts_by_size.items(), reverse=True):
            assigned = 0
            max_groups = group_count if best_fit else -(-group_count // len(free_slots))
            while remaining := size * group_count - assigned:
                needed = remaining % size or size
                fitting = [free for free in free_slots if free >= needed]
                free = min(fitting) if fitting and best_fit else max(free_slots)
                full_groups = (
                    0
                    if remaining % size
                    else min(free // size, max_groups, remaining // size)
                )
                allocated = full_groups * size or min(needed, free)
                shard = free_slots.index(free)
                displaced += allocated if remaining % size else 0
                assigned += allocated
                free_slots[shard] -= allocated
                runs.append((size, assigned, shard))
        return Packing(displaced, runs, free_slots)

    return min(pack(False), pack(True), key=lambda packing: packing.apart)


def compute_move_quotas(
    requested: Moves, free_slots: Sequence[int]
) -> tuple[Moves, list[int]]:
    """Return the number of moves allowed per shard pair and the remaining free slots per shard.

    Moves that form a cycle need no spare capacity. The rest use free slots, including slots
    vacated by other moves.
    """
    free_slots = list(free_slots)
    quotas = {
        pair: min(moves, requested.get(pair[::-1], 0))
        for pair, moves in requested.items()
    }

    def get_pending_pairs() -> list[tuple[int, int]]:
        return [pair for pair in sorted(requested) if quotas[pair] < requested[pair]]

    while cycle := _find_cycle(get_pending_pairs()):
        extra = min(requested[pair] - quotas[pair] for pair in cycle)
        quotas |= {pair: quotas[pair] + extra for pair in cycle}
    while pairs := [pair for pair in get_pending_pairs() if free_slots[pair[1]]]:
        for source, target in pairs:
            extra = min(
                requested[source, target] - quotas[source, target], free_slots[target]
            )
            quotas[source, target] += extra
            free_slots[target] -= extra
            free_slots[source] += extra
    return quotas, free_slots


def _find_cycle(edges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    sorter = TopologicalSorter()
    for source, target in edges:
        sorter.add(target, source)
    try:
        sorter.prepare()
    except CycleError as error:
        return list(pairwise(error.args[1]))
    return []


class _Graph:
    """Materialized bidirectional ``edges (node, other)`` with precomputed hot keys for joins."""

    def __init__(self, edges: DataFrame):
        self.edges = edges
        self._hot = find_hot_groups(edges, ["node"])

    def tell_neighbours(self, messages: DataFrame) -> DataFrame:
        """Emit each materialized message once per neighbour, with ``node`` set to the recipient."""
        joined = join_lookup(self.edges, messages, ["node"], hot=self._hot)
        return joined.drop("node").withColumnRenamed("other", "node")

    def best_around(self, candidates: DataFrame) -> DataFrame:
        """Add ``best``, the maximum ``priority`` over each node and its neighbours."""
        priorities = candidates.select("node", "priority")
        received = self.tell_neighbours(priorities).unionByName(priorities)
        return candidates.join(
            received.groupBy("node").agg(F.max("priority").alias("best")), "node"
        )


def _assign_by_hub(
    graph: _Graph, nodes: DataFrame, capacities: list[int]
) -> tuple[DataFrame, list[int]]:
    """Group linked nodes by their highest-degree neighbour (or self) and pack them into shards.

    Return the initial assignments and the remaining free slots per shard.
    """
    degrees = graph.edges.groupBy("node").count().join(nodes, "node")
    priorities = degrees.selectExpr(
        "node", "struct(count, xxhash64(node) AS lot, node) AS priority"
    )
    members = materialize_narrow(graph.best_around(materialize_narrow(priorities)))
    sizes = materialize_narrow(members.groupBy("best").agg(expr("count(*) AS size")))
    packing = pack_groups(dict(sizes.groupBy("size").count().collect()), capacities)

    run_rows = ([str(value) for value in run] for run in packing.runs)
    runs = (
        create_literal_table(nodes.sparkSession, run_rows, ["size", "end", "shard"])
        .groupBy(expr("bigint(size) AS size"))
        .agg(
            expr(
                "sort_array(collect_list((bigint(end) AS end, int(shard) AS shard))) AS runs"
            )
        )
    )
    ranked = with_group_rank(
        join_lookup(members, sizes, ["best"]), "size", ["best", desc("priority")]
    )
    assignments = join_lookup(ranked, runs, ["size"]).selectExpr(
        "node", "filter(runs, run -> rank < run.end)[0].shard AS shard"
    )
    return materialize_narrow(assignments), packing.room


def _plan_next_moves(
    graph: _Graph, assignments: DataFrame, free_slots: list[int], seed: int
) -> tuple[DataFrame | None, list[int]]:
    """Return the next moves ``(node, target)``, or None if converged, and updated free slots."""
    votes = graph.tell_neighbours(assignments).groupBy("node", "shard").count()
    votes = votes.toDF("node", "target", "votes")
    candidates = materialize_narrow(_find_move_candidates(votes, assignments, seed))
    if candidates.isEmpty():
        return None, free_slots
    moves = materialize_narrow(graph.best_around(candidates).filter("priority = best"))
    requested = {tuple(pair): n for pair, n in moves.groupBy("way").count().collect()}
    quotas, free_slots = compute_move_quotas(requested, free_slots)
    if any(quotas.values()):
        return (
            moves if quotas == requested else _apply_move_quotas(moves, quotas)
        ), free_slots
    swaps = _find_swaps(graph, materialize_narrow(votes), assignments, candidates)
    return None if swaps.isEmpty() else swaps, free_slots


def _find_move_candidates(
    votes: DataFrame, assignments: DataFrame, seed: int
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their current shard.

    ``gain`` is the difference between the two neighbour counts.
    """
    target_expr = f"max(struct(votes, xxhash64({seed}, node, target), target)).target"
    return (
        votes.join(assignments, "node")
        .groupBy("node", "shard")
        .agg(
            expr(f"{target_expr} AS target"),
            expr("max(votes) - max(IF(target = shard, votes, 0)) AS gain"),
        )
        .filter("gain > 0")
        .withColumn("way", struct("shard", "target"))
        .withColumn(
            "priority", expr(f"struct(gain, xxhash64({seed}, node) AS lot, node)")
        )
    )


def _rank_by_gain(candidates: DataFrame) -> DataFrame:
    """Rank materialized candidates by descending gain within each shard pair (``way``)."""
    return with_group_rank(candidates, "way", [desc("gain"), xxhash64("node")])


def _apply_move_quotas(moves: DataFrame, quotas: Moves) -> DataFrame:
    """Keep the highest-gain moves for each shard pair, up to its quota."""
    values_sql = ", ".join(
        f"({pair[0]}, {pair[1]}, {quota})" for pair, quota in quotas.items()
    )
    limits = moves.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "shard", "target", "quota"
    )
    return (
        _rank_by_gain(moves)
        .join(broadcast(limits), ["shard", "target"])
        .filter("rank < quota")
    )


def _find_swaps(
    graph: _Graph, votes: DataFrame, assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pair the highest-gain candidates with the lowest-cost moves in the opposite direction."""
    shard_pairs = materialize_narrow(
        candidates.selectExpr("way", "target shard", "shard target").distinct()
    )
    partners = (
        join_lookup(assignments, shard_pairs, ["shard"])
        .join(votes, ["node", "target"], "left")
        .join(votes.toDF("node", "shard", "own"), ["node", "shard"], "left")
        .selectExpr("way", "node", "zeroifnull(votes) - zeroifnull(own) AS gain")
    )
    ranked_partners = _rank_by_gain(partners).selectExpr(
        "way", "rank", "node AS other", "gain AS other_gain"
    )
    # Adjacent nodes each count their shared edge as a gain, but it remains cut after the swap.
    net_gain_expr = "gain + other_gain - IF(are_linked, 2, 0) AS net"
    moves_expr = (
        "inline(array(struct(node, target), struct(other AS node, shard AS target)))"
    )
    proposals = materialize_narrow(
        _rank_by_gain(candidates)
        .join(ranked_partners, ["way", "rank"])
        .join(
            graph.edges.withColumn("are_linked", lit(True)), ["node", "other"], "left"
        )
        .selectExpr(moves_expr, f"struct({net_gain_expr}, priority) AS priority")
        .filter("priority.net > 0")
    )
    conflict_free = graph.best_around(proposals).filter("priority = best")
    return conflict_free.withColumn(
        "n", expr("count(*) OVER (PARTITION BY priority)")
    ).filter("n = 2")


def _assign_slots(
    keyed_rows: DataFrame,
    assignments: DataFrame,
    capacities: list[int],
    free_slots: list[int],
) -> DataFrame:
    """Put assigned rows in the first slots of their shard; fill the rest with unassigned rows."""
    order = [xxhash64("node"), xxhash64(to_json("row"))]
    ranked = with_group_rank(
        materialize_narrow(keyed_rows.join(assignments, "node", "left")), "shard", order
    )
    ends = lit(list(accumulate(free_slots))).cast("array<long>")
    rank = col("rank")
    is_assigned = isnotnull("shard")
    fill_shard = F.size(F.filter(ends, lambda end: end <= rank))
    slot = when(is_assigned, rank).otherwise(
        lit(capacities)[fill_shard] - ends[fill_shard] + rank
    )
    return ranked.select(
        "row", coalesce("shard", fill_shard).alias("shard"), slot.alias("slot")
    )
