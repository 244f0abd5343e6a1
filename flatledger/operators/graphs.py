"""Graph traversal to arbitrary depth using iterative joins.

Each iteration is materialized in the shared checkpoint folder. This keeps query plans short, and
losing an executor only reruns its tasks from the current iteration.

High-degree nodes do not cause skew. Aggregations combine their rows before the shuffle, and every
join on a node either broadcasts a table of known size or salts the hot keys.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flatledger.operators.skew import (
    HOT_GROUP_ROWS,
    HotGroups,
    find_hot_groups,
    join_lookup,
    join_salted,
    get_setting,
)
from flatledger.sources.scratch import materialize_narrow, create_scratch_folder

# Pointer jumps between materializations. A higher value means fewer jobs but longer plans.
_POINTER_JUMPS_PER_PASS = 3


def shortest_distances(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``starts`` with its minimum number of ``hops``.

    ``links`` is a materialized table of distinct ``(node, neighbour)`` edges. Each level of the
    breadth-first search scans it once and writes only the newly visited nodes.
    """
    spark = starts.sparkSession
    hot_nodes = find_hot_groups(links, ["node"])
    folder = create_scratch_folder(spark, "hops")
    paths = []
    new_nodes = starts.select("node").distinct()
    for hops in count():
        paths.append(f"{folder}/{hops}")
        new_nodes = new_nodes.withColumn("hops", lit(hops))
        new_nodes.write.parquet(paths[-1])
        reader = spark.read.schema(new_nodes.schema)
        frontier = reader.parquet(paths[-1])
        visited = reader.parquet(*paths)
        if frontier.isEmpty():
            return visited
        frontier_edges = join_salted(
            links, frontier, ["node"], "neighbour", "left_semi", hot=hot_nodes
        )
        new_nodes = (
            frontier_edges.selectExpr("neighbour AS node")
            .distinct()
            .join(visited, "node", "anti")
        )


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's ``root`` and depth (``steps``) in a materialized ``(node, parent)`` forest.

    Uses pointer jumping: each iteration follows the pointers from the previous one, so the distance
    covered multiplies and the number of iterations is logarithmic in the maximum depth.
    """
    pointers = parents.selectExpr(
        "node", "parent AS root", "1 AS steps", "false AS is_final"
    )
    while not pointers.filter("NOT is_final").isEmpty():
        next_pointers = pointers.selectExpr(
            "node AS root", "struct(root, steps, is_final) AS onward"
        )
        unresolved = pointers.filter("NOT is_final")
        for _ in range(_POINTER_JUMPS_PER_PASS):
            unresolved = join_lookup(
                unresolved, next_pointers, ["root"], "left"
            ).selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "steps + coalesce(onward.steps, 0) AS steps",
                "onward.is_final IS NOT FALSE AS is_final",
            )
        pointers = materialize_narrow(
            pointers.filter("is_final").unionByName(unresolved)
        )
    return pointers.drop("is_final")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its component's ``smallest`` node and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration, every
    node picks the lowest-hashing of itself and its neighbours as its leader, and edges within the
    new groups are dropped. The graph shrinks by a constant factor regardless of its shape.
    Alternate iterations order by node id, which contracts a star around its smallest node at once.
    """
    leader_mappings = []
    edges = materialize_narrow(edges.filter("a != b"))
    while not leader_mappings or not edges.isEmpty():
        symmetric_edges = "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        priority = (
            f"xxhash64({len(leader_mappings)}, {{0}})"
            if len(leader_mappings) % 2
            else "0"
        )
        sort_key = f"struct({priority} AS lot, {{0}} AS leader)"
        leader = f"min(least({sort_key.format('node')}, {sort_key.format('other')})).leader AS leader"
        nodes = materialize_narrow(
            edges.selectExpr(symmetric_edges)
            .groupBy("node")
            .agg(expr(leader), F.count("*").alias("_group_rows"))
        )
        leader_mappings.append(nodes.select("node", "leader"))
        edges = materialize_narrow(_contract_edges(edges, nodes))
    members = reduce(_compose_leader_mappings, reversed(leader_mappings))
    components = members.groupBy("leader").agg(
        F.min("node").alias("smallest"), expr("count(*) size")
    )
    return join_lookup(members, materialize_narrow(components), ["leader"]).drop(
        "leader"
    )


def _contract_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct edges between leaders. ``nodes`` holds each node's leader and degree."""
    is_hot = col("_group_rows") > get_setting(edges, HOT_GROUP_ROWS)
    hot_nodes = HotGroups(nodes.filter(is_hot).drop("leader"), ["node"])
    for endpoint in ("a", "b"):
        leaders = nodes.selectExpr(f"node AS {endpoint}", f"leader AS new_{endpoint}")
        edges = join_lookup(edges, leaders, [endpoint], hot=hot_nodes)
    sorted_endpoints = "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    return edges.filter("new_a != new_b").selectExpr(*sorted_endpoints).distinct()


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-leader mappings, keeping any leader that was not reassigned."""
    joined = join_lookup(earlier, later.toDF("leader", "final"), ["leader"], "left")
    return materialize_narrow(
        joined.selectExpr("node", "coalesce(final, leader) AS leader")
    )
