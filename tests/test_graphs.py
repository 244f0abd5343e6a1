import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from flatledger.operators import duplicates, graphs
from flatledger.operators.skew import join_lookup
from flatledger.schemas import HISTORY, INT, build_schema
from tests.support import day, create_df, sighting, values


def edges(spark, pairs, *columns):
    schema = build_schema(**dict.fromkeys(columns, INT))
    return create_df(spark, (dict(zip(columns, pair)) for pair in pairs), schema)


def test_shortest_distances_in_cyclic_graph(spark):
    links = [(n, n + 1) for n in range(14)] + [(14, 0), (1, 5), (20, 21), (3, 3)]
    distances = graphs.shortest_distances(
        edges(spark, [(0,), (30,)], "node"), edges(spark, links, "node", "neighbour")
    )
    cycle_distances = [(n, n if n < 5 else n - 3) for n in range(15)]
    assert values(distances, "node", "hops") == [*cycle_distances, (30, 0)]


def test_finds_roots_of_long_and_branching_chains(spark):
    parents = [(n, n - 1) for n in range(1, 300)] + [(1000, 150), (2001, 2000)]
    roots = graphs.find_roots(edges(spark, parents, "node", "parent"))
    assert values(roots, "node", "root", "steps") == [
        *((n, 0, n) for n in range(1, 300)),
        (1000, 0, 151),
        (2001, 2000, 1),
    ]


def test_connected_components_of_long_path_and_star(spark):
    pairs = (
        [(n, n + 1) for n in range(499)]
        + [(1300, n) for n in range(1000, 1300)]
        + [(7, 7)]
    )
    assert values(
        graphs.connected_components(edges(spark, pairs, "a", "b")),
        "node",
        "smallest",
        "size",
    ) == [
        *((n, 0, 500) for n in range(500)),
        *((n, 1000, 301) for n in range(1000, 1301)),
    ]


def test_high_degree_node_does_not_skew_partitions(
    spark, as_if_huge, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    max_partition_sizes = []

    def join_lookup_spy(*args, **kwargs):
        joined = join_lookup(*args, **kwargs)
        partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
        max_partition_sizes.append(max((row[1] for row in partition_sizes), default=0))
        return joined

    monkeypatch.setattr(graphs, "join_lookup", join_lookup_spy)
    pairs = [(n, 0) for n in range(1, 1001)] + [
        (n + 1, n) for n in range(2000, 4000, 2)
    ]
    assert (
        graphs.connected_components(edges(spark, pairs, "a", "b"))
        .filter("size = 1001")
        .count()
        == 1001
    )
    assert (
        graphs.find_roots(edges(spark, pairs, "node", "parent"))
        .filter("root = 0")
        .count()
        == 1000
    )
    assert max(max_partition_sizes) < 600


def test_empty_graphs(spark):
    assert graphs.connected_components(edges(spark, [], "a", "b")).isEmpty()
    assert graphs.find_roots(edges(spark, [], "node", "parent")).isEmpty()
    empty_edges = edges(spark, [], "node", "neighbour")
    assert graphs.shortest_distances(empty_edges.select("node"), empty_edges).isEmpty()


def make_similar_versions(count, n_areas, n_prices, n_days):
    """Yield history rows for similar flats, with random areas, prices and dates in the given ranges."""
    rng = random.Random(0)
    for key in range(count):
        first_seen = day("01-01") + dt.timedelta(rng.randrange(n_days))
        last_seen = first_seen + dt.timedelta(rng.choice([0, 1, 3, 8, 40, -2]))
        price = Decimal(1000 + rng.randrange(n_prices))
        area = 40 + rng.randrange(n_areas) / 4
        yield sighting(
            f"id{key}", "01-01", price, area=area, district="d", neighbourhood="n"
        ) | {
            "sk_offer": key,
            "no_rooms": 2,
            "offer_first_seen": first_seen,
            "offer_last_seen": last_seen,
            "price_start": first_seen,
        }


def test_clusters_large_duplicate_group_without_enumerating_pairs(spark):
    versions = [
        v
        for v in make_similar_versions(60_000, 2, 50, 1)
        if v["offer_last_seen"] >= day("01-01")
    ]
    clusters = duplicates.cluster_duplicate_offers(
        create_df(spark, versions, HISTORY)
    ).drop("offer_source_id")
    assert values(clusters.distinct(), "flat_id", "n_offers") == [
        (min(version["offer_source_id"] for version in versions), len(versions))
    ]
