"""Check that skew-aware operators match the standard ones and balance rows across partitions."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lag,
    lit,
    median,
    spark_partition_id,
    struct,
)

from flatledger.operators import skew
from flatledger.operators.medians import exact_median
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: half share one key and a tenth have a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 400 END AS key",
        "double(hash(id) % 1000) / 8 AS value",
    )


@pytest.fixture
def shuffled_joins(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_joins_match_standard_join_and_balance_partitions(
    spark, rows, as_if_huge, shuffled_joins, how
):
    lookup_df = spark.range(200).selectExpr("id AS key", "string(id) AS name")
    expected_df = rows.join(lookup_df, "key", how)
    assert largest_partition_fraction(expected_df) > 0.5
    for joined_df in (
        skew.join_salted(rows, lookup_df, ["key"], "id", how),
        skew.join_lookup(rows, lookup_df, ["key"], how),
    ):
        assert_same_rows(joined_df, expected_df)
        assert largest_partition_fraction(joined_df) < 0.3


def test_hot_groups_beyond_broadcast_limit_are_also_split(
    rows, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 1)
    split_df = skew.split_hot_groups(rows, ["key"], lit(1)).filter(
        isnotnull(skew.BLOCK_COLUMN)
    )
    assert {row.key for row in split_df.select("key").distinct().collect()} == {0, None}


def test_lookup_is_broadcast_only_below_size_threshold(spark, rows, settings, capsys):
    def get_planned_joins(width):
        """Return the strategy and first join key of each join in the plan."""
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {width}) AS name"
        )
        skew.join_lookup(rows, lookup_df, ["key"]).explain()
        return set(re.findall(r"(\w+Join) \[(\w+)#", capsys.readouterr().out))

    settings({skew.BROADCAST_BYTES: 5000, skew.HOT_GROUP_ROWS: 1000})
    assert get_planned_joins(10) == {("BroadcastHashJoin", "key")}
    assert get_planned_joins(1000) == {
        ("SortMergeJoin", "key"),
        ("BroadcastHashJoin", "_group"),
    }


@pytest.mark.parametrize("most_groups", [1, skew.MAX_BROADCAST_GROUPS])
def test_windows_across_blocks_match_standard_windows(
    rows, as_if_huge, monkeypatch, most_groups
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", most_groups)
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.withColumns(
        {
            "previous": lag(struct("value")).over(window),
            "total": F.sum("value").over(window),
        }
    )
    split_df = skew.split_hot_groups(rows, ["key"], expr("id DIV 70"))
    split_df = skew.with_previous_row(split_df, ["key"], ["id"], ["value"])
    split_df = skew.with_running_total(split_df, ["key"], ["id"], col("value"), "total")
    assert_same_rows(split_df.drop(skew.BLOCK_COLUMN), expected_df)


@pytest.mark.parametrize(
    "value", ["value", "7", "IF(id < 1500, -1e30, 1e-30)", "1 + id * 1e-12"]
)
def test_exact_median_matches_builtin_median(rows, as_if_huge, value):
    count = F.count("*").alias("n")
    assert_same_rows(
        exact_median(rows, ["key"], expr(value), "median", count),
        rows.groupBy("key").agg(count, median(expr(value)).alias("median")),
    )
