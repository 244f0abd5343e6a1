"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median

from flatledger.operators.skew import HotGroups, find_hot_groups
from flatledger.sources.scratch import materialize

# Log-scale histogram resolution: each bin has a relative width of about 0.006%.
_BINS_PER_LOG_UNIT = 2**14


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's median of non-null ``value`` as ``output_col``, plus ``aggregates``.

    Spark's ``median`` collects a group's distinct values in one task. For hot groups, a
    histogram first finds narrow bounds around the median, and all values are clamped to those
    bounds. This preserves the median while leaving few distinct values.
    """
    df = df.withColumn("_value", value.cast("double"))
    hot_groups = find_hot_groups(df, keys)
    if hot_groups.count:
        bounds = HotGroups(
            materialize(_find_median_bounds(hot_groups.mark(df, keys, "inner"), keys)),
            keys,
        )
        # Small groups have null bounds, which least and greatest ignore.
        clamped = expr("least(greatest(_value, _low), _high)")
        df = bounds.mark(df, keys).withColumn("_value", clamped)
    return df.groupBy(*keys).agg(*aggregates, median("_value").alias(output_col))


def _find_median_bounds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``_low`` and ``_high`` bounds enclosing each group's one or two middle values."""
    window = Window.partitionBy(*keys)
    value_bin = expr(
        f"floor(signum(_value) * log1p(abs(_value)) * {_BINS_PER_LOG_UNIT})"
    )
    histogram = df.groupBy(*keys, value_bin.alias("_bin")).agg(
        count("*").alias("n"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )
    return (
        histogram.withColumns(
            {
                "up_to": F.sum("n").over(window.orderBy("_bin")),
                "total": F.sum("n").over(window),
            }
        )
        .filter("2 * up_to >= total AND 2 * (up_to - n) <= total")
        .groupBy(*keys, col("total").alias("_group_rows"))
        .agg(F.min("low").alias("_low"), F.max("high").alias("_high"))
    )
