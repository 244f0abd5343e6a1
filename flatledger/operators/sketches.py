"""Low-cost approximate aggregations over staging, using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    unix_date,
    xxhash64,
)

from flatledger.functions.offers import all_not_null
from flatledger.schemas import OFFER_ID

# 2**13 registers give a standard error of 1.2%.
_HLL_LOG_REGISTERS = 13
# Quantiles have a relative rank error of at most 0.1%.
_QUANTILE_ACCURACY = 1000
# Sketches are merged in two stages, so that no task receives one from every input split.
_MERGE_GROUPS = 64


def trailing_distinct_offers(staging: DataFrame, days: int = 28) -> DataFrame:
    """Estimate the distinct offer count over the trailing ``days`` days, per city and day.

    Staging is scanned once to build a HyperLogLog sketch per city and day. The sketches are then
    merged over the window.
    """
    window = (
        Window.partitionBy("city").orderBy(unix_date("ds")).rangeBetween(1 - days, 0)
    )
    # Hash the IDs because the sketch ignores empty strings, which are valid IDs.
    sketch = hll_sketch_agg(xxhash64(OFFER_ID), _HLL_LOG_REGISTERS)
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return (
        staging.filter(all_not_null(OFFER_ID, "city"))
        .groupBy("city", "ds")
        .agg(sketch.alias("sketch"))
        .select("city", "ds", estimate.alias(f"offers_{days}d"))
    )


def price_quantiles(
    staging: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate monthly price quantiles by city and offer type, counting each offer once per day."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        staging.filter(all_not_null(OFFER_ID, "city", "offer_type", "price"))
        .groupBy(OFFER_ID, "ds", "city", "offer_type")
        .agg(F.min("price").alias("price"))
        .groupBy(trunc("ds", "month").alias("month_start"), "city", "offer_type")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("price", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{i}] AS p{percentile:d}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitters(
    staging: DataFrame,
    columns: Sequence[str] = (OFFER_ID, "offer_source", "city"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find and count the values of string ``columns`` that occur in at least ``min_share`` of rows.

    Values below half that share are never reported. Only frequent-items sketches are shuffled,
    sized to keep the frequency error below a tenth of ``min_share``.
    """
    max_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    partial_sketches = staging.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("total"),
        *(
            expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
            for name in columns
        ),
    )
    map_entries = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k})"
        for name in columns
    )
    # Group by a constant so that an empty table, which has no sketches to merge, returns no rows.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(F.sum("total").alias("total"), expr(f"map({map_entries}) AS tops"))
        .selectExpr("total", "explode(tops) AS (field, top)")
        .selectExpr("total", "field", "inline(top) AS (value, n_rows)")
        .filter(
            isnotnull("value") & (col("n_rows") >= col("total") * (0.75 * min_share))
        )
        .drop("total")
    )
