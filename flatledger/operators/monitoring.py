"""Monitor daily staging batches: volume, field profiles and changes between batches.

Windows partitioned by source run over daily aggregates; those by offer, over one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lag, sort_array, unix_date

from flatledger.operators.sightings import filter_with_id
from flatledger.operators.tracker import SOURCE_DAY_KEY
from flatledger.schemas import OFFER, OFFER_ID, STAGING


def batch_counts(
    staging: DataFrame, lookback_batches: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Count rows and offers per source and day, flagging unusually small batches.

    ``usual_offers`` is the rolling median over the source's previous ``lookback_batches`` batches.
    """
    per_offer = (
        staging.groupBy(*STAGING.names)
        .agg(count("*").alias("copies"))
        .groupBy(*SOURCE_DAY_KEY, OFFER_ID)
        .agg(F.sum("copies").alias("copies"), count("*").alias("variants"))
    )
    batches = per_offer.groupBy(*SOURCE_DAY_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.sum("variants").alias("n_distinct_rows"),
        F.expr(f"sum(IF({OFFER_ID} IS NULL, copies, 0)) AS n_null_ids"),
        count(OFFER_ID).alias("n_offers"),
    )
    lookback_window = (
        Window.partitionBy("source").orderBy("ds").rowsBetween(-lookback_batches, -1)
    )
    median = "(get(recent, int((size(recent) - 1) / 2)) + get(recent, int(size(recent) / 2))) / 2"
    return (
        batches.withColumn(
            "recent", sort_array(collect_list("n_offers").over(lookback_window))
        )
        .withColumn("usual_offers", F.expr(median))
        .withColumn(
            "is_short", F.expr(f"(n_offers < {min_ratio:f} * usual_offers) IS TRUE")
        )
        .drop("recent")
    )


def profile_fields(staging: DataFrame) -> DataFrame:
    """Count nulls and distinct values for each offer field per source and day."""
    # Adding zero normalizes -0.0 to 0.0; as strings they would count as two distinct values.
    field_exprs = {name: name for name in OFFER.names} | {"area": "area + 0"}
    stack_args = ", ".join(
        f"'{name}', string({expr})" for name, expr in field_exprs.items()
    )
    field_window = Window.partitionBy("source", "field").orderBy("ds")
    return (
        staging.selectExpr(
            *SOURCE_DAY_KEY,
            f"stack({len(field_exprs)}, {stack_args}) AS (field, value)",
        )
        .groupBy(*SOURCE_DAY_KEY, "field", "value")
        .agg(count("*").alias("n"))
        .groupBy(*SOURCE_DAY_KEY, "field")
        .agg(
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            count("value").alias("n_distinct"),
            F.expr("sum(IF(value IS NULL, n, 0)) / sum(n) AS null_share"),
        )
        .withColumn("previous_null_share", lag("null_share").over(field_window))
    )


def sample_offers(staging: DataFrame, seed: int = 0) -> DataFrame:
    """Sample one offer from each batch, uniformly over offer ids.

    The sort key is a hash of seed, batch and id, so samples are reproducible and independent
    across batches.
    """
    sort_key = f"md5(concat_ws('|', '{seed:d}', source, string(ds), {OFFER_ID}))"
    return (
        _daily_min_prices(staging)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            count("*").alias("n_offers"),
            F.expr(f"min(struct({sort_key} AS lot, {OFFER_ID}, price)) AS drawn"),
        )
        .selectExpr(*SOURCE_DAY_KEY, "n_offers", f"drawn.{OFFER_ID}", "drawn.price")
    )


def diff_days(staging: DataFrame) -> DataFrame:
    """Count new, returned, kept, repriced and removed offers versus the source's previous batch."""
    offer_window = Window.partitionBy("source", OFFER_ID).orderBy("ds")
    # Aggregate offers by the date they were previously seen, so the source's previous batch date
    # is computed over these counts rather than over every offer.
    transition_counts = (
        _daily_min_prices(staging)
        .withColumns(
            {
                "seen_on": lag("ds").over(offer_window),
                "old_price": lag("price").over(offer_window),
            }
        )
        .groupBy(*SOURCE_DAY_KEY, "seen_on")
        .agg(count("*").alias("n"), F.expr("count_if(price != old_price) AS repriced"))
    )
    source_window = Window.partitionBy("source").orderBy(unix_date("ds"))
    previous_day = F.max("ds").over(
        source_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        transition_counts.withColumn("previous_ds", previous_day)
        .groupBy(*SOURCE_DAY_KEY, "previous_ds")
        .agg(
            F.expr("sum(IF(seen_on IS NULL, n, 0)) AS n_new"),
            F.expr("sum(IF(seen_on < previous_ds, n, 0)) AS n_returned"),
            F.expr("sum(IF(seen_on = previous_ds, n, 0)) AS n_kept"),
            F.expr("sum(IF(seen_on = previous_ds, repriced, 0)) AS n_repriced"),
            F.sum("n").alias("n_offers"),
        )
        .withColumn("n_gone", lag("n_offers", 1, 0).over(source_window) - col("n_kept"))
        .drop("n_offers")
    )


def _daily_min_prices(staging: DataFrame) -> DataFrame:
    return (
        filter_with_id(staging)
        .groupBy(*SOURCE_DAY_KEY, OFFER_ID)
        .agg(F.min("price").alias("price"))
    )
