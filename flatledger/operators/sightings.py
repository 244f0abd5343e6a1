"""Deduplicate raw sightings to one row per offer and day.

A promoted listing can account for 10% of all rows. Every function here reduces these rows before
the first shuffle; after that, an offer has at most one row per calendar day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
)

from flatledger.operators.key_filter import bloom_filter_rows
from flatledger.operators.skew import (
    TASK_ROWS,
    deduplicate_wide_rows,
    first_rows,
    get_setting,
    repartition_by_key,
)
from flatledger.schemas import OFFER_ID, STAGING, STRING

# Below this average row count per offer, prefiltering to one day per offer is not selective enough.
_PREFILTER_ROW_THRESHOLD = 8


def dedup_order() -> list[Column]:
    """Return the deduplication sort order: lowest price, then the other columns in schema order."""
    tiebreakers = [
        name for name in STAGING.names if name not in ("ds", OFFER_ID, "price")
    ]
    return [asc_nulls_last(name) for name in ("price", *tiebreakers)]


def filter_with_id(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null offer ID."""
    return rows.filter(f"{OFFER_ID} IS NOT NULL")


def filter_missing_id(rows: DataFrame) -> DataFrame:
    """Return the rows with a null offer ID."""
    return rows.filter(f"{OFFER_ID} IS NULL")


def nullify_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in the staging columns, as a snapshot round trip does."""
    string_columns = [field.name for field in STAGING if field.dataType == STRING]
    return rows.withColumns(
        {name: expr(f"nullif({name}, '')") for name in string_columns}
    )


def deduplicate_sightings(rows: DataFrame) -> DataFrame:
    """Select the staging columns, replace empty strings with null, and drop exact duplicates."""
    return deduplicate_wide_rows(
        nullify_empty_strings(rows.selectExpr(*STAGING.names)), OFFER_ID
    )


def select_daily_sightings(sightings: DataFrame) -> DataFrame:
    """Return the top-ranked sighting for each offer and day, according to ``dedup_order``."""
    return first_rows(filter_with_id(sightings), ["ds", OFFER_ID], dedup_order())


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Return the top-ranked sighting from each offer's first day."""
    return _select_sighting_per_offer(sightings, F.min, asc("ds"))


def last_sightings(sightings: DataFrame) -> DataFrame:
    """Return the top-ranked sighting from each offer's last day."""
    return _select_sighting_per_offer(sightings, F.max, desc("ds"))


def dedup_by_key(sightings: DataFrame) -> DataFrame:
    """Return ``select_daily_sightings`` with input row and distinct price counts for each key."""
    key_counts = (
        filter_with_id(sightings)
        .groupBy("ds", OFFER_ID)
        .agg(count("*").alias("n_rows"), count_distinct("price").alias("n_prices"))
    )
    deduplicated = select_daily_sightings(sightings).join(key_counts, ["ds", OFFER_ID])
    return deduplicated.selectExpr(*STAGING.names, "n_rows", "n_prices")


def build_price_series(sightings: DataFrame) -> DataFrame:
    """Return one row per offer with ``series``, a date-sorted array of its lowest daily prices."""
    return (
        filter_with_id(sightings)
        .groupBy(OFFER_ID, "ds")
        .agg(F.min("price").alias("price"))
        .groupBy(OFFER_ID)
        .agg(expr("sort_array(collect_list(struct(ds, price))) AS series"))
    )


def _select_sighting_per_offer(
    sightings: DataFrame, day_agg: Callable[[str], Column], day_order: Column
) -> DataFrame:
    """Return each offer's top-ranked sighting from the day that sorts first by ``day_order``.

    Ranking sorts every row in an input split, and a staging split decompresses to millions of wide
    rows. Large tables are therefore prefiltered, without a shuffle, by a Bloom filter built from
    IDs and dates only. If offers have too few rows for that to help, the table is repartitioned
    into small tasks instead.
    """

    def select_first(candidates: DataFrame) -> DataFrame:
        return first_rows(candidates, [OFFER_ID], [day_order, *dedup_order()])

    rows = filter_with_id(sightings)
    row_count = sightings.count()
    if row_count <= get_setting(rows, TASK_ROWS):
        return select_first(rows)
    selected_days = rows.groupBy(OFFER_ID, isnull("ds")).agg(day_agg("ds").alias("ds"))
    offer_count = selected_days.count()
    if row_count < offer_count * _PREFILTER_ROW_THRESHOLD:
        return select_first(repartition_by_key(rows, OFFER_ID, select_first, row_count))
    return select_first(
        bloom_filter_rows(rows, selected_days, [OFFER_ID, "ds"], offer_count)
    )
