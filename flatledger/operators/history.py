"""Maintain the price history, a type-2 slowly changing dimension that versions only the price.

Merge rules for one day's sighting of an offer:

* a new offer is inserted as its first version;
* an unchanged price extends the current version to that day;
* a changed price closes the current version on its last-seen date and opens a new one,
  which keeps all other attributes as first seen;
* if either price is null nothing changes, and offers without a sighting are left unchanged.

Any number of days can be merged in one pass, with the same result as one merge per day. The rules
operate on narrow period rows and produce either a ``Revision`` for a stored history or full
versions. ``buckets`` is the history's bucket count; when given, only the sightings are shuffled.
"""

import datetime as dt
from enum import StrEnum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    every,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    when,
)

from flatledger.functions.offers import days_on_market
from flatledger.functions.series import split_runs
from flatledger.operators.sightings import (
    select_daily_sightings,
    first_sightings,
    filter_with_id,
)
from flatledger.operators.skew import (
    TASK_ROWS,
    join_lookup,
    get_setting,
    repartition_by_key,
)
from flatledger.operators.versions import current_versions
from flatledger.schemas import (
    HISTORY,
    OFFER_ID,
    OPEN_END_DATE,
    PERIOD,
    POINTERS,
    STAGING,
    conform_to_schema,
    empty_dataframe,
)
from flatledger.sources.buckets import repartition_by_bucket

# 4,096 blocks of ten million keys leave room for 40 billion new offers a day.
_SHARD_DIGITS = 3
_KEYS_PER_BLOCK = 10**7


class ChangeType(StrEnum):
    """The type of change applied to a version."""

    # Produced by a daily merge.
    INSERT = auto()
    EXTEND = auto()
    CLOSE = auto()
    OPEN = auto()
    # A no-op sighting, which is counted but not stored.
    IGNORE = auto()
    # Produced by a repair or rollback: the version is deleted, or upserted with the given values.
    REMOVE = auto()
    RESTATE = auto()
    # Produced by a rebuild: all versions are deleted.
    CLEAR = auto()

    @classmethod
    def whole(cls) -> list[str]:
        """Return the change types that are published with the version's attributes."""
        return [cls.INSERT.value, cls.OPEN.value, cls.RESTATE.value]


class Revision(NamedTuple):
    """The changes that one job applies to a stored history."""

    # End-of-day ``PERIOD`` snapshots, with ``ds``, ``source``, ``change`` and ``is_final``.
    changes: DataFrame
    # One row per offer whose changed periods do not reference any attributes yet.
    attributes: DataFrame | None = None


def to_periods(history: DataFrame) -> DataFrame:
    """Add the ``PERIOD`` pointer columns to full versions, each referencing its own attributes."""
    return history.selectExpr(
        "*", "sk_offer AS base_key", "bigint(NULL) AS attributes_revision"
    )


def join_periods(
    versions: DataFrame, periods: DataFrame, extra_column: str, by_offer: bool = False
) -> DataFrame:
    """Return each full version once per period that references it, or unchanged if none does.

    ``extra_column`` is passed through from ``periods``. ``by_offer`` makes the id the only join key
    to allow a bucketed join; every version must then have an id, and ids must not be heavily skewed.
    """
    period_columns = [
        name for name in PERIOD.names if name in HISTORY.names and name != OFFER_ID
    ]
    aliases = (
        f"{name} AS new_{name}" for name in (OFFER_ID, "base_key", *period_columns)
    )
    join_condition = expr(
        f"new_{OFFER_ID} = {OFFER_ID} AND new_base_key BETWEEN sk_offer AND sk_offer"
        if by_offer
        else f"new_base_key <=> sk_offer AND new_{OFFER_ID} <=> {OFFER_ID}"
    )
    merged_columns = {
        name: expr(f"IF(is_new, new_{name}, {name})") for name in period_columns
    }
    return (
        to_periods(versions)
        .join(
            periods.selectExpr(*aliases, "true AS is_new", extra_column),
            join_condition,
            "left",
        )
        .withColumns(merged_columns)
        .select(*HISTORY.names, *POINTERS.names, extra_column)
    )


def periods_to_changes(
    periods: DataFrame, change: ChangeType, day: dt.date
) -> DataFrame:
    """Convert periods to change rows for a ``Revision`` that is not a daily merge."""
    metadata_columns = f"DATE '{day}' AS ds", "string(NULL) AS source"
    return periods.selectExpr(
        *PERIOD.names, *metadata_columns, f"'{change}' AS change", "true AS is_final"
    )


def match_current(
    history: DataFrame, day: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Return one row per offer in ``day``, with its current version and resulting ``etl_action``.

    The action is ``insert``, ``update`` (same price), ``SCD2`` (new price) or null (no effect).
    """
    current = current_versions(history).selectExpr(
        OFFER_ID, "sk_offer", "price AS old_price", "offer_last_seen"
    )
    action = """CASE WHEN sk_offer IS NULL THEN 'insert'
                     WHEN price = old_price THEN 'update'
                     WHEN price != old_price THEN 'SCD2' END"""
    matched = repartition_by_bucket(select_daily_sightings(day), buckets).join(
        current, OFFER_ID, "left"
    )
    return matched.withColumn("etl_action", expr(action))


def compute_revision(
    periods: DataFrame, sightings: DataFrame, last_key: int, buckets: int | None = None
) -> Revision:
    """Compute the revision that merges ``sightings`` into their offers' current ``periods``."""
    runs = _assign_surrogate_keys(
        _build_price_runs(periods, sightings, buckets), sightings, lit(last_key)
    )
    # Repartition runs back into their buckets before exploding them to one row per day.
    changes = _build_daily_changes(repartition_by_bucket(runs, buckets))
    return Revision(changes, _find_new_offers(periods, sightings, buckets))


def find_out_of_order_offers(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """Find offers with a sighting on or before a day that their history already covers.

    A regular merge would apply those days out of order. ``since`` is the start date of the offer's
    earliest version that they can affect.
    """
    first_days = (
        filter_with_id(sightings).groupBy(OFFER_ID).agg(F.min("ds").alias("first_day"))
    )
    version_ranges = history.groupBy(OFFER_ID, "offer_last_seen").agg(
        F.min("price_start").alias("since")
    )
    return (
        version_ranges.join(first_days, OFFER_ID)
        .filter("offer_last_seen >= first_day")
        .groupBy(OFFER_ID)
        .agg(F.min("since").alias("since"))
    )


def infer_sightings(history: DataFrame) -> DataFrame:
    """Infer sightings from each version's first and last day, with a null ``source``."""
    boundary_dates = expr(
        "explode(array_distinct(array(price_start, offer_last_seen)))"
    )
    return conform_to_schema(history.withColumn("ds", boundary_dates), STAGING)


class OutOfOrderOffers(NamedTuple):
    """The offers that an out-of-order merge rebuilds, and the inputs needed to rebuild them."""

    # The materialized result of ``find_out_of_order_offers``.
    offers: DataFrame
    # Their versions, with pointer columns. Used to infer days that are no longer in staging.
    versions: DataFrame
    # Staged rows from previously merged days.
    merged_rows: DataFrame
    # The date under which their changes are published.
    day: dt.date


def compute_out_of_order_revision(
    periods: DataFrame,
    sightings: DataFrame,
    out_of_order: OutOfOrderOffers,
    last_key: int,
    buckets: int | None = None,
    keep_key_order: bool = True,
) -> Revision:
    """Like ``compute_revision``, but apply late sightings as if they had arrived in order.

    A version with an unchanged start date keeps its surrogate key. With ``keep_key_order`` it does
    so only if all earlier versions do, so that keys still increase within an offer.
    """
    unaffected_periods = join_lookup(
        periods, out_of_order.offers, [OFFER_ID], "left_anti"
    )
    replayed = join_lookup(
        out_of_order.merged_rows, out_of_order.offers, [OFFER_ID]
    ).filter("ds >= since")
    all_sightings = sightings.unionByName(replayed.drop("since"))
    all_sightings = all_sightings.unionByName(infer_sightings(out_of_order.versions))

    old_keys = out_of_order.versions.groupBy(
        OFFER_ID, expr("price_start AS opened_on")
    ).agg(F.max("sk_offer").alias("old_key"))
    keeps_key = isnotnull("old_key")
    if keep_key_order:
        keeps_key = every(keeps_key).over(
            Window.partitionBy(OFFER_ID).orderBy("opened_on")
        )
    runs = (
        _assign_surrogate_keys(
            _build_price_runs(unaffected_periods, all_sightings, buckets),
            sightings,
            lit(last_key),
        )
        .join(old_keys, [OFFER_ID, "opened_on"], "left")
        .withColumn(
            "sk_offer", when(keeps_key, col("old_key")).otherwise(col("sk_offer"))
        )
    )
    restate_values = {
        "change": f"'{ChangeType.RESTATE}'",
        "ds": f"DATE '{out_of_order.day}'",
        "source": "NULL",
    }
    changes = (
        join_lookup(_build_daily_changes(runs), out_of_order.offers, [OFFER_ID], "left")
        .filter("since IS NULL OR is_final")
        .withColumns(
            {
                c: expr(f"IF(since IS NULL, {c}, {value})")
                for c, value in restate_values.items()
            }
        )
        .drop("since")
    )
    removals = periods_to_changes(
        out_of_order.versions, ChangeType.REMOVE, out_of_order.day
    )
    return Revision(
        changes.unionByName(removals),
        _find_new_offers(unaffected_periods, all_sightings, buckets),
    )


def merge_sightings(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the full history after merging ``sightings`` in ascending date order."""
    return _build_merged_versions(history, sightings).drop("effect")


def compute_merge_effects(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the versions that a merge would write, with its ``effect`` on each."""
    return _build_merged_versions(history, sightings).filter("effect IS NOT NULL")


def build_history(sightings: DataFrame) -> DataFrame:
    """Build a new history from the given sightings."""
    return merge_sightings(empty_dataframe(sightings.sparkSession, HISTORY), sightings)


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions ``added``, ``removed`` or ``changed``, ignoring surrogate keys."""
    join_keys = [OFFER_ID, "price_start"]
    value_columns = ", ".join(
        name for name in HISTORY.names if name not in (*join_keys, "sk_offer")
    )
    return (
        old.selectExpr(*join_keys, f"struct({value_columns}) AS old")
        .join(
            new.selectExpr(*join_keys, f"struct({value_columns}) AS new"),
            join_keys,
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "old.price AS old_price",
            "new.price AS new_price",
            "old.offer_last_seen AS old_last_seen",
            "new.offer_last_seen AS new_last_seen",
        )
    )


def _get_candidate_prices(sightings: DataFrame, buckets: int | None) -> DataFrame:
    """Return candidate prices, including at least the lowest per offer, day and source.

    Most offers have one row per day, so the aggregation's hash table is as large as its input. For
    large tables, only hot offers are pre-aggregated.
    """

    def aggregate_min_price(prices: DataFrame) -> DataFrame:
        return prices.groupBy(OFFER_ID, "ds", "source").agg(
            F.min("price").alias("price")
        )

    prices = filter_with_id(sightings).select(OFFER_ID, "ds", "source", "price")
    row_count = sightings.count()
    if row_count <= get_setting(prices, TASK_ROWS):
        return repartition_by_bucket(aggregate_min_price(prices), buckets)
    return repartition_by_key(prices, OFFER_ID, aggregate_min_price, row_count, buckets)


def _winning_days(sightings: DataFrame, buckets: int | None) -> DataFrame:
    """Return a date-ordered ``series`` per offer, with each day's lowest price and its source."""
    sorted_prices = "sort_array(collect_list(struct(ds, price IS NULL AS is_unpriced, price, source)))"
    first_per_day = "filter(bids, (bid, at) -> at = 0 OR bids[at - 1].ds != bid.ds)"
    offers = (
        _get_candidate_prices(sightings, buckets)
        .groupBy(OFFER_ID)
        .agg(expr(f"{sorted_prices} AS bids"))
    )
    return offers.selectExpr(OFFER_ID, f"{first_per_day} AS series")


def _build_price_runs(
    periods: DataFrame, sightings: DataFrame, buckets: int | None
) -> DataFrame:
    """Split each sighted offer's days into constant-price runs, each a ``PERIOD`` not yet closed.

    The current version is prepended to the series as an undated sighting, so an existing offer's
    first ``run`` continues that version. Other runs have an ``opened_on`` date and no key yet.
    ``closed_by`` is the sighting that ends a run. The first run also lists ``ignored`` sightings.
    """
    current = current_versions(periods).select(
        OFFER_ID, struct(*PERIOD.names).alias("old")
    )
    seed_sighting = "struct(date(NULL) AS ds, false AS is_unpriced, old.price, string(NULL) AS source)"
    is_effective = "at = 0 OR day.price IS NOT NULL AND led[0].price IS NOT NULL"
    runs = split_runs(
        col("effective"), lambda prev, curr: prev["price"] != curr["price"]
    )
    return (
        _winning_days(sightings, buckets)
        .join(current, OFFER_ID, "left")
        .selectExpr(
            OFFER_ID,
            "old",
            f"IF(old IS NULL, series, array({seed_sighting}) || series) AS led",
        )
        .selectExpr(
            OFFER_ID,
            "old",
            f"filter(led, (day, at) -> {is_effective}) AS effective",
            f"filter(led, (day, at) -> NOT ({is_effective})) AS ignored",
        )
        .select(OFFER_ID, "old", "ignored", runs.alias("runs"))
        # Runs are never empty; a non-outer explode would evaluate them twice to check for that.
        .selectExpr("*", "posexplode_outer(runs) AS (run_no, run)")
        .selectExpr(
            "*",
            "run[0].ds AS opened_on",
            "element_at(run, -1).ds AS last_day",
            "IF(old IS NULL, runs[0][0].ds, old.offer_first_seen) AS offer_first_seen",
        )
        .withColumn("days", days_on_market("last_day"))
        .selectExpr(
            "IF(opened_on IS NULL, old.sk_offer, NULL) AS sk_offer",
            OFFER_ID,
            "run[0].price AS price",
            "offer_first_seen",
            "coalesce(last_day, old.offer_last_seen) AS offer_last_seen",
            "coalesce(days, old.offer_days_total) AS offer_days_total",
            "IF(opened_on IS NULL, old.row_actv_flg, true) AS row_actv_flg",
            "coalesce(opened_on, old.price_start) AS price_start",
            f"IF(opened_on IS NULL, old.price_end, DATE '{OPEN_END_DATE}') AS price_end",
            "old.base_key",
            "old.attributes_revision",
            "opened_on",
            "run_no > 0 AS is_repricing",
            "run",
            "get(runs, run_no + 1)[0] AS closed_by",
            "IF(run_no = 0, ignored, array()) AS ignored",
        )
    )


def _assign_surrogate_keys(
    runs: DataFrame, sightings: DataFrame, last_key: Column
) -> DataFrame:
    """Assign new versions keys above ``last_key``, ordered by day with inserts before repricings.

    The key range is split into blocks by day, version type and a hash of the offer id. Each block
    is numbered independently, so a task handles only a small fraction of even a very large day.
    Keys have gaps but do not depend on partitioning, so a retried task produces the same keys.
    """
    first_day = sightings.selectExpr("min(ds)").scalar()
    shard = f"bigint(conv(left(md5({OFFER_ID}), {_SHARD_DIGITS}), 16, 10))"
    block = f"(bigint(day_no) * 2 + int(is_repricing)) * {16**_SHARD_DIGITS} + {shard}"
    block_window = Window.partitionBy("block").orderBy(
        asc_nulls_last("opened_on"), OFFER_ID
    )
    checked_serial = f"IF(serial <= {_KEYS_PER_BLOCK}, serial, raise_error('too many versions in a day'))"
    new_key = last_key + expr(f"block * {_KEYS_PER_BLOCK} + {checked_serial}")
    return (
        runs.withColumn("day_no", greatest(datediff("opened_on", first_day), lit(0)))
        .withColumn("block", expr(block))
        .withColumn("serial", row_number().over(block_window))
        .withColumn("sk_offer", coalesce("sk_offer", new_key))
        .drop("day_no", "block", "serial")
    )


def _close_periods(periods: DataFrame, condition: str) -> DataFrame:
    """Close the periods that match ``condition`` on their last-seen date."""
    return periods.withColumns(
        {
            "row_actv_flg": expr(f"IF({condition}, false, row_actv_flg)"),
            "price_end": expr(f"IF({condition}, offer_last_seen, price_end)"),
        }
    )


def _build_daily_changes(runs: DataFrame) -> DataFrame:
    """Explode each run into end-of-day snapshots, plus one row per ignored sighting."""
    change = f"""CASE WHEN at > n_days THEN '{ChangeType.IGNORE}'
                      WHEN at = n_days THEN '{ChangeType.CLOSE}'
                      WHEN at > 0 THEN '{ChangeType.EXTEND}'
                      WHEN is_repricing THEN '{ChangeType.OPEN}' ELSE '{ChangeType.INSERT}' END"""
    is_final = "at = n_days - int(closed_by IS NULL) AS is_final"
    daily_periods = (
        runs.withColumn("n_days", size("run"))
        .selectExpr(
            "*", "posexplode_outer(run || array(closed_by) || ignored) AS (at, day)"
        )
        .filter("day.ds IS NOT NULL")
        .withColumn("seen_on", expr("IF(at < n_days, day.ds, NULL)"))
        .withColumns(
            {
                "offer_last_seen": coalesce("seen_on", "offer_last_seen"),
                "offer_days_total": coalesce(
                    days_on_market("seen_on"), "offer_days_total"
                ),
            }
        )
    )
    metadata_columns = "day.ds", "day.source", f"{change} AS change", is_final
    return _close_periods(daily_periods, "at = n_days").selectExpr(
        *PERIOD.names, *metadata_columns
    )


def _find_new_offers(
    periods: DataFrame, sightings: DataFrame, buckets: int | None
) -> DataFrame:
    """Return the first sighting of each offer that has no current version."""
    existing_ids = current_versions(periods).select(OFFER_ID)
    return repartition_by_bucket(first_sightings(sightings), buckets).join(
        existing_ids, OFFER_ID, "left_anti"
    )


def _build_merged_versions(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """Build full versions with the merge's ``effect`` on each, joining the wide columns only once.

    A run takes its attributes from the matched version, falling back to the offer's first sighting.
    Versions without a run pass through unchanged.
    """
    last_key = history.selectExpr("coalesce(max(sk_offer), 0)").scalar()
    effect = """CASE WHEN is_repricing THEN 'opened' WHEN opened_on IS NOT NULL THEN 'inserted'
        WHEN closed_by IS NOT NULL THEN 'closed' WHEN size(run) > 1 THEN 'extended' END"""
    runs = _close_periods(
        _build_price_runs(to_periods(history), sightings, None), "closed_by IS NOT NULL"
    )
    keyed_runs = _assign_surrogate_keys(
        runs.withColumn("effect", expr(effect)), sightings, last_key
    )
    base_versions = history.unionByName(
        conform_to_schema(first_sightings(sightings), HISTORY)
    )
    versions = join_periods(base_versions, keyed_runs, "effect")
    return versions.filter("base_key IS NOT NULL OR effect IS NOT NULL").drop(
        *POINTERS.names
    )
