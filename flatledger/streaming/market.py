"""Market-level streaming jobs over sightings: weekly supply and bargain detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr
from pyspark.sql.streaming import StreamingQuery

from flatledger.functions.offers import has_price_and_area, all_not_null, price_per_m2
from flatledger.operators.medians import exact_median
from flatledger.operators.skew import HotGroups, get_hot_group_sizes, join_lookup
from flatledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    OFFER_ID,
    STRING,
    build_schema,
)
from flatledger.sources.scratch import cached
from flatledger.sources.store import Store, Table
from flatledger.streaming.batches import upsert_changes, start_stream

_WEEK_KEY_SCHEMA = build_schema(week_start=DATE, city=STRING, offer_type=STRING)
_PRICE_RANGE_SCHEMA = build_schema(min_price=MONEY, max_price=MONEY)
# Partitioned by week. `weekdays` is a bitmask of the days of the week on which the offer was seen.
OFFER_WEEKS = Table(
    "offer_weeks",
    build_schema(
        _WEEK_KEY_SCHEMA,
        build_schema(offer_source_id=STRING, weekdays=INT),
        _PRICE_RANGE_SCHEMA,
    ),
)
WEEKLY_MARKET = Table(
    "weekly_market",
    build_schema(
        _WEEK_KEY_SCHEMA,
        build_schema(n_offers=LONG, n_offer_days=LONG),
        _PRICE_RANGE_SCHEMA,
    ),
)

_DISTRICT_KEY_SCHEMA = build_schema(city=STRING, district=STRING, offer_type=STRING)
BENCHMARKS = Table(
    "benchmarks", build_schema(_DISTRICT_KEY_SCHEMA, benchmark_m2=DOUBLE)
)
BARGAINS = Table(
    "bargains",
    build_schema(
        build_schema(offer_source_id=STRING),
        _DISTRICT_KEY_SCHEMA,
        first_ds=DATE,
        best_price=MONEY,
        benchmark_m2=DOUBLE,
    ),
)


def track_weekly_market(
    sightings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``WEEKLY_MARKET``: exact offer counts and price range per week, city and offer type.

    Each batch reads and rewrites only the affected weekly partitions, however late its rows are.
    """
    min_price = expr("min(min_price) AS min_price")
    max_price = expr("max(max_price) AS max_price")

    def process_batch(batch_df: DataFrame, txn: Store) -> None:
        partition_col = expr("string(week_start)")
        affected_weeks = [
            week for (week,) in batch_df.select(partition_col).distinct().collect()
        ]
        offer_weeks = (
            batch_df.unionByName(txn.read(OFFER_WEEKS, affected_weeks))
            .groupBy(*_WEEK_KEY_SCHEMA.names, OFFER_ID)
            .agg(bit_or("weekdays").alias("weekdays"), min_price, max_price)
        )
        txn.replace_parts(OFFER_WEEKS, offer_weeks, partition_col)
        n_offers = expr("count(*) n_offers")
        n_offer_days = expr("sum(bit_count(weekdays)) n_offer_days")
        by_week = txn.read(OFFER_WEEKS, affected_weeks).groupBy(*_WEEK_KEY_SCHEMA.names)
        txn.replace_parts(
            WEEKLY_MARKET,
            by_week.agg(n_offers, n_offer_days, min_price, max_price),
            partition_col,
        )

    stream_df = sightings.filter(
        all_not_null(OFFER_ID, "city", "offer_type")
    ).selectExpr(
        "date_sub(ds, weekday(ds)) AS week_start",
        "city",
        "offer_type",
        OFFER_ID,
        "shiftleft(1, weekday(ds)) AS weekdays",
        "price AS min_price",
        "price AS max_price",
    )
    return start_stream(WEEKLY_MARKET.name, stream_df, store, process_batch, every)


def flag_bargains(
    sightings: DataFrame,
    history: DataFrame,
    store: Store,
    threshold: float = 0.85,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``BARGAINS``: offers priced below ``threshold`` times their district's median.

    Prices are compared per square metre. The medians are computed from ``history`` on the first run
    and persisted, so results are consistent across restarts. Each batch upserts every bargain's
    earliest date and lowest price into the table, so the Spark query is stateless.
    """
    district_keys = _DISTRICT_KEY_SCHEMA.names
    is_valid = all_not_null(OFFER_ID, *district_keys) & has_price_and_area()
    with store.transaction() as txn:
        if not txn.parts(BENCHMARKS):
            versions = history.filter(is_valid)
            medians = exact_median(
                versions, district_keys, price_per_m2(), "benchmark_m2"
            )
            txn.append(BENCHMARKS, medians)

    benchmarks = store.read(BENCHMARKS)
    merge_keys = [OFFER_ID, *district_keys]

    def merge_bargains(df: DataFrame) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("first_ds", "best_price"))
        return df.groupBy(*merge_keys, "benchmark_m2").agg(*min_exprs)

    def process_batch(batch_df: DataFrame, txn: Store) -> None:
        with cached(get_hot_group_sizes(batch_df, district_keys)) as hot_group_sizes:
            bargains_df = (
                join_lookup(
                    batch_df,
                    benchmarks,
                    district_keys,
                    hot=HotGroups(hot_group_sizes, district_keys),
                )
                .filter(F.round(price_per_m2() / col("benchmark_m2"), 6) < threshold)
                .withColumnsRenamed({"ds": "first_ds", "price": "best_price"})
            )
            upsert_changes(
                txn,
                BARGAINS,
                merge_bargains(bargains_df),
                merge_keys,
                "first_ds",
                merge_bargains,
            )

    stream_df = sightings.filter(is_valid).select(*merge_keys, "ds", "price", "area")
    return start_stream(BARGAINS.name, stream_df, store, process_batch, every)
