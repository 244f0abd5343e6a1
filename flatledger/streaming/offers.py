"""Offer-level streaming jobs over sightings: price drop alerts and listing periods (spells).

Rows may arrive out of order and arbitrarily late. Each job stores one row per offer, holding its
daily price series and the findings derived from it. Each micro-batch recomputes the rows of the
affected offers, which inserts, updates or retracts findings in one step. The tables are
partitioned by last-seen month, and unaffected partitions are not rewritten.

Spark's built-in per-key state would send all rows of a hot key, such as a promoted listing, to one
task. To avoid that skew, each batch is pre-aggregated to one price per offer and day.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    datediff,
    expr,
    size,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from flatledger.functions.series import map_adjacent_pairs, split_runs
from flatledger.operators.sightings import build_price_series
from flatledger.schemas import DATE, LONG, MONEY, OFFER_ID, STRING, build_schema
from flatledger.sources.store import Store, Table
from flatledger.streaming.batches import upsert_changes, start_stream


def _define_findings_table(name: str, finding_schema: StructType) -> Table:
    series_type = ArrayType(build_schema(ds=DATE, price=MONEY))
    schema = build_schema(
        offer_source_id=STRING,
        last_ds=DATE,
        series=series_type,
        findings=ArrayType(finding_schema),
    )
    return Table(name, schema)


PRICE_ALERTS = _define_findings_table(
    "price_alerts",
    build_schema(ds=DATE, previous_ds=DATE, old_price=MONEY, new_price=MONEY),
)
SPELLS = _define_findings_table(
    "spells",
    build_schema(spell_start=DATE, spell_end=DATE, days_seen=LONG, min_price=MONEY),
)


def track_price_drops(
    sightings: DataFrame,
    store: Store,
    min_drop_ratio: Decimal = Decimal("0.05"),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``PRICE_ALERTS``: drops of at least ``min_drop_ratio`` since the last day seen."""
    price_changes = map_adjacent_pairs(
        col("series"),
        lambda prev, curr: struct(
            curr["ds"].alias("ds"),
            prev["ds"].alias("previous_ds"),
            prev["price"].alias("old_price"),
            curr["price"].alias("new_price"),
        ),
    )
    alerts = F.filter(
        price_changes,
        lambda change: change["new_price"]
        <= change["old_price"] * (1 - min_drop_ratio),
    )
    return _track_price_series(
        sightings.filter("price > 0"), store, PRICE_ALERTS, alerts, every
    )


def track_spells(
    sightings: DataFrame, store: Store, max_gap_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SPELLS`` by sessionizing sightings that are at most ``max_gap_days`` apart."""
    runs = split_runs(
        col("series"),
        lambda prev, curr: datediff(curr["ds"], prev["ds"]) > max_gap_days,
    )
    spells = transform(
        runs,
        lambda run: struct(
            array_min(run["ds"]).alias("spell_start"),
            array_max(run["ds"]).alias("spell_end"),
            size(run).alias("days_seen"),
            array_min(run["price"]).alias("min_price"),
        ),
    )
    return _track_price_series(sightings, store, SPELLS, spells, every)


def read_findings(store: Store, table: Table) -> DataFrame:
    """Read ``PRICE_ALERTS`` or ``SPELLS`` as of the last batch, with one row per alert or spell."""
    return store.read(table).selectExpr(OFFER_ID, "inline(findings)")


def _track_price_series(
    sightings: DataFrame,
    store: Store,
    table: Table,
    findings: Column,
    every: str | None,
) -> StreamingQuery:
    """Maintain each offer's daily price ``series`` and its derived ``findings`` in ``table``."""
    by_day = split_runs(col("pooled"), lambda prev, curr: prev["ds"] != curr["ds"])
    daily_min_expr = "transform(by_day, day -> struct(day[0].ds AS ds, array_min(day.price) AS price))"

    def merge_series(df: DataFrame) -> DataFrame:
        combined_series = expr("sort_array(flatten(collect_list(series))) AS pooled")
        return (
            df.groupBy(OFFER_ID)
            .agg(F.max("last_ds").alias("last_ds"), combined_series)
            .withColumn("by_day", by_day)
            .withColumn("series", expr(daily_min_expr))
            .withColumn("findings", findings)
        )

    def process_batch(batch_df: DataFrame, txn: Store) -> None:
        offers = build_price_series(batch_df).withColumn(
            "last_ds", array_max("series.ds")
        )
        upsert_changes(txn, table, offers, [OFFER_ID], "last_ds", merge_series)

    return start_stream(
        table.name,
        sightings.select(OFFER_ID, "ds", "price"),
        store,
        process_batch,
        every,
    )
