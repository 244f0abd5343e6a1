"""Queries that build, read and validate the price history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import audit, versions
from flatledger.plans import merging
from flatledger.plans.replica import replicate
from flatledger.plans.rollback import roll_back
from flatledger.queries import inputs
from flatledger.sources.scratch import create_scratch_folder
from flatledger.sources.store import Store
from flatledger.sources.tables import stream_table
from flatledger.streaming.announcements import merge_announced_days

MERGE_DAY = dt.date(2020, 10, 1)
ROLLBACK_DAY = dt.date(2020, 9, 25)
AS_OF_DAY = dt.date(2020, 3, 15)


def change_classify(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Dry-run a day's merge and return each offer with its matched version and merge action."""
    return merging.preview_merge(inputs.create_seeded_warehouse(spark, data_dir), day)


def scd2_merge(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Merge one staged day and return the history."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    merging.merge_day(warehouse, day)
    return inputs.format_for_export(warehouse.history())


def scd2_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending staged days and return the history."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    merging.merge_pending(warehouse)
    return inputs.format_for_export(warehouse.history())


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending days, sync a history replica from the change feed, and return the feed.

    The feed has one row per day and version inserted or updated on that day.
    """
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    replica = Store(spark, create_scratch_folder(spark, "replica"))
    replicate(warehouse, replica)
    merging.merge_pending(warehouse)
    replicate(warehouse, replica)
    return inputs.format_for_export(warehouse.ledger().changes().drop("revision"))


def merge_rollback(
    spark: SparkSession, data_dir: str, day: dt.date = ROLLBACK_DAY
) -> DataFrame:
    """Roll back all merges after ``day`` and return the history."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    roll_back(warehouse, day)
    return inputs.format_for_export(warehouse.history())


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from all staged data and return it."""
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, staging="staged_offers"
    )
    merging.rebuild_history(warehouse)
    return inputs.format_for_export(warehouse.history())


def late_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge days in arrival order, backfill late-arriving days, and return the changes."""
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, staging="staged_offers"
    )
    merge_announced_days(
        stream_table(spark, data_dir, "etl_tracker"), warehouse
    ).awaitTermination()
    return merging.repair_late_days(warehouse)


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's current version, first price, days on market and days since last seen."""
    return versions.current_offers(inputs.history(spark, data_dir))


def market_as_of(
    spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY
) -> DataFrame:
    """Return the active offers and their prices as of ``day``."""
    return versions.market_as_of(inputs.history(spark, data_dir), day)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price change with its size and the duration of the previous price."""
    return versions.price_changes(inputs.history(spark, data_dir))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the merge invariants in the history."""
    return audit.audit_history(inputs.history(spark, data_dir))


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history against each sighting it should already contain."""
    return audit.reconcile_history(
        inputs.staging(spark, data_dir),
        inputs.history(spark, data_dir),
        inputs.tracker(spark, data_dir),
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose current attributes differ from the fixed attributes in the history."""
    return audit.attribute_drift(
        inputs.staging(spark, data_dir), inputs.history(spark, data_dir)
    )
