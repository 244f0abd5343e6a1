"""Queries for snapshots, staging and the daily ETL run."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import catalog, monitoring, records, sightings, tracker
from flatledger.plans.daily import run_outstanding
from flatledger.plans.snapshots import store_offers
from flatledger.plans.staging import purge_staging, stage_snapshots
from flatledger.queries import inputs
from flatledger.sources.offers import JsonFeed
from flatledger.sources.tables import read_table


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days of stored pages into an empty warehouse and return its history."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    run_outstanding(warehouse, [inputs.crawl(spark, data_dir)])
    return inputs.format_for_export(warehouse.history())


def daily_etl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending extract, stage and merge steps and return the history."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    warehouse.adopt_snapshots(inputs.restore_snapshot_folder(spark, data_dir))
    run_outstanding(warehouse, [inputs.crawl(spark, data_dir)])
    return inputs.format_for_export(warehouse.history())


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending steps and return a row count reconciliation per source and day."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    warehouse.adopt_snapshots(inputs.restore_snapshot_folder(spark, data_dir))
    return run_outstanding(warehouse, [inputs.crawl(spark, data_dir)]).row_counts()


def custom_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid JSON feed batches into an empty warehouse and return its history."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    run_outstanding(warehouse, [JsonFeed(inputs.feed(spark, data_dir))])
    return inputs.format_for_export(warehouse.history())


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed batch has a consistent field layout and no unknown fields."""
    parsed_df = records.parse_payloads(inputs.feed(spark, data_dir))
    return records.check_batches(parsed_df).drop("refusal")


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each feed record to the staging schema or report its validation error."""
    return records.parse_payloads(inputs.feed(spark, data_dir)).drop("layout")


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging as one CSV snapshot per source and day, and return the written rows."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    store_offers(warehouse, inputs.staging(spark, data_dir))
    return warehouse.snapshot_rows()


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse snapshot records into typed columns, reporting errors that would fail the load."""
    lines_df = read_table(spark, data_dir, "snapshot_lines")
    return records.parse_snapshot_lines(lines_df).drop("csv_line")


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days have a snapshot and which others can be backfilled from stored pages."""
    lines_df = read_table(spark, data_dir, "snapshot_lines")
    return catalog.snapshot_catalog(
        lines_df, read_table(spark, data_dir, "listing_pages")
    )


def stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid snapshots that are not yet staged and return the added rows."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, tracker="etl_tracker")
    stage_snapshots(
        warehouse.adopt_snapshots(inputs.restore_snapshot_folder(spark, data_dir))
    )
    return warehouse.staging()


def staging_retention(
    spark: SparkSession, data_dir: str, keep_days: int = 3
) -> DataFrame:
    """Purge safely merged days from a staging copy; return daily row counts before and after."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, tracker="etl_tracker")
    with warehouse.transaction() as txn:
        txn.save_staging(inputs.staging(spark, data_dir))
    return purge_staging(warehouse, keep_days)


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source and day as unstaged, pending, merged or late."""
    return tracker.load_status(
        inputs.tracker(spark, data_dir), inputs.staging(spark, data_dir)
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and offers per source and day, flagging low-volume crawls."""
    return monitoring.batch_counts(inputs.staging(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per field and batch to detect fields no longer populated."""
    return monitoring.profile_fields(inputs.staging(spark, data_dir))


def sample_offers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one random offer per batch for inspection."""
    return monitoring.sample_offers(inputs.staging(spark, data_dir), seed)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive batches to report new, returning, retained, repriced and removed offers."""
    return monitoring.diff_days(inputs.staging(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging to one row per offer and day, with the number of candidate rows."""
    return sightings.dedup_by_key(inputs.staging(spark, data_dir))
