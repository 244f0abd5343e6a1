"""Individual load steps and checks, for previewing what a run would do."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession

from flatledger.operators import catalog, records, sightings, tracker
from flatledger.plans.daily import run_outstanding
from flatledger.plans.staging import stage_snapshots
from flatledger.queries import inputs
from flatledger.queries.loading import load_status, snapshot_catalog
from flatledger.schemas import STAGING
from flatledger.sources.offers import JsonFeed, ProducedOffers, read_all_offers
from flatledger.sources.tables import read_table


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed records in snapshot column order, including day and source."""
    conformed_df = records.parse_payloads(inputs.feed(spark, data_dir))
    return conformed_df.filter("problem IS NULL").selectExpr(*STAGING.names)


def custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds end to end through a Python producer and return the staged rows."""

    def parse_payload(message: Row) -> Iterator[dict]:
        yield json.loads(message.payload or "", parse_int=str, parse_float=str)

    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    run_outstanding(
        warehouse, [ProducedOffers(inputs.feed(spark, data_dir), parse_payload)]
    )
    return warehouse.staging()


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records from all crawl and feed sources."""
    return read_all_offers(
        [inputs.crawl(spark, data_dir), JsonFeed(inputs.feed(spark, data_dir))]
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows without the exact duplicates caused by promoted offers."""
    return sightings.deduplicate_sightings(inputs.staging(spark, data_dir))


def snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot files with the source and day parsed from their names."""
    return catalog.snapshot_files(read_table(spark, data_dir, "snapshot_lines"))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that have stored pages but no snapshot yet."""
    missing_df = snapshot_catalog(spark, data_dir).filter("state = 'to_extract'")
    return missing_df.select("source", "ds", "n_pages")


def unstaged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots not marked as staged in the tracker."""
    files_df = snapshot_names(spark, data_dir)
    return tracker.filter_unstaged_days(
        files_df, inputs.tracker(spark, data_dir)
    ).select(files_df.columns)


def mergeable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged days after their source's high-water mark, with row counts."""
    return (
        load_status(spark, data_dir)
        .filter("state = 'pending'")
        .select("source", "ds", "n_rows")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest merged day and backlog size."""
    return tracker.summarize_backlog(load_status(spark, data_dir))


def load_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending snapshots and return the tracker with one row per source and day."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, tracker="etl_tracker")
    stage_snapshots(
        warehouse.adopt_snapshots(inputs.restore_snapshot_folder(spark, data_dir))
    )
    return tracker.aggregate_tracker(warehouse.tracker())
