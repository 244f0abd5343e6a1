"""Helpers that set up job inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flatledger.operators.pages import offer_cards
from flatledger.schemas import RAW_PAGES
from flatledger.sources.files import Folder
from flatledger.sources.offers import StoredPages
from flatledger.sources.scratch import create_scratch_folder
from flatledger.sources.snapshots import write_lines
from flatledger.sources.tables import (
    read_table,
    table_path,
    use_all_cores,
    write_start_urls,
)
from flatledger.sources.warehouse import Warehouse


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history merged so far."""
    return read_table(spark, data_dir, "offer_history")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged sightings."""
    return read_table(spark, data_dir, "staged_offers")


def tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ETL load tracker."""
    return read_table(spark, data_dir, "etl_tracker")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored result pages, partitioned for parsing on all cores."""
    return use_all_cores(read_table(spark, data_dir, "listing_pages"), "page_id")


def damaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages stored as raw bytes, using the column names of regular stored pages."""
    raw_pages_df = spark.read.schema(RAW_PAGES).parquet(
        table_path(data_dir, "damaged_pages")
    )
    return use_all_cores(raw_pages_df.withColumnRenamed("body", "html"), "page_id")


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer cards from all stored pages."""
    return offer_cards(pages(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON records of the custom sources, partitioned for parsing on all cores."""
    return use_all_cores(read_table(spark, data_dir, "feed_records"), "record_id")


def crawl(spark: SparkSession, data_dir: str, **options) -> StoredPages:
    """Create an offer source from the stored crawl."""
    start_urls_df = read_table(spark, data_dir, "start_urls")
    places_df = read_table(spark, data_dir, "crawl_places")
    return StoredPages(start_urls_df, places_df, pages(spark, data_dir), **options)


def restore_start_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the start URL file from the ``start_urls`` table and return its path."""
    path = f"{create_scratch_folder(spark, 'crawl')}/start_urls.txt"
    write_start_urls(read_table(spark, data_dir, "start_urls"), path)
    return path


def restore_snapshot_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the snapshot folder from the ``snapshot_lines`` table and return its path."""
    folder = Folder(spark, f"{create_scratch_folder(spark, 'landing')}/snapshots")
    write_lines(read_table(spark, data_dir, "snapshot_lines"), folder)
    return folder.path


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, **adopted: str
) -> Warehouse:
    """Create a warehouse seeded with the named input tables, e.g. ``tracker="etl_tracker"``."""
    paths = {role: table_path(data_dir, name) for role, name in adopted.items()}
    return Warehouse(spark, create_scratch_folder(spark, "warehouse")).adopt(**paths)


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the staging, history and tracker tables in ``data_dir``."""
    return create_scratch_warehouse(
        spark,
        data_dir,
        staging="staged_offers",
        history="offer_history",
        tracker="etl_tracker",
    )


def format_for_export(versions_df: DataFrame) -> DataFrame:
    """Cast ``price_end`` to an ISO date string, since pandas cannot represent the year 9999."""
    return versions_df.withColumn("price_end", expr("string(price_end)"))
