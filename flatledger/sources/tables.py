"""Batch and streaming readers for input tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from flatledger import schemas

INPUT_SCHEMAS = {
    "start_urls": schemas.START_URLS,
    "crawl_places": schemas.PLACES,
    "listing_pages": schemas.PAGES,
    "feed_records": schemas.FEED_RECORDS,
    "snapshot_lines": schemas.SNAPSHOT_LINES,
    "staged_offers": schemas.STAGING,
    "offer_history": schemas.HISTORY,
    "etl_tracker": schemas.TRACKER,
}
# Maximum input per micro-batch, which also limits how much is reprocessed after a restart.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    # The file source requires a directory or a glob, and a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_start_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read a crawl's start URL file, one URL per line, into a ``listing_url`` column."""
    return spark.read.text(path, lineSep="\n").toDF("listing_url")


def write_start_urls(start_urls: DataFrame, path: str) -> None:
    """Write listing URLs to a new start URL file."""
    start_urls.select("listing_url").write.text(path, lineSep="\n")


def use_all_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise skip the shuffle.

    Markup compresses so well that a single input split can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
