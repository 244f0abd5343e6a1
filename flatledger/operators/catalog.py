"""Catalog the available and missing snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from flatledger.functions.snapshots import snapshot_day, snapshot_name, snapshot_source
from flatledger.operators.tracker import SOURCE_DAY_KEY


def count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Return the line count of each file."""
    return lines.groupBy("file_name").agg(count("*").alias("n_lines"))


def with_snapshot_day(files: DataFrame) -> DataFrame:
    """Parse ``source`` and ``ds`` from ``file_name``, dropping rows for non-snapshot files."""
    parsed_cols = {
        "source": snapshot_source("file_name"),
        "ds": snapshot_day("file_name"),
    }
    return files.withColumns(parsed_cols).filter("ds IS NOT NULL")


def snapshot_files(lines: DataFrame) -> DataFrame:
    """Return one row per snapshot file in ``lines``, with its source, day and line count."""
    return with_snapshot_day(count_lines_per_file(lines)).select(
        "file_name", *SOURCE_DAY_KEY, "n_lines"
    )


def snapshot_catalog(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each source and day as ``present``, ``to_extract`` (from pages) or ``lost``."""
    page_counts = pages.groupBy(*SOURCE_DAY_KEY).agg(count("html").alias("n_pages"))
    inventory = snapshot_files(lines).unionByName(page_counts, allowMissingColumns=True)
    calendar = (
        inventory.select("source")
        .distinct()
        .withColumn("days", inventory.selectExpr("sequence(min(ds), max(ds))").scalar())
        .selectExpr("source", "explode(days) AS ds")
    )
    state = """CASE WHEN n_lines > 0 THEN 'present'
                    WHEN n_pages > 0 THEN 'to_extract' ELSE 'lost' END"""
    return (
        calendar.unionByName(inventory, allowMissingColumns=True)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_lines", "n_pages")
            )
        )
        .withColumn("file_name", snapshot_name())
        .selectExpr(
            *SOURCE_DAY_KEY, "file_name", "n_lines", "n_pages", f"{state} AS state"
        )
    )
