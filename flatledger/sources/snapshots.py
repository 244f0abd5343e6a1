"""Read and write snapshot files.

A snapshot is either a single CSV file or a folder of the same name containing part files.
Files are split on CRLF instead of being read with Spark's multiline CSV mode, which reads each
file in a single task and accepts records that the snapshot format forbids.
"""

import re
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    replace,
    some,
    try_url_decode,
    when,
)

from flatledger.functions import snapshots as csv
from flatledger.operators.catalog import count_lines_per_file
from flatledger.operators.records import with_raw_fields
from flatledger.schemas import LONG, STAGING, STRING, empty_dataframe, build_schema
from flatledger.sources.day_folders import DayPartition
from flatledger.sources.files import Folder, write_partitioned
from flatledger.sources.tallies import WriteMetrics
from flatledger.sources.torn_records import join_quoted_spans

_FRAGMENT_SCHEMA = build_schema(
    file_name=STRING, path=STRING, split_start=LONG, csv_line=STRING
)


def write_snapshots(sightings: DataFrame, folder: Folder) -> dict[str, DayPartition]:
    """Write one snapshot per source and day to a new folder and return them by file name."""
    lines = sightings.select(csv.snapshot_name(), csv.encode_record())
    return _write_records(lines.toDF("file_name", "csv_line"), folder)


def write_lines(lines: DataFrame, folder: Folder) -> dict[str, str]:
    """Write ``file_name`` and ``csv_line`` rows to a new folder and return paths by file name.

    Each line reads back as exactly one record and stays as valid or malformed as it was on input.
    """
    record = csv.sanitize_record(col("csv_line")).alias("csv_line")
    partitions = _write_records(lines.select("file_name", record), folder)
    return {file_name: partition.path for file_name, partition in partitions.items()}


def _write_records(records: DataFrame, folder: Folder) -> dict[str, DayPartition]:
    """Write snapshots, renaming each to its final name only after all part files are written."""
    metrics = WriteMetrics("file_name")
    observed_df = metrics.watch(records.hint("rebalance", "file_name"))
    temp_names = write_partitioned(
        observed_df, "file_name", folder, "text", lineSep=csv.RECORD_DELIMITER
    )
    for file_name, temp_name in temp_names.items():
        folder.rename(temp_name, _encode_folder_name(file_name))
    return {
        file_name: DayPartition(
            f"{folder.path}/{_encode_folder_name(file_name)}", count
        )
        for (file_name,), count in metrics.counts().items()
    }


def list_files(folder: Folder) -> dict[str, str]:
    """Return a folder's file paths by name, skipping any that Spark is still writing."""
    return {
        unquote(name): f"{folder.path}/{name}"
        for name in folder.names()
        if not folder.has(f"{name}/_temporary")
    }


def read_fragments(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read snapshot files as CRLF-delimited fragments, for use with ``join_fragments``."""
    paths = sorted(paths)
    if not paths:
        return empty_dataframe(spark, _FRAGMENT_SCHEMA)
    return _with_snapshot_name(spark.read.text(paths, lineSep=csv.RECORD_DELIMITER))


def stream_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Stream fragments of snapshots that land in ``path``, each snapshot in one micro-batch."""
    stream_df = spark.readStream.text(
        path, lineSep=csv.RECORD_DELIMITER, recursiveFileLookup=True
    )
    return _with_snapshot_name(stream_df)


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble fragments into one row of ``file_name`` and ``csv_line`` per CSV record.

    A fragment is a complete record unless a quoted field contains an embedded CRLF. Only
    snapshots with such multiline records incur the cost of reassembly.
    """
    if not (multiline_files := find_multiline_files(fragments)):
        return fragments.select("file_name", "csv_line")
    is_multiline = col("file_name").isin(multiline_files)
    single_line_df = fragments.filter(~is_multiline).select("file_name", "csv_line")
    return single_line_df.unionByName(join_quoted_spans(fragments.filter(is_multiline)))


def find_multiline_files(fragments: DataFrame) -> list[str]:
    """Return the names of files in which a quoted field spans multiple fragments."""
    multiline_df = fragments.filter(csv.has_unpaired_quote(col("csv_line"))).select(
        "file_name"
    )
    return [row.file_name for row in multiline_df.distinct().collect()]


def count_records(fragments: DataFrame) -> dict[str, int]:
    """Count the records in each file. Only files with multiline records are read again."""
    is_multiline = some(csv.has_unpaired_quote(col("csv_line")))
    file_stats = (
        fragments.groupBy("file_name").agg(F.count("*"), is_multiline).collect()
    )
    counts = {file_name: count for file_name, count, _ in file_stats}
    if multiline_files := [
        file_name for file_name, _, is_multiline in file_stats if is_multiline
    ]:
        records = join_quoted_spans(
            fragments.filter(col("file_name").isin(multiline_files))
        )
        counts.update(count_lines_per_file(records).collect())
    return counts


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the given snapshots as one row of ``file_name`` and ``csv_line`` per record."""
    return join_fragments(read_fragments(spark, paths))


def read_snapshots(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Parse snapshots into ``file_name`` and the staging columns. Invalid records fail the job."""

    def build_cast_expr(name: str, data_type: str) -> str:
        error_expr = f"raise_error('bad {name} in ' || file_name)"
        cast_expr = f"coalesce(try_cast(texts.{name} AS {data_type}), {error_expr})"
        return f"IF(texts.{name} IS NULL, NULL, {cast_expr}) AS {name}"

    validation_expr = (
        "coalesce(texts, raise_error('a misshapen record in ' || file_name))"
    )
    records = with_raw_fields(read_lines(spark, paths)).withColumn(
        "texts", expr(validation_expr)
    )
    columns = (
        build_cast_expr(field.name, field.dataType.simpleString()) for field in STAGING
    )
    return records.selectExpr("file_name", *columns)


def _encode_folder_name(file_name: str) -> str:
    """Percent-encode path-unsafe characters and a leading ``_`` or ``.``, which would hide it."""
    return re.sub(
        r"\A[_.]", lambda match: f"%{ord(match[0]):02X}", quote(file_name, safe="")
    )


def _percent_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def _with_snapshot_name(text_df: DataFrame) -> DataFrame:
    """Add each line's snapshot name: the parent folder for part files, otherwise the file name."""
    file_expr = "substring_index(path, '/', -1)"
    folder_expr = "substring_index(substring_index(path, '/', -2), '/', 1)"
    entry_expr = f"IF({file_expr} RLIKE '^part-[0-9]{{5}}', {folder_expr}, {file_expr})"
    fragments = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value csv_line",
    )
    return (
        fragments.withColumn("entry", expr(entry_expr))
        # Decode twice: once because the path is a URI, and again to undo _encode_folder_name.
        .withColumn("entry", _percent_decode(col("entry")))
        .withColumn("file_name", _percent_decode(col("entry")))
        .select(*_FRAGMENT_SCHEMA.names)
    )
