"""Parquet I/O partitioned by ``source`` and ``ds``, so that Spark can prune partitions.

Each day is stored in ``<table>/write=.../kind=.../source=.../ds=...``. Source names are
URL-encoded in the path because not every file system supports every character.
"""

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_decode, url_encode
from pyspark.sql.types import StructType

from flatledger.schemas import empty_dataframe
from flatledger.sources.days import SourceDay
from flatledger.sources.files import Folder
from flatledger.sources.tallies import WriteMetrics


class DayPartition(NamedTuple):
    """The output path and row count of one day's partition."""

    path: str
    rows: int


def write_day_partitions(
    df: DataFrame, folder: Folder, rebalance: bool
) -> dict[str, dict[SourceDay, DayPartition]]:
    """Write ``df`` to a new folder, partitioned by ``kind``, ``source`` and ``ds``.

    Return the written partitions, keyed by kind and source-day. Without ``rebalance`` there is
    no shuffle, and each task writes one file per day in its input.
    """
    metrics = WriteMetrics("kind", "ds", "source")
    observed_df = metrics.watch(
        df.hint("rebalance", "source", "ds") if rebalance else df
    )
    encoded_df = observed_df.withColumn("source", url_encode("source"))
    encoded_df.write.parquet(folder.path, partitionBy=["kind", "source", "ds"])

    @cache
    def get_source_paths(kind: str) -> dict[str, str]:
        parent = Folder(df.sparkSession, f"{folder.path}/kind={kind}")
        return {
            unquote_plus(unquote(name.removeprefix("source="))): f"{parent.path}/{name}"
            for name in parent.names()
        }

    partitions = defaultdict(dict)
    for (kind, ds, source), count in metrics.counts().items():
        day = SourceDay(source, dt.date.fromisoformat(ds))
        partitions[kind][day] = DayPartition(
            f"{get_source_paths(kind)[source]}/ds={ds}", count
        )
    return partitions


def read_day_partitions(
    spark: SparkSession,
    base_path: str,
    paths: Mapping[SourceDay, str],
    schema: StructType,
) -> DataFrame:
    """Read the given days of a table in one partitioned scan, even if written separately."""
    if not paths:
        return empty_dataframe(spark, schema)
    df = (
        spark.read.schema(schema).option("basePath", base_path).parquet(*paths.values())
    )
    if not all(re.fullmatch(r"[\w.-]+", day.source, re.ASCII) for day in paths):
        df = df.withColumn("source", url_decode("source"))
    return df.select(schema.names)
