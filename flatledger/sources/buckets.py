"""Parquet folders bucketed by offer ID, so joins and windows on that key avoid a shuffle.

Spark tracks bucketing only in the catalog. Each read or write registers a uniquely named external
table and drops it immediately afterwards, which leaves the data files intact.
"""

import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger.schemas import OFFER_ID, empty_dataframe


def repartition_by_bucket(df: DataFrame, num_buckets: int | None) -> DataFrame:
    """Repartition by offer ID to match a bucketed table; no-op if ``num_buckets`` is unset."""
    return df.repartition(num_buckets, OFFER_ID) if num_buckets else df


def write_buckets(
    df: DataFrame, path: str, num_buckets: int, *partition_columns: str
) -> None:
    """Write ``df`` to a new folder as bucketed Parquet.

    Input from ``repartition_by_bucket`` produces one file per bucket in each partition folder.
    """
    writer = (
        df.write.bucketBy(num_buckets, OFFER_ID)
        .sortBy(OFFER_ID)
        .partitionBy(*partition_columns)
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession,
    base_path: str,
    paths: Collection[str],
    schema: StructType,
    num_buckets: int,
) -> DataFrame:
    """Read ``write_buckets`` output folders under ``base_path`` in one scan, one task per bucket."""
    if not paths:
        return empty_dataframe(spark, schema)
    relative_paths = ",".join(
        sorted(posixpath.relpath(path, base_path) for path in paths)
    )
    with _temp_table_name(spark) as name:
        ddl = f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({OFFER_ID}) INTO {num_buckets:d} BUCKETS LOCATION :folders"""
        spark.sql(ddl, {"folders": f"{base_path}/{{{relative_paths}}}"})
        return spark.table(name).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"flatledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
