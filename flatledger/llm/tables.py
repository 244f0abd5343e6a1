"""DataFrame helpers for literal tables, distributed ranking and filtering documents by id."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from flatledger.operators.skew import join_lookup
from flatledger.sources.scratch import materialize, materialize_narrow


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of strings from a query plan literal, so no Python worker is needed."""
    rows_array = from_json(lit(json.dumps(list(rows))), "array<array<string>>")
    table = spark.range(1, numPartitions=1).select(explode(rows_array).alias("row"))
    return table.select(*(col("row")[i].alias(name) for i, name in enumerate(columns)))


def with_group_rank(
    df: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 0-based row number by ``order`` per ``group``, and group size ``width``.

    ``df`` should be materialized. Rows are sorted in evenly sized range partitions, which can split
    a large group or even duplicates of one row. Only per-partition group counts are exchanged to
    compute the rank offsets.
    """
    keys = [group, *order, "_serial"]
    row_id = monotonically_increasing_id()
    partitioned = df.withColumn("_serial", row_id).repartitionByRange(*keys)
    numbered = materialize(
        partitioned.sortWithinPartitions(*keys).withColumns(
            {
                "_serial": row_id,
                "_run": expr(f"({group} AS key, spark_partition_id() AS range)"),
            }
        )
    )
    runs = numbered.groupBy("_run").agg(
        expr("min(_serial) AS first"), expr("count(*) AS n")
    )
    offsets = runs.selectExpr(
        "_run",
        "sum(n) OVER (PARTITION BY _run.key ORDER BY _run.range) - n - first AS _shift",
        "sum(n) OVER (PARTITION BY _run.key) AS width",
    )
    joined = join_lookup(numbered, materialize(offsets), ["_run"])
    return joined.selectExpr(*df.columns, "_serial + _shift AS rank", "width")


def apply_with_unique_ids(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform keyed on ``doc_id``, treating each materialized row as its own document.

    If any ids are duplicated or null, ``doc_id`` is temporarily replaced with a row number ordered
    by id (nulls last), then content hash. The transform must pass through unknown columns.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return transform(docs)
    order = [asc_nulls_last("doc_id"), "_content"]
    hashed = docs.withColumns(
        {"_content": xxhash64(to_json(struct("*"))), "_all": lit(0)}
    )
    ranked = with_group_rank(hashed, "_all", order).withColumnRenamed(
        "doc_id", "_given_id"
    )
    result = transform(ranked.withColumnRenamed("rank", "doc_id"))
    return result.withColumn("doc_id", col("_given_id")).select(docs.columns)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is not in ``excluded``, using a null-safe anti join."""
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    excluded_keys = materialize_narrow(excluded.select(join_key).distinct())
    keyed_rows = docs.select(join_key, struct("*").alias("row"))
    return join_lookup(keyed_rows, excluded_keys, ["key"], "left_anti").select("row.*")
