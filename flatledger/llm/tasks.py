"""Helpers for Python tasks: size-bounded text batching and per-worker vocabulary caching."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from flatledger.llm.arrays import slice_by_weight
from flatledger.sources.scratch import materialize

Built = TypeVar("Built")
Item = TypeVar("Item")

# Bytes of text a task processes at a time. Its arrays use roughly 20 times as much memory.
BLOCK_BYTES = 4 * 2**20
# Per-row overhead, so that rows with empty text still count towards the block size.
_ROW_BYTES = 256


def id_and_bytes() -> list[Column]:
    """Return ``doc_id`` cast to long and ``text`` cast to binary, which may be invalid UTF-8."""
    return [
        col("doc_id").cast("long"),
        col("text").cast("string").cast("binary").alias("text"),
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``size`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slice_by_weight(sizes + _ROW_BYTES, size))


def group_into_blocks(texts: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Hash-partition rows into blocks of about ``block_bytes``.

    Return the rows grouped by ``block`` and the block count. Hashing on id and text spreads copied
    texts and sources evenly, and every pass or retry reads the same rows from the same shuffle.
    If duplicates of one id and text would overflow a block, the rows are instead assigned unique
    ids, materialized, and partitioned by a hash of those ids.
    """
    keyed = texts.withColumn("block", xxhash64("doc_id", "text"))
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    counts = keyed.groupBy("block", row_bytes.alias("weight")).count()
    total_bytes, max_duplicate_bytes = counts.selectExpr(
        "sum(weight * count)", "max(weight * (count - 1))"
    ).first()
    if (max_duplicate_bytes or 0) > block_bytes:
        keyed = materialize(
            texts.withColumn("block", xxhash64(monotonically_increasing_id()))
        )
    block_count = group_count(texts.sparkSession, total_bytes, block_bytes)
    return (
        keyed.withColumn("block", pmod("block", lit(block_count))).groupBy("block"),
        block_count,
    )


def group_count(spark: SparkSession, total: int | None, group_size: int) -> int:
    """Return the number of groups needed for ``total``, with at least one per shuffle partition."""
    return max(
        math.ceil((total or 0) / group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by ``doc_id`` and ``text`` so that row order is deterministic across passes."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples from Arrow batches, which must have a ``text`` column."""
    for batch in split_batches(batches):
        yield from zip(*batch.to_pydict().values())


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to Arrow batches with about ``BLOCK_BYTES`` of string data each."""

    def estimate_row_size(row: tuple) -> int:
        return _ROW_BYTES + sum(len(value) for value in row if isinstance(value, str))

    for batch in batch_by_weight(rows, estimate_row_size, BLOCK_BYTES):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], threshold: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``threshold``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item)
        if total >= threshold:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def broadcast_cached_loader(
    spark: SparkSession, content: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a loader that builds it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def load() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return load
