"""Reassemble multiline CSV records that were split at a CRLF inside a quoted field.

A *span* runs from one fragment with an unpaired quote to the next. It forms a record if every
fragment is properly quoted for its position. Otherwise the fragments remain separate bad lines, so
a stray quote never consumes the rest of the file.

A first pass aggregates each input split into one row. A running quote count over those rows
determines whether a split starts inside a span. Each task then reassembles the spans in its own
splits as it reads them. Only records that cross a split boundary are shuffled, as one segment per
split.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from flatledger.functions.snapshots import (
    RECORD_DELIMITER,
    has_unpaired_quote,
    is_properly_quoted,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT_KEYS = ["path", "split_start"]
_FILE_SPLIT_KEYS = ["file_name", *_SPLIT_KEYS]
_SEGMENT_SCHEMA = (
    "file_name string, path string, split_start long, text binary, span long"
)
_SEGMENTS_PER_BATCH = 10_000


def join_quoted_spans(fragments: DataFrame) -> DataFrame:
    """Reassemble ``read_fragments`` output into one ``file_name``, ``csv_line`` row per record."""
    flagged_df = fragments.withColumn(
        "unpaired", has_unpaired_quote(col("csv_line"))
    ).withColumns(
        {
            "opens": col("unpaired") & is_properly_quoted(expr("""csv_line || '"'""")),
            "continues": is_properly_quoted(
                expr("""'"' || csv_line || IF(unpaired, '', '"')""")
            ),
        }
    )
    # Safe to broadcast: at most one row per split, no more than the planner holds for the scan.
    enriched_df = flagged_df.join(
        broadcast(_find_split_boundaries(flagged_df)), _SPLIT_KEYS, "left"
    )
    within_split_df = (
        _assemble_segments(enriched_df)
        .filter("span IS NULL")
        .selectExpr("file_name", "string(text)")
    )
    sorted_segments = expr(
        "sort_array(collect_list((split_start, string(text) AS text))).text"
    )
    cross_split_df = (
        _assemble_segments(
            enriched_df.filter("coalesce(head_span, tail_span) IS NOT NULL")
        )
        .filter("span IS NOT NULL")
        .groupBy("file_name", "path", "span")
        .agg(array_join(sorted_segments, RECORD_DELIMITER))
    )
    return within_split_df.union(cross_split_df.drop("path", "span")).toDF(
        "file_name", "csv_line"
    )


def _find_split_boundaries(flagged_df: DataFrame) -> DataFrame:
    """Return the splits that have a span crossing one of their boundaries.

    ``starts_inside`` flags splits that begin inside a span. ``head_span`` and ``tail_span`` are the
    IDs of the spans at the start and end of the split, set only if they form valid records.
    """
    first_unpaired, last_unpaired = (
        f"{agg}(position) FILTER (WHERE unpaired)" for agg in ("min", "max")
    )
    bad_head = f"min(position) FILTER (WHERE NOT continues) <= coalesce({first_unpaired}, max(position))"
    bad_tail = f"max(position) FILTER (WHERE NOT IF(unpaired, opens, continues)) >= {last_unpaired}"
    splits_df = (
        flagged_df.withColumn("position", monotonically_increasing_id())
        .groupBy(*_SPLIT_KEYS)
        .agg(
            *map(
                expr,
                (
                    "count_if(unpaired) n",
                    f"{bad_head} bad_head",
                    f"{bad_tail} bad_tail",
                ),
            )
        )
        .withColumn(
            "total", expr("sum(n) OVER (PARTITION BY path ORDER BY split_start)")
        )
    )
    boundaries_expr = """inline(array(
        struct(true AS is_head, total - n AS quotes, bad_head AS is_bad),
        struct(false AS is_head, IF(n > 0, total, 0) AS quotes, bad_tail AS is_bad)))"""
    span_window = "OVER (PARTITION BY path, quotes)"
    is_record = f"any(is_head AND n > 0) {span_window} AND every(is_bad IS NOT TRUE) {span_window}"
    return (
        splits_df.selectExpr(*_SPLIT_KEYS, "n", boundaries_expr)
        .filter("quotes % 2 = 1")
        .withColumn("span", expr(f"IF({is_record}, quotes, NULL)"))
        .groupBy(*_SPLIT_KEYS)
        .agg(
            expr("any(is_head) AS starts_inside"),
            expr("max(span) FILTER (WHERE is_head) AS head_span"),
            expr("max(span) FILTER (WHERE NOT is_head) AS tail_span"),
        )
    )


def _assemble_segments(enriched_df: DataFrame) -> DataFrame:
    """Return each split's records, bad lines and cross-split segments (those with a ``span``)."""
    return enriched_df.select(
        xxhash64(*_SPLIT_KEYS).alias("key"),
        struct(*_FILE_SPLIT_KEYS, "starts_inside", "head_span", "tail_span").alias(
            "split"
        ),
        struct(
            expr("binary(csv_line) AS line"), "unpaired", "opens", "continues"
        ).alias("own"),
    ).mapInArrow(_read_splits, _SEGMENT_SCHEMA)


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, runs in groupby(_iter_split_runs(batches), itemgetter(0)):
        segments = _joined(split, (fragment for _, run in runs for fragment in run))
        while chunk := list(islice(segments, _SEGMENTS_PER_BATCH)):
            texts, spans = zip(*chunk)
            columns = {
                "text": pa.array(texts, pa.binary()),
                "span": pa.array(spans, pa.int64()),
            }
            yield pa.record_batch(
                {key: pa.repeat(split[key], len(chunk)) for key in _FILE_SPLIT_KEYS}
                | columns
            )


def _iter_split_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterable]]:
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        columns = [
            column.to_numpy(zero_copy_only=False) for column in batch["own"].flatten()
        ]
        for start, end in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            yield batch["split"][start].as_py(), zip(
                *(column[start:end] for column in columns)
            )


def _joined(
    split: dict, fragments: Iterable[tuple]
) -> Iterator[tuple[bytes, int | None]]:
    delimiter, buffer = RECORD_DELIMITER.encode(), []
    in_quotes = bool(split["starts_inside"])
    span = split["head_span"]
    is_valid = span is not None
    for line, unpaired, opens, continues in fragments:
        span, is_valid = (span, is_valid and continues) if in_quotes else (None, opens)
        in_quotes ^= unpaired
        buffer.append(line)
        if not is_valid:
            yield from ((fragment, None) for fragment in buffer)
            buffer = []
        elif not in_quotes:
            yield delimiter.join(buffer), span
            buffer = []
    if buffer and (span := span or split["tail_span"]):
        yield delimiter.join(buffer), span
    else:
        yield from ((fragment, None) for fragment in buffer)
