"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows in a corpus are unique. A merged count-min sketch, which never underestimates,
filters them out at about five bytes each. Only the remaining candidates are grouped by a 128-bit
fingerprint of their words to find the first document containing each. The texts are shuffled into
blocks once, and all three passes reuse that shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from flatledger.llm.arrays import lengths_to_offsets, run_offsets
from flatledger.llm.count_min import COUNTERS_PER_KEY, CountMinSketch
from flatledger.llm.parcels import FAN_OUT, ShardExchange, collect_responses
from flatledger.llm.tasks import (
    BLOCK_BYTES,
    id_and_bytes,
    group_into_blocks,
    sort_block,
)
from flatledger.llm.words import Words, window_hashes

_CANDIDATE_DTYPES = {
    "high": np.uint64,
    "low": np.uint64,
    "doc_ids": np.int64,
    "starts": np.int32,
}
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    block_bytes: int = BLOCK_BYTES,
    counters_per_key: float = COUNTERS_PER_KEY,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and duplicates within a document are kept. Every row is returned
    with its input columns, the deduplicated ``text``, ``n_words`` before removal, ``n_removed``,
    and the ``removed`` word ranges; existing columns with those names are replaced. Whitespace in
    the retained text is preserved.

    Null texts and texts shorter than a window are unchanged, and there is no length limit. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Empty input
    returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    base_df = docs.drop(*result_schema.names[1:])
    # Make all fields nullable so the schema is the same whether or not blocks are materialized.
    passthrough = (
        struct("*").dropFields("text").cast(base_df.drop("text").schema.toNullable())
    )
    rows = base_df.select(*id_and_bytes(), passthrough.alias("rest"))
    blocks, block_count = group_into_blocks(rows, block_bytes)
    sketch = CountMinSketch(block_count, counters_per_key, fan_out)
    exchange = ShardExchange(block_count, _CANDIDATE_DTYPES, fan_out)

    def hash_windows(block: pa.Table) -> np.ndarray:
        words = Words(block["text"])
        return window_hashes(words.hashes()[0], window_words)[
            words.window_starts(window_words)
        ]

    def find_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        return _find_candidate_windows(
            sort_block(block), estimates, sketch, exchange, window_words
        )

    def remove_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
        starts = collect_responses(responses, np.int32)
        return _cut(sort_block(block), starts[starts >= 0], window_words)

    requests = blocks.cogroup(sketch.estimates(blocks, hash_windows)).applyInArrow(
        find_candidates, exchange.schema
    )
    result = blocks.cogroup(
        exchange.ask(requests, _find_repeat_starts, np.int32)
    ).applyInArrow(remove_duplicates, StructType([rows.schema["rest"], *result_schema]))
    text = col("text").cast("string")
    columns = [
        (text if name.lower() == "text" else col("rest")[name]).alias(name)
        for name in base_df.columns
    ]
    return result.select(*columns, *result_schema.names[1:])


def _find_candidate_windows(
    block: pa.Table,
    estimates: pa.Table,
    sketch: CountMinSketch,
    exchange: ShardExchange,
    window_words: int,
) -> pa.Table:
    """Build shard requests for the block's candidate duplicate windows.

    To limit skew from frequent windows, only occurrences in the block's earliest matching document
    are sent to the window's shard. Occurrences in later documents are known duplicates. They are
    flagged with a negative start and routed by block id to a shard that returns them unchecked.
    """
    words = Words(block["text"])
    starts = words.window_starts(window_words)
    doc_ids = np.repeat(
        block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
        words.window_counts(window_words),
    )
    high, low = (
        window_hashes(lane, window_words)[starts] for lane in words.hashes(lanes=2)
    )

    candidates = np.flatnonzero(sketch.levels(high, estimates) > 1)
    is_duplicate = _has_earlier_duplicate(
        high[candidates], low[candidates], doc_ids[candidates]
    )
    block_id = block["block"][0].as_py()
    shards = np.where(
        is_duplicate, block_id % exchange.shards, sketch.shard_of(high[candidates])
    )
    starts[candidates[is_duplicate]] = ~starts[candidates[is_duplicate]]
    order = np.argsort(shards, kind="stable")
    fields = (column[candidates[order]] for column in (high, low, doc_ids, starts))
    return exchange.parcels(
        block_id, shards[order], **dict(zip(_CANDIDATE_DTYPES, fields))
    )


def _find_repeat_starts(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Group a shard's windows by fingerprint; return the start for duplicates and -1 otherwise."""
    responses = ~starts
    unresolved = np.flatnonzero(starts >= 0)
    is_duplicate = _has_earlier_duplicate(
        high[unresolved], low[unresolved], doc_ids[unresolved]
    )
    responses[unresolved] = np.where(is_duplicate, starts[unresolved], -1)
    return responses


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of windows whose fingerprint also occurs with a smaller document id."""
    order = np.lexsort((low, high))
    offsets = run_offsets(high[order], low[order])
    min_ids = np.empty_like(doc_ids)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], offsets[:-1]), np.diff(offsets)
    )
    return min_ids < doc_ids


def _cut(block: pa.Table, starts: np.ndarray, window_words: int) -> pa.Table:
    """Remove the windows at ``starts`` from the block's texts."""
    words = Words(block["text"])
    starts = np.sort(starts).astype(np.int64)
    rows = np.searchsorted(words.first, starts, "right") - 1
    runs = run_offsets(rows, np.cumsum(np.diff(starts, prepend=0) > window_words))
    rows = rows[runs[:-1]]
    span_starts = starts[runs[:-1]]
    span_ends = starts[runs[1:] - 1] + window_words
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))

    texts = block["text"].to_pylist()
    for row in np.unique(rows):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        texts[row] = _remove_word_spans(
            words, row, span_starts[row_spans], span_ends[row_spans]
        )
    spans = [span_starts - words.first[rows], span_ends - words.first[rows]]
    removed = pa.StructArray.from_arrays(spans, ["start", "end"])
    columns = {
        "rest": block["rest"],
        "text": pa.array(texts, pa.binary()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed),
    }
    return pa.table(columns)


def _remove_word_spans(
    words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove word spans and their trailing whitespace from one text.

    A span at the end of the text also removes the whitespace before it.
    """
    text_start = words.text_starts[row]
    text_end = words.text_starts[row + 1] - 1
    keep_starts = [text_start, *words.starts[ends[ends < words.first[row + 1]]]]
    keep_ends = [*words.starts[starts], text_end]
    result = b"".join(
        words.data[start:end] for start, end in zip(keep_starts, keep_ends)
    )
    return result if len(keep_starts) == len(keep_ends) else result.rstrip()
