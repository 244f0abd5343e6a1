"""Positional inverted index for detecting benchmark contamination in a corpus.

The index is partitioned by document. Each row of its Parquet table is a segment: a few megabytes
of documents with their own terms and postings. Posting lists are bounded by the segment size, even
for frequent terms, and neither indexing nor searching shuffles the corpus: each task decodes its
segments once and streams the benchmark against them. An index can be reused across benchmarks.

Text is split into words on ASCII punctuation and whitespace, and A-Z is lowercased.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from flatledger.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from flatledger.llm.tasks import id_and_bytes, split_batches
from flatledger.llm.words import NOT_ALPHANUMERIC, Words
from flatledger.operators.skew import fits_broadcast
from flatledger.sources.scratch import materialize_narrow

# Bytes of benchmark text to search against a segment in one batch.
QUERY_BYTES = 2**20

_SEGMENT_SCHEMA = """doc_ids array<long>, n_words array<long>,
    terms array<binary>, frequencies array<long>, gaps binary"""
_CANDIDATES_PER_BATCH = 2**19
_ITEMS_PER_BATCH = 1024
# Postings are sorted and searched by a packed integer key: term_id * _TERM_STRIDE + position.
_TERM_STRIDE = 2**33


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the words of ``text`` into a new Parquet table at ``path`` and return the table.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null texts have
    no words, very long texts produce larger segments, and other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, split_batches(batches))

    index = docs.select(id_and_bytes()).mapInArrow(build_segments, _SEGMENT_SCHEMA)
    index = index.withColumn("segment", monotonically_increasing_id())
    index.write.option("parquet.page.size.row.check.min", 1).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Find word windows from the benchmark items ``(item_id, text)`` in the indexed documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Items with no words have no windows. A window matches as an exact phrase or, with ``slop``, as
    a minimal span containing its words in order with at most ``slop`` extra words in between.

    Each output row has ``doc_id``, ``item_id`` and the word range ``[start, end)``. Overlapping
    matches of an item are merged. ``segment`` and ``doc_no`` distinguish documents sharing an id.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and slack cannot be negative"
        )
    items = benchmark.select(
        "item_id", col("text").cast("string").cast("binary").alias("text")
    )
    read_items = _make_table_reader(
        materialize_narrow(items.filter("text IS NOT NULL").distinct())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                postings = _Postings(segment)
                for query_batch in split_batches(read_items(), query_bytes):
                    yield _search_segment(
                        segment, postings, query_batch, window_words, slop
                    )

    item_id_type = items.schema["item_id"].dataType.simpleString()
    return index.mapInArrow(
        search_partition,
        f"segment long, doc_no long, doc_id long, item_id {item_id_type}, start long, end long",
    )


def measure_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per indexed document.

    ``n_hit`` counts the word positions covered by at least one match. ``item_ids`` is deduplicated;
    an item with a null id contributes to ``n_hit`` but is not listed. An empty benchmark produces
    no hits, and an empty index produces no rows.
    """
    documents = index.selectExpr(
        "segment", "posexplode(arrays_zip(doc_ids, n_words)) AS (doc_no, doc)"
    )
    matches_by_doc = matches.groupBy("segment", "doc_no").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
    )
    covered_words_sql = """aggregate(spans, struct(0L AS words, 0L AS reached), (so_far, span) -> struct(
        so_far.words + greatest(span.end - greatest(span.start, so_far.reached), 0) AS words,
        greatest(span.end, so_far.reached) AS reached)).words"""
    return documents.join(matches_by_doc, ["segment", "doc_no"], "left").selectExpr(
        "doc.doc_ids AS doc_id",
        "doc.n_words",
        f"coalesce({covered_words_sql}, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def _make_table_reader(
    materialized_df: DataFrame,
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a task-side reader that uses a broadcast for a small table, or else its files."""
    if fits_broadcast(materialized_df):
        broadcast_table = materialized_df.sparkSession.sparkContext.broadcast(
            materialized_df.toArrow().combine_chunks()
        )
        return lambda: broadcast_table.value.to_batches()
    files = materialized_df.inputFiles()

    def read_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(FileSystem.from_uri, files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(_ITEMS_PER_BATCH, use_threads=False)

    return read_batches


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Index a batch as one segment, delta-encoding segment-wide positions in term order."""
    words = Words(batch["text"], NOT_ALPHANUMERIC, lower=True)
    terms, term_ids = words.vocabulary()
    positions = (
        np.sort(term_ids.astype(np.int64) * _TERM_STRIDE + np.arange(len(term_ids)))
        % _TERM_STRIDE
    )
    list_columns = {
        "doc_ids": batch["doc_id"],
        "n_words": pa.array(words.counts),
        "terms": terms,
        "frequencies": pa.array(np.bincount(term_ids)),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(
        row | {"gaps": [np.diff(positions, prepend=0).astype("<i4").tobytes()]}
    )


class _Postings:
    """The posting lists of one segment."""

    def __init__(self, segment: pa.StructScalar):
        self.terms = segment["terms"].values
        self.frequencies = segment["frequencies"].values.to_numpy()
        self.doc_starts = lengths_to_offsets(segment["n_words"].values.to_numpy())
        self._lists = lengths_to_offsets(self.frequencies)
        positions = np.cumsum(
            np.frombuffer(segment["gaps"].as_buffer(), "<i4"), dtype=np.int64
        )
        keys = (
            np.repeat(np.arange(len(self.terms)) * _TERM_STRIDE, self.frequencies)
            + positions
        )
        # Append a sentinel for searches that go past either end (index -1 wraps around to it).
        self._keys = np.append(keys, (len(self.terms) + 1) * _TERM_STRIDE)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[concat_ranges(self._lists[term_ids], self.frequencies[term_ids])]
            % _TERM_STRIDE
        )

    def nearest(
        self, term_ids: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find each term's nearest occurrence, searching forward (1) or backward (-1).

        The search includes the given position. A miss returns a position far out of range.
        """
        search_keys = term_ids * _TERM_STRIDE + positions
        side, step = ("left", 0) if direction > 0 else ("right", -1)
        nearest_keys = self._keys[
            np.searchsorted(self._keys[:-1], search_keys, side) + step
        ]
        return positions + direction * np.minimum(
            np.abs(nearest_keys - search_keys), _TERM_STRIDE // 4
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.doc_starts, positions, "right") - 1


def _search_segment(
    segment: pa.StructScalar,
    postings: _Postings,
    query_batch: pa.RecordBatch,
    window_words: int,
    slop: int,
) -> pa.RecordBatch:
    """Find all matches for a batch of benchmark items in one segment."""
    item_ids, texts = query_batch.columns
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    query_vocab, vocab_indices = words.vocabulary()
    term_ids = (
        pc.index_in(query_vocab, postings.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[vocab_indices]
    )
    missing_prefix_sum = lengths_to_offsets(term_ids < 0)

    spans = np.empty((3, 0), np.int64)
    window_lengths = np.minimum(words.counts, window_words)
    for length in np.unique(window_lengths[window_lengths > 0]):
        window_counts = np.where(window_lengths == length, words.counts - length + 1, 0)
        window_starts = concat_ranges(words.first[:-1], window_counts)
        window_starts = window_starts[
            missing_prefix_sum[window_starts + length]
            == missing_prefix_sum[window_starts]
        ]
        item_indices = np.searchsorted(words.first, window_starts, "right") - 1
        phrases = term_ids[window_starts[:, None] + np.arange(length)]
        for chunk in slice_by_weight(
            postings.frequencies[phrases].min(axis=1), _CANDIDATES_PER_BATCH
        ):
            phrase_ids, starts, ends = _find_occurrences(postings, phrases[chunk], slop)
            spans = _joined(
                np.hstack([spans, [item_indices[chunk][phrase_ids], starts, ends]])
            )

    item_indices, starts, ends = spans
    doc_no = postings.document_at(starts)
    columns = {
        "segment": pa.repeat(segment["segment"], len(item_indices)),
        "doc_no": doc_no,
        "doc_id": segment["doc_ids"].values.take(doc_no),
        "item_id": item_ids.take(item_indices),
        "start": starts - postings.doc_starts[doc_no],
        "end": ends - postings.doc_starts[doc_no],
    }
    return pa.record_batch(columns)


def _find_occurrences(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> np.ndarray:
    """Return the phrase index, start and end of every match of the given equal-length phrases."""
    length = phrases.shape[1]
    rarest_first = np.argsort(postings.frequencies[phrases], axis=1)
    anchor_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
    phrase_ids = np.repeat(np.arange(len(phrases)), postings.frequencies[anchor_terms])
    starts = postings.positions(anchor_terms) - rarest_first[phrase_ids, 0]
    for rank in range(1, length):
        offset = rarest_first[phrase_ids, rank]
        next_positions = postings.nearest(
            phrases[phrase_ids, offset], starts + offset - slop, 1
        )
        within_slop = next_positions <= starts + offset + slop
        phrase_ids, starts = phrase_ids[within_slop], starts[within_slop]

    ends = starts + length
    if slop:
        # Scan forward from every candidate start, then backward, to find each minimal span.
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        ends = (starts[:, None] - np.arange(slop + 1)).ravel()
        max_ends = ends + length + slop
        for offset in range(length):
            ends = postings.nearest(phrases[phrase_ids, offset], ends, 1) + 1
            phrase_ids, ends, max_ends = (
                column[ends <= max_ends] for column in (phrase_ids, ends, max_ends)
            )
        starts = ends
        for offset in reversed(range(length)):
            starts = postings.nearest(phrases[phrase_ids, offset], starts - 1, -1)
    in_same_document = postings.document_at(starts) == postings.document_at(ends - 1)
    return np.array([phrase_ids, starts, ends])[:, in_same_document]


def _joined(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping ``(item, start, end)`` spans within each item."""
    items, starts, ends = spans[:, np.lexsort(spans[::-1])]
    running_max_end = np.maximum.accumulate(items * _TERM_STRIDE + ends)
    is_new_span = items * _TERM_STRIDE + starts >= np.roll(running_max_end, 1)
    runs = run_offsets(np.cumsum(is_new_span))
    return np.array(
        [
            items[runs[:-1]],
            starts[runs[:-1]],
            running_max_end[runs[1:] - 1] % _TERM_STRIDE,
        ]
    )
