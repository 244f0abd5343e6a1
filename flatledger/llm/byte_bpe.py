"""Byte-level BPE that encodes long texts in overlapping chunks across multiple tasks.

Each chunk is pre-tokenised independently. A chunk may start mid-word, but the split pattern has
no lookbehind, so once it shares a pre-token boundary with the previous chunk, all later
boundaries match. Chunks are stitched at the first shared boundary in their overlap (the seam),
and the pieces between seams are encoded. The token ids match those of encoding the whole text.
"""

import base64
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lead,
    length,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from flatledger.llm.arrays import lengths_to_offsets, slice_by_weight
from flatledger.llm.tasks import split_batches, broadcast_cached_loader

# Byte-level pre-tokenisation pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Equivalent pattern that avoids a stack overflow in tiktoken on long runs of whitespace.
_STRIDED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{1024})*\s{1,1024}(?!\S)"
)
# A scan from any offset resynchronises after this many characters (the longest contraction).
_RESYNC_PRETOKENS = 3
_TOKENS_PER_BATCH = 2**20
_DIGEST_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class ByteBpe:
    """BPE tokeniser loaded from a rank file with one base64 token and its rank per line."""

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("the overlap must be positive and no longer than a chunk")
        self._vocabulary = broadcast_cached_loader(
            spark, Path(ranks_file).read_bytes(), _Vocabulary
        )
        self._size = chunk_chars
        self._overlap = overlap_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise ``text`` without special tokens, returning ``doc_id`` and ``ids`` per row.

        Texts that fit in one chunk are encoded without a shuffle. Null and empty texts produce
        an empty id list, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and null
        ``doc_id`` values are preserved, other columns are ignored, and empty input returns no rows.
        """
        short_docs, long_docs = self._by_length(docs)
        return self._encoded(short_docs).unionByName(self._encoded_in_chunks(long_docs))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each text, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

        Token ids are hashed as little-endian 32-bit integers in the task that produced them.
        """
        load_vocabulary = self._vocabulary

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(load_vocabulary().digests, batches)

        def encode_and_digest(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return compute_digests(
                map(load_vocabulary().encode, split_batches(batches))
            )

        short_docs, long_docs = self._by_length(docs)
        schema = StructType(
            [short_docs.schema["doc_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
        )
        long_digests = self._encoded_in_chunks(long_docs).mapInArrow(
            compute_digests, schema
        )
        return short_docs.mapInArrow(encode_and_digest, schema).unionByName(
            long_digests
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or null if the list is null or has a null or unknown id."""
        load_vocabulary = self._vocabulary

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return load_vocabulary().decode(id_lists)

        return arrow_udf(decode_ids, "binary")(ids)

    def _by_length(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split documents by byte length into those that fit in one chunk and the rest."""
        text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
        texts = docs.select("doc_id", text.alias("text"))
        is_long = octet_length("text") > self._size + self._overlap
        return texts.filter(~is_long), texts.filter(is_long)

    def _encoded_in_chunks(self, texts: DataFrame) -> DataFrame:
        pieces = _merge_chunks(
            _split_into_chunks(texts, self._size, self._overlap), self._size
        )
        return (
            self._encoded(pieces)
            .groupBy("row", "copies")
            .agg(
                expr("flatten(sort_array(collect_list(struct(piece, ids))).ids) AS ids")
            )
            .select("row.doc_id", "ids", explode(sequence(lit(1), "copies")))
            .select("doc_id", "ids")
        )

    def _encoded(self, pieces: DataFrame) -> DataFrame:
        load_vocabulary = self._vocabulary
        ids_field = StructField("ids", ArrayType(IntegerType()))
        return pieces.mapInArrow(
            lambda batches: map(load_vocabulary().encode, split_batches(batches)),
            StructType([*pieces.drop("text").schema, ids_field]),
        )


class _Vocabulary:
    def __init__(self, rank_lines: bytes):
        entries = map(bytes.split, rank_lines.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_STRIDED_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the ``text`` column with its token ``ids``."""
        texts = batch["text"].to_pylist()
        ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        offsets = lengths_to_offsets(list(map(len, ids))).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))
        return batch.drop_columns("text").append_column("ids", id_lists)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        slices = slice_by_weight(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _TOKENS_PER_BATCH
        )
        return pa.concat_arrays([self._joined(id_lists[rows]) for rows in slices])

    def digests(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the ``ids`` column with the columns in ``_DIGEST_SCHEMA``."""
        ids = [row_ids.values.to_numpy().astype("<u4") for row_ids in batch["ids"]]
        decoded = self.decode(batch["ids"]).to_pylist()
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": list(map(len, ids)),
            "ids_sha256": [sha256(row_ids).hexdigest() for row_ids in ids],
            "decoded_sha256": [
                sha256(text_bytes).hexdigest() for text_bytes in decoded
            ],
        }
        return pa.record_batch(columns)

    def _joined(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_known, ids, None))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Chunk each distinct document, distribute the chunks and find their overlap boundaries."""

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            [
                text[pos : pos + size + overlap]
                for pos in range(0, max(len(text) - overlap, 1), size)
            ]
            for text in texts.to_pylist()
        )
        return pa.array(chunks, pa.list_(pa.string()))

    def find_boundaries(chunks: pa.Array) -> pa.Array:
        boundaries = map(
            partial(_find_overlap_boundaries, size=size, overlap=overlap),
            chunks.to_pylist(),
        )
        return pa.array(boundaries, pa.list_(pa.list_(pa.int32())))

    row_key = struct("doc_id", md5("text").alias("digest")).alias("row")
    chunks = posexplode(arrow_udf(chunk_texts, "array<string>")("text")).alias(
        "number", "chunk"
    )
    return (
        texts.select(row_key, chunks)
        .groupBy("row", "number", "chunk")
        .agg(count("*").alias("copies"))
        .withColumn(
            "boundaries", arrow_udf(find_boundaries, "array<array<int>>")("chunk")
        )
    )


def _find_overlap_boundaries(
    chunk: str, size: int, overlap: int
) -> tuple[list[int], list[int]]:
    """Return pre-token boundaries in the leading and trailing overlaps, as offsets into each."""
    # Drop the last two pre-tokens, which may be artefacts of truncation.
    boundaries = list(
        accumulate(map(len, regex.findall(SPLIT_PATTERN, chunk)[:-2]), initial=0)
    )
    tail_candidates = boundaries[
        bisect_left(boundaries, max(size, _RESYNC_PRETOKENS + 1)) :
    ]
    tail = [end - size for end in tail_candidates if _is_safe_boundary(chunk, end)]
    return boundaries[: bisect_left(boundaries, overlap)], tail


def _is_safe_boundary(chunk: str, pos: int) -> bool:
    """Return whether splitting the text at ``pos`` preserves its pre-tokens in any regex engine.

    Whitespace splits depend on the next character, and engines disagree on recently assigned
    Unicode code points.
    """
    is_assigned = all(
        unicodedata.category(char) != "Cn" for char in chunk[max(pos - 4, 0) : pos + 1]
    )
    return is_assigned and not chunk[pos - 1].isspace()


def _merge_chunks(chunks: DataFrame, size: int) -> DataFrame:
    """Stitch chunks at shared boundaries, returning the ``text`` of each resulting ``piece``.

    If a pre-token spans an entire overlap, the two chunks have no shared boundary and are merged
    into one piece.
    """
    doc_window = Window.partitionBy("row").orderBy("number")
    head = col("boundaries")[0]
    tail = col("boundaries")[1]
    shared_boundary = array_min(array_intersect(head, lag(tail).over(doc_window)))
    end = coalesce(size + lead("start").over(doc_window), length("chunk"))
    trimmed_chunk = substring("chunk", col("start") + 1, end - col("start"))
    return (
        chunks.withColumn(
            "seam", when(col("number") == 0, 0).otherwise(shared_boundary)
        )
        .withColumn("start", zeroifnull("seam"))
        .withColumn("piece", count("seam").over(doc_window))
        .withColumn("part", struct("number", trimmed_chunk.alias("text")))
        .groupBy("row", "copies", "piece")
        .agg(array_join(sort_array(collect_list("part"))["text"], "").alias("text"))
        .repartition("row", "piece")
    )
