"""Store a corpus as Simple-8b encoded binary files of token ids, ordered by ``doc_id``.

A folder contains ``*.s8b`` files and a Parquet table ``manifest`` with each file's name, its
``n_tokens`` and its ``start`` offset in the corpus. Every task attempt writes to unique file
names, and the manifest, which Spark commits, is the source of truth for which files are valid.
Orphan files left by a lost executor are never read.

A file is a sequence of little-endian 64-bit words, so that a trainer can memory-map it:

    magic number, then the counts of documents, block rows, words and escapes
    per document: its id, 1 if that id is null, its token count
    per block: its first token, word and escape offsets; then the three totals
    the words, then the escaped values
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, monotonically_increasing_id

from flatledger.llm import simple8b
from flatledger.llm.arrays import lengths_to_offsets, slice_by_weight
from flatledger.llm.tasks import (
    batch_by_weight,
    id_and_bytes,
    split_batches,
    broadcast_cached_loader,
)
from flatledger.llm.text_encoders import TextEncoder, WordEncoder
from flatledger.operators.skew import get_hot_group_sizes
from flatledger.sources.files import Folder
from flatledger.sources.scratch import materialize

MAGIC = b"S8BTOKS1"
TOKENS_PER_FILE = 16 * 2**20

_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_TOKENS_PER_BATCH = 2**20
# Sort keys for rows with the same id. Kept short because range bounds are collected on the driver.
_TIE_BREAKERS = ("substring(text, 1, 64)", "sha2(text, 256)")


class TokenFile(NamedTuple):
    """The contents of one file: document ids, document lengths and packed tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: simple8b.PackedValues

    def sections(self) -> Iterator[bytes]:
        """Yield the serialised file one section at a time."""
        doc_ids, words, escapes, blocks = self.doc_ids, *self.tokens
        documents = np.column_stack(
            [doc_ids.fill_null(0), doc_ids.is_null(), self.lengths]
        )
        header = np.array([len(documents), len(blocks), len(words), len(escapes)])
        yield MAGIC
        for section in (header, documents, blocks, words, escapes):
            yield section.astype("<u8", copy=False).tobytes()

    @classmethod
    def parse(cls, content) -> "TokenFile":
        """Parse a file from bytes or a memory map without decoding its tokens."""
        if bytes(content[:8]) != MAGIC:
            raise ValueError("not a token file")
        values = np.frombuffer(content, "<i8", offset=8)
        offsets = 4 + lengths_to_offsets(values[:4] * [3, 3, 1, 1])
        if offsets[-1] != len(values):
            raise ValueError("the token file is not as long as its header says")
        _, documents, blocks, words, escapes = np.split(values, offsets[:-1])
        doc_ids, is_null, lengths = documents.reshape(-1, 3).T
        tokens = simple8b.PackedValues(
            words.view("<u8"), escapes.view("<u8"), blocks.reshape(-1, 3)
        )
        return cls(pa.array(doc_ids, mask=is_null == 1), lengths, tokens)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    word_by_word: bool = False,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise ``text``, append ``end_id``, and write the result to the new folder ``path``.

    Use ``word_by_word`` only with tokenizers that ignore case and drop whitespace. It produces
    the same ids many times faster, since each distinct word is encoded once.

    A null or empty text is encoded as just the end id. A text is never split across files.
    All rows are written, including duplicates, with null ids last. Rows with the same id are
    ordered by the first 64 bytes of their text, then by its hash, and may span tasks and files.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{folder.path} already holds token files")
    root = folder.path
    encoder_cls = WordEncoder if word_by_word else TextEncoder
    get_encoder = broadcast_cached_loader(
        spark, Path(tokenizer_file).read_bytes(), encoder_cls
    )

    def encode_batch(batch: pa.RecordBatch) -> TokenFile:
        token_ids, offsets = get_encoder().encode(batch["text"])
        terminated_ids = np.insert(token_ids.astype(np.uint64), offsets[1:], end_id)
        # Copy the ids so that they do not keep the whole batch in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        return TokenFile(doc_ids, np.diff(offsets) + 1, simple8b.encode(terminated_ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_file_system(root)
        fs.create_dir(base_path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        parts = map(encode_batch, split_batches(batches))
        files = map(
            _joined,
            batch_by_weight(parts, lambda part: part.lengths.sum(), file_tokens),
        )
        for file_index, token_file in enumerate(files):
            name = f"tokens-{partition_id:07d}-{file_index:05d}-{attempt_id}.s8b"
            with fs.open_output_stream(f"{base_path}/{name}") as stream:
                stream.writelines(token_file.sections())
            n_tokens = int(token_file.lengths.sum())
            yield pa.record_batch(
                {"task": [partition_id], "file": [name], "n_tokens": [n_tokens]}
            )

    sorted_docs = _range_partition_and_sort(docs.select(id_and_bytes()))
    files = sorted_docs.mapInArrow(
        write_partition, "task long, file string, n_tokens long"
    )
    _with_start_offsets(materialize(files)).write.parquet(f"{root}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the corpus and token ``ids``."""
    return _scan_token_files(spark, path, lambda batch: batch, "ids array<long>")


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every stored document and return ``n_tokens`` and ``ids_crc32`` instead of its ids.

    The checksum is computed over the token ids as little-endian 32-bit integers.
    """

    def checksum_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [
            doc_tokens.values.to_numpy().astype("<u4") for doc_tokens in batch["ids"]
        ]
        with_counts = batch.drop_columns("ids").append_column(
            "n_tokens", list(map(len, ids))
        )
        return with_counts.append_column("ids_crc32", list(map(zlib.crc32, ids)))

    return _scan_token_files(
        spark, path, checksum_batch, "n_tokens long, ids_crc32 long"
    )


def _range_partition_and_sort(docs: DataFrame) -> DataFrame:
    """Range-partition and sort rows. With a hot id, even duplicate rows may span partitions.

    In that case rows are numbered and materialized first, so task retries are deterministic.
    """
    order = [asc_nulls_last("doc_id"), *map(expr, _TIE_BREAKERS)]
    if get_hot_group_sizes(docs, ["doc_id"]).isEmpty():
        return docs.repartitionByRange(order[0]).sortWithinPartitions(order)
    numbered = materialize(docs.withColumn("number", monotonically_increasing_id()))
    return (
        numbered.repartitionByRange(*order, "number")
        .sortWithinPartitions(order)
        .drop("number")
    )


def _scan_token_files(
    spark: SparkSession,
    path: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    columns_ddl: str,
) -> DataFrame:
    root = Folder(spark, path).path
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        lambda batches: map(transform, _read_documents(batches, root)),
        f"doc_id long, start long, {columns_ddl}",
    )


def _joined(parts: list[TokenFile]) -> TokenFile:
    ids, lengths, packed = zip(*parts)
    return TokenFile(
        pa.concat_arrays(ids), np.concatenate(lengths), simple8b.concatenate(packed)
    )


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's starting token offset. Only per-task totals go through a single partition."""

    def preceding_tokens(window: Window):
        return F.sum("n_tokens").over(window) - col("n_tokens")

    totals = files.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = totals.select(
        "task", preceding_tokens(Window.orderBy("task")).alias("task_start")
    )
    start = col("task_start") + preceding_tokens(
        Window.partitionBy("task").orderBy("file")
    )
    return files.join(offsets, "task").select("file", start.alias("start"), "n_tokens")


def _read_documents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_file_system(root)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{base_path}/{entry['file']}") as stream:
            token_file = TokenFile.parse(stream.read())
        offsets = lengths_to_offsets(token_file.lengths)
        for rows in slice_by_weight(token_file.lengths, _TOKENS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            tokens = simple8b.decode(token_file.tokens, bounds[0], bounds[-1]).view(
                np.int64
            )
            ids = pa.ListArray.from_arrays(
                (bounds - bounds[0]).astype(np.int32), tokens
            )
            starts = entry["start"] + bounds[:-1]
            yield pa.record_batch(
                {"doc_id": token_file.doc_ids[rows], "start": starts, "ids": ids}
            )


def _resolve_file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(root, safe="/:@"))
