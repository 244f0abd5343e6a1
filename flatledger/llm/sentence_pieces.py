"""Shuffle-free encoding and decoding with a SentencePiece BPE model.

Texts are split into segments between any two bytes that are never adjacent in a vocabulary piece,
since no merge can cross that boundary. Each distinct segment in a batch is tokenized once with a
``PrefixTable``, and its ids are reused for every occurrence. The sentencepiece library is used to
load and validate the model and to apply any normalization rules, but not to generate the ids.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from flatledger.llm.arrays import lengths_to_offsets, pack, slice_by_weight, unpack
from flatledger.llm.prefix_table import PrefixTable
from flatledger.llm.tasks import split_batches, broadcast_cached_loader

SPACE_MARK = "▁"

_SEGMENT_CACHE_SIZE = 2**18
_MAX_CACHED_SEGMENT_BYTES = 64
_TOKENS_PER_BATCH = 2**20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Text that any normalization would change and that few vocabularies fully cover.
_PROBE_TEXT = (
    "  Aa\tb \xa0 \N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\x01\U0010fffd "
)


class UnsupportedModelError(ValueError):
    """The model does not encode by merges alone: it is a unigram model, or has fixed symbols."""


class SentencePieceTokenizer:
    """Tokenizer that exactly matches the sentencepiece library with sampling disabled.

    Supports models that normalize text, trim whitespace or omit the dummy prefix. Without byte
    fallback, each run of out-of-vocabulary characters is encoded as a single UNK id.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        content = Path(model_file).read_bytes()
        _Model(content).vet()
        self._model = broadcast_cached_loader(spark, content, _Model)

    def encode(
        self, docs: DataFrame, begin: bool = False, end: bool = True
    ) -> DataFrame:
        """Tokenize ``text`` and return ``doc_id`` and ``ids`` for every row.

        ``begin`` and ``end`` add the BOS and EOS ids; null and empty texts produce only those ids.
        There is no maximum text length, and each invalid UTF-8 byte is replaced with U+FFFD.
        Duplicate rows and null ids are preserved, other columns are ignored, and empty input
        produces empty output.
        """
        return self._encoded(docs, begin, end, decode=False)

    def round_trip(
        self, docs: DataFrame, begin: bool = False, end: bool = True
    ) -> DataFrame:
        """Like ``encode``, but also decode the ids into a ``decoded`` column in the same task."""
        return self._encoded(docs, begin, end, decode=True)

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array to text; return null for a null array or a null or out-of-range id."""
        get_model = self._model

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return get_model().decode(id_lists)

        return arrow_udf(decode_ids, "string")(ids)

    def _encoded(
        self, docs: DataFrame, begin: bool, end: bool, decode: bool
    ) -> DataFrame:
        get_model = self._model

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                ids = get_model().encode(batch["text"], begin, end)
                decoded = {"decoded": get_model().decode(ids)} if decode else {}
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

        text_df = docs.selectExpr("doc_id", "binary(string(text)) AS text")
        output_fields = StructType.fromDDL(
            "ids array<int>" + (", decoded string" if decode else "")
        )
        return text_df.mapInArrow(
            encode_batches, StructType([text_df.schema["doc_id"], *output_fields])
        )


class _Model:
    """A loaded SentencePiece model, with ``SPACE_MARK`` replaced by a space in its pieces."""

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = token_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in surfaces])
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [token_id for piece, token_id in self._ids.items() if piece[0] == " "]
        ] = True

        self._is_plain = self._normalised(_PROBE_TEXT.encode()) == _add_dummy_prefix(
            _PROBE_TEXT.encode()
        )
        # Depending on the model, decoding strips no leading spaces, only the first, or all leading
        # standalone space tokens.
        space_id = self._ids.get(" ", processor.unk_id())
        n_decoded_spaces = len(processor.decode([space_id, space_id]))
        self._opens_word &= n_decoded_spaces < 2
        self._is_skipped_at_start = self._is_control.copy()
        self._is_skipped_at_start[space_id] = n_decoded_spaces == 0

        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
        self._is_border = np.ones((256, 256), bool)
        self._is_border[vocab_bytes[:-1], vocab_bytes[1:]] = self._is_border[
            :, 0x80:0xC0
        ] = False
        self._table = PrefixTable(
            {
                piece: processor.get_score(piece_id)
                for piece, piece_id in self._ids.items()
            }
        )
        self._remembered = lru_cache(_SEGMENT_CACHE_SIZE)(self._stretch_ids)

    def vet(self) -> None:
        """Validate that encoding and decoding the model's own pieces matches the library."""
        text = _PROBE_TEXT + "".join(self._ids)
        expected_ids = self._library.encode(text)
        actual_ids = self.encode(pa.array([text.encode()]), False, False)
        all_chars_in_vocab = self._ids.keys() >= set("".join(self._ids))
        results = actual_ids[0].as_py(), self.decode(actual_ids)[0].as_py()
        if not all_chars_in_vocab or results != (
            expected_ids,
            self._library.decode(expected_ids),
        ):
            raise UnsupportedModelError(UnsupportedModelError.__doc__)

    def encode(self, texts: pa.Array, begin: bool, end: bool) -> pa.ListArray:
        """Encode a binary array of texts into lists of token ids."""
        normalize = _add_dummy_prefix if self._is_plain else self._normalised
        normalized = pa.array(
            [normalize(text or b"") for text in texts.to_pylist()], pa.large_binary()
        )
        data, text_starts = unpack(normalized, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_border[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = pack(data, boundaries).dictionary_encode()
        encoded_segments = [
            (
                self._remembered(segment)
                if len(segment) <= _MAX_CACHED_SEGMENT_BYTES
                else self._stretch_ids(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, segment_offsets = unpack(
            pa.array(encoded_segments, pa.large_binary()).take(segments.indices), "<i4"
        )
        offsets = segment_offsets[np.searchsorted(boundaries, text_starts)]
        if not self._byte_ids:
            ids, offsets = _collapse_token_runs(ids, offsets, self._library.unk_id())
        if end:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets += np.arange(len(offsets))
        if begin:
            ids = np.insert(ids, offsets[:-1], self._library.bos_id())
            offsets += np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        chunks = slice_by_weight(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _TOKENS_PER_BATCH
        )
        return pa.array(
            [text for chunk in chunks for text in self._texts(id_lists[chunk])],
            pa.string(),
        )

    def _normalised(self, text: bytes) -> bytes:
        return text and self._library.normalize(text).replace(SPACE_MARK.encode(), b" ")

    def _stretch_ids(self, segment: bytes) -> bytes:
        ids = []
        for token in self._table.split(segment.decode()):
            if token in self._ids:
                ids.append(self._ids[token])
            elif self._byte_ids:
                ids += map(self._byte_ids.get, token.encode())
            else:
                ids.append(self._library.unk_id())
        return np.array(ids, "<i4").tobytes()

    def _texts(self, id_lists: pa.Array) -> Iterator[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).tolist()
        is_valid_id = (ids >= 0) & (ids < len(self._surfaces))
        data, byte_offsets = unpack(
            self._surfaces.take(np.where(is_valid_id, ids, 0)), np.uint8
        )
        for is_not_null, start, end in zip(
            id_lists.is_valid().to_pylist(), list_offsets, list_offsets[1:]
        ):
            if not is_not_null or not is_valid_id[start:end].all():
                yield None
                continue
            start += np.logical_and.accumulate(
                self._is_skipped_at_start[ids[start:end]]
            ).sum()
            # Split at control tokens, since a multi-byte character cannot span one.
            control_positions = start + np.flatnonzero(self._is_control[ids[start:end]])
            boundaries = byte_offsets[[start, *control_positions, end]]
            text = "".join(
                _decode_utf8_lossy(data[a:b].tobytes())
                for a, b in zip(boundaries, boundaries[1:])
            )
            yield text[1:] if text and self._opens_word[ids[start]] else text


def _add_dummy_prefix(text: bytes) -> bytes:
    """Prepend a space to non-empty text, preprocessing it as a model without normalization does."""
    return text and b" " + _decode_utf8_lossy(text).replace(SPACE_MARK, " ").encode()


def _collapse_token_runs(
    ids: np.ndarray, offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ``token_id`` within a text to one id; return the new ids and offsets."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != token_id) | (ids[:-1] != token_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", escaped)
