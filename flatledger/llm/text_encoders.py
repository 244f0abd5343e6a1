"""Tokenize Arrow columns of UTF-8 bytes with the ``tokenizers`` library."""

import string
from array import array
from collections.abc import Callable
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flatledger.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from flatledger.llm.words import Words

_CACHED_PARTS, _LONGEST_CACHED = 1_300_000, 40
# Most words are a stem of Latin letters followed by optional ASCII punctuation.
_LETTERS = "".join(char for char in map(chr, range(256)) if char.isalpha())
_PROBE_TEXT = " One  TWO,\n\tÉté?! Straße 45 it's ".encode()
_token_id = attrgetter("id")


class TextEncoder:
    """Encodes whole texts with any tokenizer. Invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        encoded = map(self._text_ids, texts.fill_null(b"").to_pylist())
        return unpack(pa.array(encoded, pa.large_binary()), np.uint32)

    def _text_ids(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


class WordEncoder(TextEncoder):
    """Encodes word by word, caching the token ids of distinct stems and suffixes per worker.

    Stems are passed directly to the tokenizer's model, which is four times faster than normalising
    and pre-tokenizing them first. The tokenizer must be case-insensitive, drop whitespace, and
    split letters from punctuation. The cache size is bounded.
    """

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self._known = {b"": b""}
        self._tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        if self.encode(pa.array([_PROBE_TEXT]))[0].tobytes() != self._text_ids(
            _PROBE_TEXT
        ):
            raise ValueError("this tokenizer needs whole texts")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        vocab, indices = words.vocabulary()
        parts = map(
            self._encoded,
            _split_stems_and_suffixes(vocab),
            (self._stem_ids, self._text_ids),
        )
        ids, offsets = unpack(
            pc.binary_join_element_wise(*parts, b"").take(indices), np.uint32
        )
        return ids, offsets[words.first]

    def _encoded(
        self, parts: pa.Array, encode_fn: Callable[[bytes], bytes]
    ) -> pa.Array:
        dict_array = parts.dictionary_encode()
        unique_parts = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_parts))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            part = unique_parts[i]
            encoded[i] = encode_fn(part)
            if len(self._known) < _CACHED_PARTS and len(part) <= _LONGEST_CACHED:
                self._known[part] = encoded[i]
        return pa.array(encoded, pa.binary()).take(dict_array.indices)

    def _stem_ids(self, stem: bytes) -> bytes:
        pre_token = (
            stem.decode()
            if stem.isascii()
            else stem.decode().translate(self._spellings)
        )
        return array("I", list(map(_token_id, self._tokenize(pre_token)))).tobytes()


def _split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a lowercase stem and a punctuation suffix.

    A word that does not match this pattern gets an empty stem and is returned whole as the suffix.
    """
    stems = pc.ascii_rtrim(words.view(pa.string()), string.punctuation)
    stems = pc.if_else(pc.match_substring_regex(stems, f"^[{_LETTERS}]+$"), stems, "")
    data, offsets = unpack(words, np.uint8)
    starts = offsets[:-1] + pc.binary_length(stems).to_numpy()
    lengths = offsets[1:] - starts
    suffixes = pack(data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))
    return pc.utf8_lower(stems).view(pa.binary()), suffixes
