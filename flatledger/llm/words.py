"""Split a batch of texts into words and hash their n-grams, using flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatledger.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack

# Word separator bytes. All are ASCII, so they never occur inside a multi-byte UTF-8 character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """The words of a batch of texts, indexed consecutively. A null text has no words.

    Text ``t`` spans words ``first[t]`` to ``first[t + 1]`` (exclusive). Word ``w`` is
    ``data[starts[w]:ends[w]]``, and text ``t`` begins at ``data[text_starts[t]]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        texts = texts.cast(pa.binary()).fill_null(b"")
        data, self.text_starts = unpack(
            pc.binary_join_element_wise(texts, b"", b" "), np.uint8
        )
        self.data = data.tobytes().lower() if lower else data.tobytes()
        self._separators = separators
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        word_bytes = np.frombuffer(
            self.data.translate(None, self._separators), np.uint8
        )
        encoded = pack(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """Return one or two independent 64-bit hashes of every word."""
        vocab, indices = self.vocabulary()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, vocab.to_numpy(zero_copy_only=False))
        )
        return [
            np.frombuffer(digests, "<u8")[lane::2][indices] for lane in range(lanes)
        ]

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.first[:-1], self.window_counts(width))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values in place."""
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> np.uint64(31)
        values *= multiplier
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values in ``log2(width)`` passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes
