"""Simple-8b integer compression (Anh and Moffat, 2010), which bit-packs values into 64-bit words.

The top four bits of a word select the layout of its 60-bit payload, with the first value in the
least significant bits. Values are encoded in word-aligned blocks, so encoding is vectorised across
blocks and each block can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from flatledger.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_VALUES = 1024
# Sentinel for values this large or larger. The original value is stored in ``escapes``.
ESCAPE = np.uint64(2**60 - 1)

_PAYLOAD_BITS = np.uint64(60)


class PackedValues(NamedTuple):
    """Encoded values. ``blocks`` holds each block's value, word and escape offsets, then totals."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def encode(values: np.ndarray) -> PackedValues:
    """Pack unsigned 64-bit integers, greedily filling each word."""
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE

    offsets = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    best_selectors = _best_selectors(values)
    starts = _find_word_starts(best_selectors, offsets)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, slots, shifts, _ in _group_by_selector(selectors):
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts
        )
    blocks = [
        offsets,
        np.searchsorted(starts, offsets),
        np.searchsorted(escape_indices, offsets),
    ]
    return PackedValues(words, escapes, np.column_stack(blocks))


def decode(packed: PackedValues, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    value_offsets = packed.blocks[:, 0]
    stop = value_offsets[-1] if stop is None else stop
    start_block = packed.blocks[np.searchsorted(value_offsets, start, "right") - 1]
    end_block = packed.blocks[np.searchsorted(value_offsets, stop, "left")]

    words = packed.words[start_block[1] : end_block[1]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for word_indices, slots, shifts, mask in _group_by_selector(selectors):
        values[starts[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    values[values == ESCAPE] = packed.escapes[start_block[2] : end_block[2]]
    return values[start - start_block[0] : stop - start_block[0]]


def concatenate(parts: list[PackedValues]) -> PackedValues:
    """Concatenate encoded sequences without decoding them."""
    sizes = np.concatenate(
        [[[0, 0, 0]], *(np.diff(part.blocks, axis=0) for part in parts)]
    )
    return PackedValues(
        np.concatenate([part.words for part in parts]),
        np.concatenate([part.escapes for part in parts]),
        np.cumsum(sizes, axis=0),
    )


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    block_count = -(-len(values) // BLOCK_VALUES)
    pad_bits = 64
    bit_widths = np.full(block_count * BLOCK_VALUES, pad_bits, np.uint8)
    bit_widths[: len(values)] = np.frexp(values)[1]
    padding = ((0, 0), (0, COUNTS[0]))
    max_widths = np.pad(
        bit_widths.reshape(block_count, BLOCK_VALUES), padding, constant_values=pad_bits
    )

    # If a selector fits, so do all those with fewer values, so counting the fits finds the best.
    selectors = np.full((block_count, BLOCK_VALUES), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_values = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_values], max_widths[:, extra_values:]
        )
        selectors -= max_widths[:, :BLOCK_VALUES] <= int(BITS[selector])
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray):
    """Yield ``(word_indices, slots, shifts, mask)`` for each used selector that has a payload."""
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        slots = np.arange(COUNTS[selector])[:, None]
        bits = int(BITS[selector])
        word_indices = np.flatnonzero(selectors == selector)
        yield word_indices, slots, (slots * bits).astype(np.uint64), np.uint64(
            2**bits - 1
        )
