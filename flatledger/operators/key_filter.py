"""A Bloom filter for pre-filtering a scan when the key set is too large to broadcast.

Implements a split-block Bloom filter (Putze et al., 2007) in Spark SQL. Each key hashes to one
block, a row of eight words, and sets one bit in each word. There are no false negatives.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# The filter is broadcast, so it is capped at this many rows (32 MiB of bits).
MAX_BLOCKS = 2**19
# At this load the false positive rate is 0.1%. Beyond 16 million keys the load per block grows,
# and the rate reaches 3% at twice that many.
_KEYS_PER_BLOCK = 32
_WORD_INDICES = range(8)


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``keys_df``, plus false positives, without shuffling ``df``.

    Unless ``key_count`` is given, ``keys_df`` is read twice and should be materialized or cheap.
    """
    num_blocks = min(
        max(math.ceil((key_count or keys_df.count()) / _KEYS_PER_BLOCK), 1), MAX_BLOCKS
    )
    string_keys = ", ".join(f"string({key})" for key in keys)
    hashes = (
        f"pmod(xxhash64({string_keys}), {num_blocks}) AS _block",
        f"xxhash64(1, {string_keys}) AS _hash",
    )
    bit_masks = [
        f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"
        for word in _WORD_INDICES
    ]

    words = (
        expr(f"bit_or({bit_masks[word]}) AS _word_{word}") for word in _WORD_INDICES
    )
    bloom_filter = (
        keys_df.selectExpr(*hashes).groupBy(expr("_block AS _filled")).agg(*words)
    )
    all_bits_set = " AND ".join(
        f"(_word_{word} & {bit_masks[word]}) != 0" for word in _WORD_INDICES
    )
    might_contain = expr(f"_block = _filled AND {all_bits_set}")
    hashed = df.selectExpr("*", *hashes)
    return hashed.join(broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_block", "_hash"
    )
