"""Exact set membership over a known universe of keys, as a single SQL expression.

A filter cascade (Larisch et al., IEEE S&P 2017) starts with a Bloom filter of the member keys.
The second level stores the first level's false positives (non-members), the third stores the
second level's false positives (members), and so on until a level has no false positives. A key
is a member if the first level to reject it is one that stores non-members.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    decode,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from flatledger.sources.scratch import materialize_narrow

# Each probe halves a level's false positive rate and costs 1 / ln 2 bits per stored key.
_MIN_PROBES, _MAX_PROBES = 4, 20
# Upper bound on cascade size per member, for a universe of up to a million keys per member.
BYTES_PER_KEY = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter used as one level of a cascade."""

    seed: int
    probes: int
    bits: bytes

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain a key, i.e. all its probed bits are set."""

        def is_bit_set(probe: Column) -> Column:
            bit_index = _place(key, self.seed, probe, len(self.bits) * 8)
            byte = substring(lit(self.bits), (bit_index / 8).cast("int") + 1, lit(1))
            return (
                getbit(F.ascii(decode(byte, "ISO-8859-1")), (bit_index % 8).cast("int"))
                == 1
            )

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Check whether a key is a member. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames' string ``key`` columns, ignoring nulls and duplicates.

    The universe is scanned twice, and only keys that pass the first level are shuffled. The bit
    arrays are embedded in the query plan, so callers bound their size by the number of members;
    see ``BYTES_PER_KEY``.
    """
    included = materialize_narrow(members.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    n_included = included.count()
    n_excluded = excluded.select(approx_count_distinct("key")).first()[0]
    levels = []
    for seed in count():
        if n_included == 0:
            return BloomCascade(tuple(levels))
        probes = math.ceil(math.log2(max(n_excluded, 1) / n_included))
        levels.append(
            _build_level(
                included, n_included, seed, min(max(probes, _MIN_PROBES), _MAX_PROBES)
            )
        )
        false_positives = excluded.filter(levels[-1].passes(col("key")))
        if seed == 0:
            false_positives = false_positives.distinct().exceptAll(included)
        included, excluded = materialize_narrow(false_positives), included
        n_included, n_excluded = included.count(), n_included


def _build_level(
    keys: DataFrame, key_count: int, seed: int, probes: int
) -> BloomFilter:
    bits = bytearray(8 * math.ceil(key_count * probes / math.log(2) / 64))
    key_probes = keys.select(
        "key", explode(sequence(lit(1), lit(probes))).alias("probe")
    )
    bit_indices = key_probes.select(
        _place(col("key"), seed, col("probe"), len(bits) * 8).alias("place")
    )
    words = bit_indices.groupBy(expr("place DIV 64")).agg(
        expr("bit_or(shiftleft(1L, int(place % 64)))")
    )
    for word_index, word in words.collect():
        bits[8 * word_index : 8 * word_index + 8] = word.to_bytes(
            8, "little", signed=True
        )
    return BloomFilter(seed, probes, bytes(bits))


def _place(key: Column, seed: int, probe: Column, size: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(size))
