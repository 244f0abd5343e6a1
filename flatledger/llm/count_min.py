"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

The sketch is sharded by key. Each block of documents builds a sparse local sketch of its occupied
32-bit slots and their counts. Each shard sums these into its counter rows and returns to every
block the estimates for that block's slots. This shuffles about five bytes per distinct key per
block, so hot keys cost no more than any other key.

Estimates are returned as levels, the bit length of the count. A repeated key is never mistaken
for a singleton: a key at level 1 occurs exactly once. A given key has the same level in every
block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from flatledger.llm.parcels import FAN_OUT, ShardExchange, collect_responses
from flatledger.llm.words import mix64

# With these defaults, about 1% of singleton keys are falsely reported as repeated.
DEPTH = 3
COUNTERS_PER_KEY = 4.0

_SLOT_DTYPES = {"slots": np.uint32, "counts": np.uint8}
_HALF_HASH_BITS = np.uint64(32)


class CountMinSketch:
    """Estimates the frequency of 64-bit keys across ``block_count`` blocks."""

    def __init__(
        self,
        block_count: int,
        counters_per_key: float = COUNTERS_PER_KEY,
        fan_out: int = FAN_OUT,
    ):
        self._post = ShardExchange(block_count, _SLOT_DTYPES, fan_out)
        self._counters_per_key = counters_per_key

    def estimates(
        self, blocks: GroupedData, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> GroupedData:
        """Build and merge per-block sketches. Cogroup the result with the blocks to read it."""

        def sketch_block(block: pa.Table) -> pa.Table:
            addresses, counts = np.unique(
                self._addresses(extract_keys(block)), return_counts=True
            )
            block_id = block["block"][0].as_py()
            counts = np.minimum(counts, 255)
            return self._post.parcels(
                block_id, addresses >> _HALF_HASH_BITS, slots=addresses, counts=counts
            )

        requests = blocks.applyInArrow(sketch_block, self._post.schema)
        return self._post.ask(requests, self._merged_levels, np.uint8)

    def levels(self, keys: np.ndarray, estimates: pa.Table) -> np.ndarray:
        """Return the level of each key. ``keys`` must be those used to sketch the block."""
        inverse_indices = np.unique(self._addresses(keys), return_inverse=True)[1]
        return collect_responses(estimates, np.uint8)[inverse_indices]

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard index of each key. The mapping is monotonically non-decreasing."""
        return _map_to_range(keys, self._post.shards)

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        return self.shard_of(keys).view(np.uint64) << _HALF_HASH_BITS | keys.astype(
            np.uint32
        )

    def _merged_levels(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        width = max(int(self._counters_per_key * len(slots)), 1)
        estimates = np.full(len(slots), np.inf)
        for row in range(1, DEPTH + 1):
            buckets = _map_to_range(
                mix64(slots.astype(np.uint64) | np.uint64(row) << _HALF_HASH_BITS),
                width,
            )
            np.minimum(estimates, np.bincount(buckets, counts)[buckets], out=estimates)
        return np.frexp(estimates)[1].astype(np.uint8)


def _map_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes uniformly to ``range(size)`` using their upper 32 bits."""
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(size) >> _HALF_HASH_BITS).view(
        np.int64
    )
