"""Route each block's items to the shards that own them, and return one response per item.

Items are packed into one batch per sender and receiver. If every block wrote to every shard, the
number of batches would grow quadratically with the corpus, and each would shrink to a single item.
Each sender is therefore limited to ``fan_out`` receivers. Beyond that, shard ids are split into
digits and routed one digit per hop: a relay merges the batches from a group of senders for one
shard range, and repartitions them into narrower ranges. Responses follow the reverse route and are
matched by position, so items need no return address.
"""

from collections.abc import Callable, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from flatledger.llm.arrays import pack, run_offsets, unpack

# At this fan-out, a block's batches still hold about 70 items each. Two hops cover 500 TB of text.
FAN_OUT = 8192

_BLOCKS_PER_SHARD = 2


class ShardExchange:
    """Routes items with the given ``field_dtypes`` from ``block_count`` blocks to ``shards`` shards."""

    def __init__(
        self, block_count: int, field_dtypes: Mapping[str, type], fan_out: int = FAN_OUT
    ):
        if fan_out < 2:
            raise ValueError("a sender needs at least two receivers")
        min_shards = -(-block_count // _BLOCKS_PER_SHARD)
        self._hops = next(hops for hops in count(1) if fan_out**hops >= min_shards)
        self._base = next(base for base in count(1) if base**self._hops >= min_shards)
        self._fields = dict(field_dtypes)
        self.shards = self._base**self._hops
        packed_columns = ", ".join(
            f"{name} binary" for name in (*field_dtypes, "routes")
        )
        self.schema = f"block long, shard long, {packed_columns}"

    def parcels(self, block: int, shards: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Pack a block's items, already sorted by ``shards``, into batches matching ``schema``."""
        return self._cut(block, shards, fields, self._hops - 1)

    def ask(
        self,
        requests: DataFrame,
        handler: Callable[..., np.ndarray],
        response_dtype: type,
    ) -> GroupedData:
        """Call ``handler(**fields)`` on all items of each shard.

        Returns the responses grouped by block, ready to cogroup with the source blocks.
        """

        def handle_requests(batches: pa.Table) -> pa.Table:
            fields, offsets = self._opened(batches)
            return _build_responses(
                batches, handler(**fields).astype(response_dtype), offsets
            )

        def relay_responses(batches: pa.Table, responses: pa.Table) -> pa.Table:
            batches = batches.sort_by("block")
            routes, offsets = unpack(batches["routes"], np.uint32)
            results = np.empty(len(routes), response_dtype)
            results[np.argsort(routes, kind="stable")] = collect_responses(
                responses, response_dtype
            )
            return _build_responses(batches, results, offsets)

        relays = []
        response_schema = "block long, shard long, answers binary"
        for hops_left in reversed(range(self._hops - 1)):
            relays.append(_group_by_relay(requests, f"block DIV {self._base}", "shard"))
            requests = relays[-1].applyInArrow(self._forwarder(hops_left), self.schema)
        responses = requests.groupBy("shard").applyInArrow(
            handle_requests, response_schema
        )
        for relay in reversed(relays):
            grouped_responses = _group_by_relay(
                responses, "block", f"shard DIV {self._base}"
            )
            responses = relay.cogroup(grouped_responses).applyInArrow(
                relay_responses, response_schema
            )
        return responses.groupBy("block")

    def _forwarder(self, hops_left: int) -> Callable[[pa.Table], pa.Table]:
        def forward(batches: pa.Table) -> pa.Table:
            batches = batches.sort_by("block")
            routes, _ = unpack(batches["routes"], np.uint32)
            order = np.argsort(routes, kind="stable")
            fields = {
                name: values[order] for name, values in self._opened(batches)[0].items()
            }
            return self._cut(
                batches["senders"][0].as_py(), routes[order], fields, hops_left
            )

        return forward

    def _opened(self, batches: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
        values, offsets = zip(
            *(unpack(batches[name], dtype) for name, dtype in self._fields.items())
        )
        return dict(zip(self._fields, values)), offsets[0]

    def _cut(
        self,
        sender: int,
        shards: np.ndarray,
        fields: Mapping[str, np.ndarray],
        hops_left: int,
    ) -> pa.Table:
        shard_ranges = shards.astype(np.int64) // self._base**hops_left
        offsets = run_offsets(shard_ranges)
        columns = {
            "block": np.full(len(offsets) - 1, sender),
            "shard": shard_ranges[offsets[:-1]],
        }
        for name, dtype in self._fields.items():
            columns[name] = pack(fields[name].astype(dtype, copy=False), offsets)
        # Omit per-item routes on the last hop, where the batch's shard is the final destination.
        routes = pack(
            shards.astype(np.uint32), offsets if hops_left else np.zeros_like(offsets)
        )
        return pa.table(columns | {"routes": routes})


def collect_responses(responses: pa.Table, response_dtype: type) -> np.ndarray:
    """Unpack the responses for one sender, in the order in which it sent its items."""
    return unpack(responses.sort_by("shard")["answers"], response_dtype)[0]


def _build_responses(
    batches: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return batches.select(["block", "shard"]).append_column(
        "answers", pack(results, offsets)
    )


def _group_by_relay(df: DataFrame, senders: str, shards: str) -> GroupedData:
    keys = {"senders": expr(senders), "shards": expr(shards)}
    return df.withColumns(keys).groupBy(*keys)
