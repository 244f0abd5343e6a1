"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, date_format
from pyspark.sql.streaming import StreamingQuery

from flatledger.operators.skew import fits_broadcast
from flatledger.schemas import conform_to_schema
from flatledger.sources.scratch import cached
from flatledger.sources.store import Store, Table

AnyStore = TypeVar("AnyStore", bound=Store)


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: AnyStore,
    process_batch: Callable[[DataFrame, AnyStore], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch(batch_df, txn)`` in one transaction per micro-batch.

    Spark can replay the last batch after a restart. The batch ID is committed atomically with its
    writes, so replays are detected and skipped. Checkpoints are stored alongside the tables.

    ``every`` is the trigger interval, such as ``"5 minutes"``, for a long-running query. If it is
    omitted, the query processes all available data and stops.
    """
    last_batch_key = f"last_batch_of_{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.note(last_batch_key, -1):
                process_batch(batch_df, txn)
                txn.set_note(last_batch_key, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def upsert_changes(
    store: Store,
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    merge_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``changes`` into a table that is the stream's only state. Both have one row per key.

    ``merge_rows`` receives the changes and the existing rows with matching keys. It must return one
    row per key, with ``date_col`` taken from one of that key's input rows. The table is partitioned
    by the month of ``date_col``. Apart from scanning the key and date columns, a batch reads and
    rewrites only the affected months.
    """
    month = date_format(date_col, "yyyy-MM")
    if not store.parts(table):
        store.replace_parts(table, merge_rows(changes), month, rebalance=False)
        return
    with cached(changes):
        changed_keys = changes.select(*keys)
        changed_keys = (
            broadcast(changed_keys) if fits_broadcast(changed_keys) else changed_keys
        )
        matched_df = store.read(table).join(changed_keys, list(keys), "left_semi")
        affected_dates = matched_df.select(date_col).union(changes.select(date_col))
        affected_months = [
            name for (name,) in affected_dates.select(month).distinct().collect()
        ]

        existing_df = store.read(table, affected_months)
        to_update_df = existing_df.join(changed_keys, list(keys), "left_semi").select(
            changes.columns
        )
        unchanged_df = existing_df.join(changed_keys, list(keys), "left_anti")
        store.unlink(table, affected_months)
        merged_df = conform_to_schema(
            merge_rows(to_update_df.unionByName(changes)), table.schema
        ).unionByName(unchanged_df)
        store.replace_parts(table, merged_df, month, rebalance=False)
