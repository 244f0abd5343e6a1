"""A downstream replica of the price history, kept in sync using only the change feed.

The replica is optimized for reads: full version rows in plain Parquet, partitioned by month of
``price_start``. A day changes a few versions across many months, so a sync only stores pending
changes per month and readers apply them (merge-on-read). A month is compacted once enough changes
accumulate to justify the rewrite. The last applied revision is committed atomically with the rows,
so a sync can safely be interrupted or repeated.
"""

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from flatledger import schemas
from flatledger.operators.history import ChangeType
from flatledger.operators.skew import join_lookup
from flatledger.sources.files import write_partitioned
from flatledger.sources.scratch import ScratchSpace, materialize
from flatledger.sources.store import Store, Table
from flatledger.sources.tallies import WriteMetrics
from flatledger.sources.warehouse import Warehouse

# Base table: each month partition as of its last compaction.
VERSIONS = Table("versions", schemas.HISTORY)
# Changes since the last compaction. Parts are named "<month> <revision> <rows>".
PENDING_CHANGES = Table("waiting_changes", schemas.CHANGE_FEED)
# Compact a month once it has one pending change per this many versions, or too many pending parts.
VERSIONS_PER_CHANGE = 2
MAX_WAITING_PARTS = 32

_APPLIED = "applied_revision"
_CLEARED = "cleared_revision"
_SIZES = "month_sizes"
# Only the CLEAR event emitted by a rebuild has no month.
_MONTH_PARTITION_EXPR = "coalesce(date_format(price_start, 'yyyy-MM'), 'undated')"

# Number of change feed rows that a sync wrote to the replica, by day and change type.
AppliedCounts = Counter[tuple[dt.date, str]]


def replicate(warehouse: Warehouse, replica: Store) -> AppliedCounts:
    """Sync a replica. The first call does a full load; later calls read only the change feed.

    A replica follows a single revision lineage, so create a new one after restoring an older
    backup.
    """
    pinned = warehouse.pinned()
    with replica.transaction() as replica:
        applied_revision = replica.note(_APPLIED)
        ledger = pinned.ledger()
        if applied_revision is None:
            initialize_replica(replica, pinned.history(), ledger.revision)
        elif applied_revision != ledger.revision:
            return apply_changes(
                replica, ledger.changes(after_revision=applied_revision)
            )
        return Counter()


def read_replica_history(replica: Store) -> DataFrame:
    """Read the history as of the last sync. Months without pending changes are scanned directly."""
    pinned = replica.pinned()
    changed_months = _pending_parts_by_month(pinned).keys()
    unchanged = pinned.read(VERSIONS, pinned.parts(VERSIONS).keys() - changed_months)
    return (
        unchanged.unionByName(_read_merged_months(pinned, changed_months))
        if changed_months
        else unchanged
    )


def initialize_replica(replica: Store, history: DataFrame, revision: int = 0) -> None:
    """Load a replica with the full history as of ``revision``."""
    with replica.transaction() as replica:
        _reset_replica(replica, revision)
        _write_months(replica, _partition_by_month(history))
        replica.set_note(_APPLIED, revision)


def apply_changes(replica: Store, feed: DataFrame) -> AppliedCounts:
    """Apply complete revisions from a ``schemas.CHANGE_FEED``, skipping those already applied."""
    with replica.transaction() as replica:
        last_clear_expr = f"max(IF(change = '{ChangeType.CLEAR}', revision, NULL))"
        metrics = WriteMetrics(
            "ds", "change", "month", latest="max(revision)", cleared=last_clear_expr
        )
        new_changes = feed.filter(f"revision > {replica.note(_APPLIED, 0):d}")
        partitioned = metrics.watch(
            _partition_by_month(
                schemas.conform_to_schema(new_changes, PENDING_CHANGES.schema)
            )
        )
        folder = replica.new_folder(PENDING_CHANGES)
        if not (
            partition_dirs := write_partitioned(partitioned, "month", folder, "parquet")
        ):
            return Counter()

        applied_counts = Counter()
        month_counts = Counter()
        for (ds, change, month), count in metrics.counts().items():
            applied_counts[dt.date.fromisoformat(ds), change] += count
            month_counts[month] += count
        if metrics["cleared"]:
            _reset_replica(replica, metrics["cleared"])
        for month, partition_dir in partition_dirs.items():
            part_name = f"{month} {metrics['latest']} {month_counts[month]}"
            replica.link(PENDING_CHANGES, {part_name: f"{folder.path}/{partition_dir}"})
        _compact_months(replica, _find_months_to_compact(replica))
        replica.set_note(_APPLIED, metrics["latest"])
    return applied_counts


def compact_replica(replica: Store) -> None:
    """Compact every month with pending changes, so that ``VERSIONS`` holds the full history."""
    with replica.transaction() as replica:
        _compact_months(replica, _pending_parts_by_month(replica).keys())


def merge_change_feed(versions: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply each version's latest change, keeping its most recently supplied fixed attributes."""
    change_order = expr(f"struct(revision, change != '{ChangeType.REMOVE}', ds)")
    mutable_columns = feed.drop("sk_offer", *schemas.FIXED_ATTRIBUTES.names).columns
    full_row_order = when(col("change").isin(*ChangeType.whole()), change_order)
    net_changes = materialize(
        feed.groupBy("sk_offer").agg(
            max_by(struct(*mutable_columns), change_order).alias("last"),
            max_by(struct(*schemas.FIXED_ATTRIBUTES.names), full_row_order).alias(
                "given"
            ),
        )
    )
    changed_keys = net_changes.select("sk_offer")
    changed, unchanged = (
        join_lookup(versions, changed_keys, ["sk_offer"], how)
        for how in ("left_semi", "left_anti")
    )
    existing_attrs = changed.select(
        "sk_offer", struct(*schemas.FIXED_ATTRIBUTES.names).alias("kept")
    )
    missing_version_error = (
        "raise_error('the copy lacks version ' || sk_offer || '; start it anew')"
    )
    upserts = (
        net_changes.filter(f"last.change != '{ChangeType.REMOVE}'")
        .join(existing_attrs, "sk_offer", "left")
        .withColumn("fixed", expr(f"coalesce(given, kept, {missing_version_error})"))
        .select("sk_offer", "last.*", "fixed.*")
    )
    return unchanged.unionByName(upserts.select(schemas.HISTORY.names))


def _partition_by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", expr(_MONTH_PARTITION_EXPR)).hint(
        "rebalance", "month"
    )


def _pending_parts_by_month(replica: Store) -> dict[str, list[str]]:
    """Return the names of the pending parts, grouped by month."""
    parts_by_month = defaultdict(list)
    for name in replica.parts(PENDING_CHANGES):
        parts_by_month[name.split()[0]].append(name)
    return parts_by_month


def _list_pending_parts(replica: Store, months: Collection[str]) -> list[str]:
    return [
        name for name in replica.parts(PENDING_CHANGES) if name.split()[0] in months
    ]


def _find_months_to_compact(replica: Store) -> list[str]:
    sizes = replica.note(_SIZES, {})
    return [
        month
        for month, names in _pending_parts_by_month(replica).items()
        if len(names) > MAX_WAITING_PARTS
        or VERSIONS_PER_CHANGE * sum(int(name.split()[2]) for name in names)
        >= sizes.get(month, 0)
    ]


def _read_merged_months(replica: Store, months: Collection[str]) -> DataFrame:
    changes = replica.read(PENDING_CHANGES, _list_pending_parts(replica, months))
    changes_since_reset = changes.filter(f"revision > {replica.note(_CLEARED, 0):d}")
    return merge_change_feed(replica.read(VERSIONS, months), changes_since_reset)


def _compact_months(replica: Store, months: Collection[str]) -> None:
    if not months:
        return
    with ScratchSpace() as scratch:
        versions = _read_merged_months(replica, months)
    replica.unlink(PENDING_CHANGES, _list_pending_parts(replica, months))
    _write_months(replica, versions, replaced=months)
    scratch.release()


def _write_months(
    replica: Store, versions: DataFrame, replaced: Collection[str] = ()
) -> None:
    metrics = WriteMetrics(_MONTH_PARTITION_EXPR)
    replica.unlink(VERSIONS, replaced)
    replica.replace_parts(
        VERSIONS, metrics.watch(versions), expr(_MONTH_PARTITION_EXPR), rebalance=False
    )
    unchanged_sizes = {
        month: n
        for month, n in replica.note(_SIZES, {}).items()
        if month not in replaced
    }
    replica.set_note(
        _SIZES, unchanged_sizes | {month: n for (month,), n in metrics.counts().items()}
    )


def _reset_replica(replica: Store, revision: int) -> None:
    """Truncate the replica and invalidate all changes up to and including ``revision``."""
    replica.unlink(VERSIONS)
    replica.unlink(PENDING_CHANGES)
    replica.set_note(_SIZES, {})
    replica.set_note(_CLEARED, revision)
