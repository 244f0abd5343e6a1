"""Price history storage, split into tables so that a merge writes only the changed data.

``attributes``
    The twelve immutable fields, stored once per offer and referenced by all of its versions.
``periods``
    Price, dates and flag. Each revision appends the versions it inserts or updates, and the latest
    row per version takes precedence. Small parts are compacted periodically.
``ended``
    Periods of closed and removed versions, split out whenever all parts are compacted. Merges
    never read them, so merge scans scale with the number of open versions, not the history size.
``changes``
    The change feed: the period folders as originally written, plus the intermediate states of
    versions when several days were merged at once.
``history``
    The base table: full version rows that were imported or restored. Merges never rewrite them.
    They supply their successors' attributes, and periods that reference them override their own.

The first four are bucketed by offer, as is the last after compaction. Joining a day to its current
versions, or periods to their attributes, does not shuffle any bucketed data.
"""

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, lit

from flatledger import schemas
from flatledger.operators.history import ChangeType, Revision, to_periods, join_periods
from flatledger.operators.key_filter import bloom_filter_rows
from flatledger.operators.skew import (
    TASK_ROWS,
    first_rows,
    find_hot_groups,
    get_setting,
)
from flatledger.operators.versions import current_versions, is_open
from flatledger.schemas import OFFER_ID, conform_to_schema
from flatledger.session import run_concurrently
from flatledger.sources.buckets import (
    repartition_by_bucket,
    read_buckets,
    write_buckets,
)
from flatledger.sources.store import Store, Table
from flatledger.sources.tallies import WriteMetrics

# Spark config key for a new history's bucket count. By default, the count scales with its size.
BUCKETS = "spark.flatledger.historyBuckets"
# Approximate number of narrow period rows that take the same space as one full sighting.
PERIODS_PER_SIGHTING = 3
# Maximum number of period folders that a merge reads.
MAX_PERIOD_PARTS = 16
# Offers with more base versions than this are stored unbucketed and joined per version.
MAX_BUCKETED_VERSIONS = 1000

BASE = Table("history", schemas.HISTORY)
# Parts of the next two tables are named "<revision> <rows>".
ATTRIBUTES = Table("attributes", schemas.ATTRIBUTES)
PERIODS = Table("periods", schemas.PERIOD_CHANGE)
# Stored under the periods folder, so that one bucketed scan can read both tables.
ENDED_PERIODS = Table("ended", schemas.PERIOD_CHANGE)
# Parts are named "<revision> <first day> <last day> <state>".
CHANGES = Table("changes", schemas.PERIOD_CHANGE)
# Change feed rows with no attribute reference: restored rows and rebuild events.
FULL_ROW_CHANGES = Table("whole_changes", schemas.CHANGE_FEED)

_BUCKETS = "buckets"
_GREATEST_KEY = "greatest_key"
_REVISION = "revision"
_BUCKETED_MARKER = "in buckets"
# Null-safe comparison, because ``change`` is null in the index of base versions.
_IS_NOT_REMOVED = f"change IS DISTINCT FROM '{ChangeType.REMOVE}'"


class Ledger:
    """The price history in a store. Use a pinned view to read and a transaction's view to write."""

    def __init__(self, store: Store):
        self._store, self._spark = store, store.spark
        if self.exists and store.note(_BUCKETS) is None:
            raise schemas.DefinitionError(
                f"{store.root} has an older layout; restore its backup"
            )

    @property
    def exists(self) -> bool:
        """Whether a history has ever been written or imported."""
        return self._store.note(_GREATEST_KEY) is not None

    @property
    def greatest_key(self) -> int:
        """The highest surrogate key assigned so far, or 0 if there is none."""
        return self._store.note(_GREATEST_KEY) or 0

    @property
    def revision(self) -> int:
        """The current revision number, incremented each time the history changes."""
        return self._store.note(_REVISION, 0)

    @property
    def buckets(self) -> int:
        """The number of buckets, which is also the number of tasks in a merge."""
        num_buckets = self._store.note(_BUCKETS) or self._spark.conf.get(BUCKETS, None)
        return int(num_buckets or self._spark.sparkContext.defaultParallelism)

    def versions(self) -> DataFrame:
        """Return the full history, including the pointer columns of ``schemas.PERIOD``."""
        # With no stored changes, the false literal lets the optimizer skip shuffling the base.
        is_changed = isnotnull("change") & lit(bool(self._store.parts(CHANGES)))
        latest_df = _get_latest_periods(self._all_periods().filter(is_changed))
        base_df = self._base_after(latest_df.filter("base_key IS NOT NULL"))
        versions = (
            self._with_own_attributes(latest_df).select(base_df.columns).union(base_df)
        )
        return versions.filter(_IS_NOT_REMOVED).drop("change")

    def periods_of(self, sightings: DataFrame) -> DataFrame:
        """Return periods for the offers in ``sightings``, including any current ones."""
        offer_ids = repartition_by_bucket(
            sightings.select(OFFER_ID).distinct(), self.buckets
        )
        latest_df = _get_latest_periods(
            self._bucketed(PERIODS).join(offer_ids, OFFER_ID, "left_semi")
        )
        return latest_df.filter(_IS_NOT_REMOVED)

    def changes(
        self,
        first: dt.date = dt.date.min,
        last: dt.date = dt.date.max,
        after_revision: int = 0,
    ) -> DataFrame:
        """Return the ``schemas.CHANGE_FEED`` for a date range, reading only relevant folders."""

        def is_part_in_range(part: str) -> bool:
            revision, start, end, _ = part.split()
            return (
                int(revision) > after_revision
                and start <= str(last)
                and str(first) <= end
            )

        changes_df = self._store.read(
            CHANGES, filter(is_part_in_range, self._store.parts(CHANGES))
        )
        is_full_row = col("change").isin(*ChangeType.whole())
        full_row_changes = changes_df.filter(is_full_row)
        feed_dfs = [
            changes_df.filter(~is_full_row),
            self._with_own_attributes(
                repartition_by_bucket(full_row_changes, self.buckets)
            ),
            *self._with_base_attributes(
                full_row_changes.filter("base_key IS NOT NULL")
            ),
        ]
        feed = self._store.read(FULL_ROW_CHANGES)
        for df in feed_dfs:
            feed = feed.union(conform_to_schema(df, schemas.CHANGE_FEED))
        date_filter = f"ds BETWEEN DATE '{first}' AND DATE '{last}'"
        return feed.filter(f"{date_filter} AND revision > {after_revision:d}")

    def size_for(self, *dfs: DataFrame) -> None:
        """Set the bucket count of an empty history from the total row count of ``dfs``.

        A merge sorts each bucket in one task, so a fixed count would let tasks grow with the data.
        """
        has_data = any(
            self._store.parts(table)
            for table in (BASE, ATTRIBUTES, PERIODS, ENDED_PERIODS)
        )
        if has_data or self._spark.conf.get(BUCKETS, None):
            return
        row_count = sum(run_concurrently(self._spark, *(df.count for df in dfs)))
        min_buckets = math.ceil(
            row_count / (PERIODS_PER_SIGHTING * get_setting(dfs[0], TASK_ROWS))
        )
        self._store.set_note(_BUCKETS, max(self.buckets, min_buckets))

    def start_from(self, path: str, *backlog: DataFrame) -> None:
        """Register a Parquet table of full versions as the base and index the current ones.

        Null or duplicate keys are rejected. Buckets are sized to fit a ``backlog`` of sightings too.
        """
        self.size_for(self._spark.read.schema(BASE.schema).parquet(path), *backlog)
        self._store.set_note(_BUCKETS, self.buckets)
        self._store.link(BASE, {"base": path})
        base_df = self._store.read(BASE)
        index_df = current_versions(to_periods(base_df)).withColumn("revision", lit(0))
        max_key, _ = run_concurrently(
            self._spark,
            lambda: _validate_and_get_max_key(base_df),
            lambda: self._add_part(PERIODS, index_df, 0),
        )
        self._store.set_note(_GREATEST_KEY, max_key)

    def add_whole_changes(self, feed: DataFrame) -> None:
        """Append ``schemas.CHANGE_FEED`` rows unchanged. New revisions are numbered after them."""
        metrics = WriteMetrics(latest="max(revision)")
        self._store.append(FULL_ROW_CHANGES, metrics.watch(feed))
        self._store.set_note(_REVISION, max(self.revision, metrics["latest"] or 0))

    def clear(self, day: dt.date) -> None:
        """Truncate the history and change feed; emit a clear event dated ``day`` for consumers."""
        if not self.exists:
            return
        for table in (
            BASE,
            ATTRIBUTES,
            PERIODS,
            ENDED_PERIODS,
            CHANGES,
            FULL_ROW_CHANGES,
        ):
            self._store.unlink(table)
        self._store.set_note(_GREATEST_KEY, 0)
        clear_event = {
            "revision": self.revision + 1,
            "ds": day,
            "change": ChangeType.CLEAR.value,
        }
        columns = [lit(value).alias(name) for name, value in clear_event.items()]
        self.add_whole_changes(self._spark.range(1, numPartitions=1).select(columns))

    def record(self, revision: Revision) -> Counter[tuple[str, str, str]]:
        """Write and publish a revision. Return row counts by change type, day and source."""
        next_revision = self.revision + 1
        self._store.set_note(_REVISION, next_revision)
        self._store.set_note(_BUCKETS, self.buckets)
        writes = [lambda: self._add_changes(revision.changes, next_revision)]
        if revision.attributes is not None:
            attributes = revision.attributes.withColumn(
                "attributes_revision", lit(next_revision)
            )
            writes.append(lambda: self._add_attributes(attributes))
        return run_concurrently(self._spark, *writes)[0]

    def compact(self, buckets: int | None = None) -> None:
        """Compact all periods and the small attribute parts, leaving large ones untouched.

        An imported base table is copied into buckets once, and the original is no longer read.
        If ``buckets`` is given, everything is rewritten as one folder per table.
        """
        part_names = list(self._store.parts(ATTRIBUTES))
        parts_to_compact = (
            part_names if buckets else _select_parts_to_compact(part_names)
        )
        periods = self._all_periods()
        attributes = self._bucketed(ATTRIBUTES, parts_to_compact)
        for table in (PERIODS, ENDED_PERIODS):
            self._store.unlink(table)
        self._store.set_note(_BUCKETS, buckets or self.buckets)
        self._add_by_state(_get_latest_periods(periods))
        if buckets or len(parts_to_compact) > 1:
            self._store.unlink(ATTRIBUTES, parts_to_compact)
            self._add_attributes(attributes)
        if (base_parts := self._store.parts(BASE)) and (
            buckets or _BUCKETED_MARKER not in base_parts
        ):
            self._bucket_base()

    def _bucketed(
        self, table: Table, part_names: Iterable[str] | None = None
    ) -> DataFrame:
        parts = self._store.parts(table)
        paths = [parts[name] for name in (parts if part_names is None else part_names)]
        table_path = self._store.folder_of(table)
        return read_buckets(self._spark, table_path, paths, table.schema, self.buckets)

    def _all_periods(self) -> DataFrame:
        paths = [
            path
            for table in (PERIODS, ENDED_PERIODS)
            for path in self._store.parts(table).values()
        ]
        table_path = self._store.folder_of(PERIODS)
        return read_buckets(
            self._spark, table_path, paths, PERIODS.schema, self.buckets
        )

    def _base_after(self, periods: DataFrame) -> DataFrame:
        parts = self._store.parts(BASE).keys()
        unbucketed_df = join_periods(
            self._store.read(BASE, parts - {_BUCKETED_MARKER}), periods, "change"
        )
        if _BUCKETED_MARKER not in parts:
            return unbucketed_df
        bucketed_df = self._bucketed(BASE, [_BUCKETED_MARKER])
        return join_periods(bucketed_df, periods, "change", by_offer=True).union(
            unbucketed_df
        )

    def _bucket_base(self) -> None:
        base_df = self._store.read(BASE)
        folder = self._store.new_folder(BASE)
        flagged_df = find_hot_groups(
            base_df, [OFFER_ID], above=MAX_BUCKETED_VERSIONS
        ).mark(base_df, [OFFER_ID])
        can_bucket = expr(f"{OFFER_ID} IS NOT NULL AND _group_rows IS NULL")
        df = repartition_by_bucket(
            conform_to_schema(flagged_df.filter(can_bucket), BASE.schema), self.buckets
        )
        write_buckets(df, folder.path, self.buckets)
        self._store.unlink(BASE)
        if folder.names():
            self._store.link(BASE, {_BUCKETED_MARKER: folder.path})
        if not flagged_df.filter(~can_bucket).isEmpty():
            self._store.append(BASE, flagged_df.filter(~can_bucket).hint("rebalance"))

    def _with_own_attributes(self, periods: DataFrame) -> DataFrame:
        attributes = self._bucketed(ATTRIBUTES).withColumnRenamed(
            "attributes_revision", "written"
        )
        # A direct equality on the revision would become a second join key and prevent a bucket join.
        joined_df = periods.filter("base_key IS NULL").join(attributes, OFFER_ID)
        return joined_df.filter("written - attributes_revision = 0")

    def _with_base_attributes(self, periods: DataFrame) -> Iterator[DataFrame]:
        """Yield periods joined to attributes from the unbucketed, then bucketed, base versions."""
        parts = self._store.parts(BASE).keys()
        columns = ["sk_offer AS held", *schemas.FIXED_ATTRIBUTES.names]
        unbucketed_df = self._store.read(BASE, parts - {_BUCKETED_MARKER})
        if parts - {_BUCKETED_MARKER} and self._store.parts(CHANGES):
            # Few base versions are repriced, so use a Bloom filter to avoid shuffling the rest.
            unbucketed_df = bloom_filter_rows(
                unbucketed_df, periods.selectExpr("base_key AS sk_offer"), ["sk_offer"]
            )
        yield periods.join(unbucketed_df.selectExpr(*columns), expr("base_key = held"))
        if _BUCKETED_MARKER in parts:
            bucketed_df = self._bucketed(BASE, [_BUCKETED_MARKER]).selectExpr(
                OFFER_ID, *columns
            )
            joined_df = repartition_by_bucket(periods, self.buckets).join(
                bucketed_df, OFFER_ID
            )
            yield joined_df.filter("base_key BETWEEN held AND held")

    def _add_changes(
        self, changes: DataFrame, revision: int
    ) -> Counter[tuple[str, str, str]]:
        pointer_expr = (
            f"IF(base_key IS NULL, coalesce(attributes_revision, {revision}), NULL)"
        )
        revision_df = repartition_by_bucket(changes, self.buckets).withColumns(
            {"revision": lit(revision), "attributes_revision": expr(pointer_expr)}
        )
        metrics = WriteMetrics(
            "change", "ds", "source", rows="count_if(is_final)", key="max(sk_offer)"
        )
        effective_df = metrics.watch(revision_df).filter(
            f"change != '{ChangeType.IGNORE}'"
        )
        output_df = conform_to_schema(
            effective_df, schemas.build_schema(PERIODS.schema, is_final=schemas.BOOLEAN)
        )
        folder = self._store.new_folder(PERIODS)
        write_buckets(output_df, folder.path, self.buckets, "is_final")

        counts = metrics.counts()
        days = sorted(ds for _, ds, _ in counts)
        for partition in folder.names():
            path = f"{folder.path}/{partition}"
            self._store.link(
                CHANGES, {f"{revision} {days[0]} {days[-1]} {partition}": path}
            )
            if partition == "is_final=true":
                self._store.link(PERIODS, {f"{revision} {metrics['rows']}": path})
        self._store.set_note(_GREATEST_KEY, max(self.greatest_key, metrics["key"] or 0))
        self._fold_small_parts()
        return counts

    def _add_attributes(self, attributes: DataFrame) -> None:
        self._add_part(ATTRIBUTES, attributes, self.revision)

    def _add_part(self, table: Table, rows: DataFrame, revision: int) -> None:
        folder = self._store.new_folder(table)
        metrics = WriteMetrics(rows="count(*)")
        bucketed_df = repartition_by_bucket(
            conform_to_schema(rows, table.schema), self.buckets
        )
        write_buckets(metrics.watch(bucketed_df), folder.path, self.buckets)
        if metrics["rows"]:
            self._store.link(table, {f"{revision} {metrics['rows']}": folder.path})

    def _add_by_state(self, periods: DataFrame) -> None:
        """Write open and ended versions to separate partitions in a single pass.

        No older part may still list the ended versions as open.
        """
        folder = self._store.new_folder(PERIODS)
        metrics = WriteMetrics("is_open")
        df = repartition_by_bucket(
            conform_to_schema(periods, PERIODS.schema), self.buckets
        )
        flagged_df = df.withColumn("is_open", expr(_IS_NOT_REMOVED) & is_open())
        write_buckets(metrics.watch(flagged_df), folder.path, self.buckets, "is_open")
        for (state,), count in metrics.counts().items():
            part = {f"{self.revision} {count}": f"{folder.path}/is_open={state}"}
            self._store.link(PERIODS if state == "true" else ENDED_PERIODS, part)

    def _fold_small_parts(self) -> None:
        """Compact the newest period parts once there are more than ``MAX_PERIOD_PARTS``.

        The oldest parts are left untouched if they are larger than all newer parts combined.
        """
        if len(part_names := self._store.parts(PERIODS)) <= MAX_PERIOD_PARTS:
            return
        parts_to_compact = _select_parts_to_compact(part_names)
        compacted_df = _get_latest_periods(self._bucketed(PERIODS, parts_to_compact))
        self._store.unlink(PERIODS, parts_to_compact)
        if len(parts_to_compact) < len(part_names):
            self._add_part(PERIODS, compacted_df, self.revision)
        else:
            self._add_by_state(compacted_df)


def _select_parts_to_compact(part_names: Iterable[str]) -> list[str]:
    """Return all parts except the oldest few that are each larger than all newer parts combined."""
    sorted_parts = sorted(part_names, key=lambda name: int(name.split()[0]))
    sizes = [int(name.partition(" ")[2] or 0) for name in sorted_parts]
    start = 0
    while start < min(MAX_PERIOD_PARTS // 2, len(sizes)) and sizes[start] > sum(
        sizes[start + 1 :]
    ):
        start += 1
    return sorted_parts[start:]


def _get_latest_periods(periods: DataFrame) -> DataFrame:
    """Return the latest row for each version.

    A repair may reuse a surrogate key, but never with the same pointer values.
    """
    version_key = [OFFER_ID, "sk_offer", *schemas.POINTERS.names]
    return first_rows(periods, version_key, [desc("revision")])


def _validate_and_get_max_key(history: DataFrame) -> int:
    key_counts = history.groupBy("sk_offer").count()
    has_null_key, duplicate_key, max_key = key_counts.selectExpr(
        "any(sk_offer IS NULL)",
        "min(sk_offer) FILTER (WHERE count > 1)",
        "max(sk_offer)",
    ).first()
    if has_null_key:
        raise schemas.DefinitionError("the history has a version without sk_offer")
    if duplicate_key is not None:
        raise schemas.DefinitionError(
            f"the history has sk_offer {duplicate_key} more than once"
        )
    return max_key or 0
