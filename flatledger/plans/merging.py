"""Load step 3: merge staged rows into the SCD2 price history.

Each job commits the history, change feed, tracker and quarantined rows atomically. After a
failure, readers still see the previous state and the job can safely be rerun.

A merge writes a narrow row for each version that a day adds or updates, and a wide row for each new
offer. Only the days being merged are shuffled; the history's narrow period rows are scanned in
place.
"""

import datetime as dt
import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flatledger.operators import history as scd2
from flatledger.operators.history import ChangeType
from flatledger.operators.sightings import filter_missing_id
from flatledger.operators.skew import join_lookup
from flatledger.operators.tracker import late_days, get_merged_days, get_pending_days
from flatledger.schemas import OFFER_ID, WORKING_SET
from flatledger.session import run_concurrently
from flatledger.sources.days import SourceDay, collect_days
from flatledger.sources.scratch import cached
from flatledger.sources.tallies import WriteMetrics
from flatledger.sources.warehouse import REPAIRS, ROWS_WITHOUT_ID, Warehouse

log = logging.getLogger(__name__)

# Outcomes for the deduplicated row of each offer and day. A repricing also closes a version.
_CHANGE_TYPE_BY_METRIC = {
    "n_inserted": ChangeType.INSERT,
    "n_extended": ChangeType.EXTEND,
    "n_repriced": ChangeType.OPEN,
    "n_ignored": ChangeType.IGNORE,
}
# n_merged is the sum of the other six. Superseded rows are duplicates for the same offer and day.
MERGE_COUNT_COLUMNS = [
    "n_merged",
    "n_null_ids",
    "n_superseded",
    *_CHANGE_TYPE_BY_METRIC,
]

# ``MERGE_COUNT_COLUMNS`` and ``n_closed`` for each merged day, collected at write time.
MergeCounts = dict[SourceDay, Counter[str]]


class IncompleteStagingError(RuntimeError):
    """Raised when staging no longer contains every day that the history was built from."""


def merge_day(warehouse: Warehouse, day: dt.date) -> MergeCounts:
    """Merge one day for the sources that have it staged and have merged only earlier days."""
    with warehouse.transaction() as warehouse:
        return _merge_in_order(
            warehouse, collect_days(get_pending_days(warehouse.tracker()), day)
        )


def merge_pending(warehouse: Warehouse, through: dt.date = dt.date.max) -> MergeCounts:
    """Merge all pending days up to and including ``through`` in one pass."""
    with warehouse.transaction() as warehouse:
        backlog = collect_days(get_pending_days(warehouse.tracker()))
        return _merge_in_order(warehouse, [day for day in backlog if day.ds <= through])


def get_mergeable_rows(warehouse: Warehouse, day: dt.date) -> DataFrame:
    """Return the staged rows that ``merge_day`` would merge."""
    return warehouse.staging(collect_days(get_pending_days(warehouse.tracker()), day))


def match_day(warehouse: Warehouse, day: dt.date) -> DataFrame:
    """Apply ``match_current`` to the rows that ``merge_day`` would merge."""
    pinned = warehouse.pinned()
    ledger = pinned.ledger()
    staged_rows = get_mergeable_rows(pinned, day)
    return scd2.match_current(
        ledger.periods_of(staged_rows), staged_rows, ledger.buckets
    )


def preview_merge(warehouse: Warehouse, day: dt.date) -> DataFrame:
    """Dry-run ``merge_day``, returning each offer with its matched version and merge action."""
    return match_day(warehouse, day).select(WORKING_SET.names)


def rebuild_history(warehouse: Warehouse, force: bool = False) -> MergeCounts:
    """Rebuild the history from all staged rows, including late-arriving and untracked days.

    Requires ``force`` if merged days have been purged from staging, as their history would be lost.
    """
    with warehouse.transaction() as warehouse:
        staged_rows = warehouse.staging()
        days = collect_days(staged_rows)
        missing_days = set(collect_days(get_merged_days(warehouse.tracker()))) - set(
            days
        )
        if missing_days and not force:
            raise IncompleteStagingError(
                f"staging has no rows for {len(missing_days)} merged source-days"
            )
        warehouse.ledger().clear(min((day.ds for day in days), default=dt.date.today()))
        warehouse.ledger().size_for(staged_rows)
        warehouse.unlink(ROWS_WITHOUT_ID)
        return _store(
            warehouse, days, staged_rows, _compute_revision(warehouse, staged_rows)
        )


def merge_out_of_order(
    warehouse: Warehouse, days: Sequence[SourceDay], keep_key_order: bool = True
) -> None:
    """Merge days that may fall on or before already merged days, as if they had arrived in order.

    Only offers whose history already covers such a day are rebuilt. If there are none, this
    falls back to a regular merge.
    """
    with warehouse.transaction() as warehouse:
        ledger = warehouse.ledger()
        if not days or not ledger.exists:
            _merge_in_order(warehouse, days)
            return
        staged_rows = warehouse.staging(days)
        versions = ledger.versions()
        first_day = min(day.ds for day in days)
        last_day = max(day.ds for day in days)
        recent_versions = versions.filter(col("offer_last_seen") >= first_day)
        with cached(
            scd2.find_out_of_order_offers(recent_versions, staged_rows)
        ) as offers:
            replay_start = offers.selectExpr("min(since)").first()[0]
            if replay_start is None:
                _merge_in_order(warehouse, days)
                return
            merged_days = collect_days(get_merged_days(warehouse.tracker()))
            replay_rows = warehouse.staging(
                day for day in merged_days if day.ds >= replay_start
            )
            with cached(
                join_lookup(versions, offers, [OFFER_ID], "left_semi")
            ) as stale_versions:
                revision = scd2.compute_out_of_order_revision(
                    ledger.periods_of(staged_rows),
                    staged_rows,
                    scd2.OutOfOrderOffers(
                        offers, stale_versions, replay_rows, last_day
                    ),
                    ledger.greatest_key,
                    ledger.buckets,
                    keep_key_order,
                )
                _store(warehouse, days, staged_rows, revision)


def repair_late_days(warehouse: Warehouse) -> DataFrame:
    """Backfill late-arriving days into the history and return the versions that changed.

    Versions whose start date is unchanged keep their surrogate keys. The report is also appended
    to the ``repairs`` table.
    """
    with warehouse.transaction() as warehouse:
        if not (days := collect_days(late_days(warehouse.tracker()))):
            return warehouse.read(REPAIRS, [])
        with cached(warehouse.staging(days).select(OFFER_ID).distinct()) as offer_ids:
            before = join_lookup(
                warehouse.history(), offer_ids, [OFFER_ID], "left_semi"
            )
            merge_out_of_order(warehouse, days, keep_key_order=False)
            after = join_lookup(warehouse.history(), offer_ids, [OFFER_ID], "left_semi")
            report_part = warehouse.append(REPAIRS, scd2.diff_versions(before, after))
        return warehouse.read(REPAIRS, [report_part])


def compact_history(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Compact the history's files. Pass ``buckets`` if it has outgrown its bucket count."""
    with warehouse.transaction() as warehouse:
        warehouse.ledger().compact(buckets)


def _merge_in_order(warehouse: Warehouse, days: Sequence[SourceDay]) -> MergeCounts:
    """Merge days in one batch, with the same result as merging them one at a time."""
    if not days:
        return {}
    staged_rows = warehouse.staging(days)
    warehouse.ledger().size_for(staged_rows)
    return _store(
        warehouse, days, staged_rows, _compute_revision(warehouse, staged_rows)
    )


def _compute_revision(warehouse: Warehouse, staged_rows: DataFrame) -> scd2.Revision:
    ledger = warehouse.ledger()
    return scd2.compute_revision(
        ledger.periods_of(staged_rows), staged_rows, ledger.greatest_key, ledger.buckets
    )


def _store(
    warehouse: Warehouse,
    days: Sequence[SourceDay],
    staged_rows: DataFrame,
    revision: scd2.Revision,
) -> MergeCounts:
    """Write the revision, quarantined rows and tracker entries, and return the counts per day."""
    input_metrics = WriteMetrics(f"{OFFER_ID} IS NULL", "ds", "source")
    change_counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.ledger().record(revision),
        lambda: warehouse.append(
            ROWS_WITHOUT_ID, filter_missing_id(input_metrics.watch(staged_rows))
        ),
        lambda: warehouse.log_merged(days),
    )
    log.info("merged %d source-days", len(days))
    input_counts = input_metrics.counts()

    def get_day_counts(ds: str, source: str) -> Counter[str]:
        outcomes = Counter(
            {
                name: change_counts[change, ds, source]
                for name, change in _CHANGE_TYPE_BY_METRIC.items()
            }
        )
        n_with_id = input_counts["false", ds, source]
        n_null_ids = input_counts["true", ds, source]
        return Counter(
            outcomes,
            n_merged=n_with_id + n_null_ids,
            n_null_ids=n_null_ids,
            n_superseded=n_with_id - outcomes.total(),
            n_closed=change_counts[ChangeType.CLOSE, ds, source],
        )

    return {day: get_day_counts(str(day.ds), day.source) for day in days}
