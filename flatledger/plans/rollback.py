"""Roll back merges after a given day, so that bad days can be corrected and merged again."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from flatledger.operators.history import ChangeType, Revision, periods_to_changes
from flatledger.operators.rollback import get_versions_after, revert_versions
from flatledger.operators.tracker import get_merged_days
from flatledger.schemas import PERIOD
from flatledger.sources.days import SourceDay, collect_days
from flatledger.sources.scratch import materialize
from flatledger.sources.warehouse import ROWS_WITHOUT_ID, Warehouse

log = logging.getLogger(__name__)


class RollbackReport(NamedTuple):
    """The days that a rollback reverted and the data it could not restore."""

    undone: list[SourceDay]
    # Reverted days that have no staged rows to merge again.
    unstaged: list[SourceDay]
    # Periods whose last-seen date fell back to the start date, as staging has no later sighting.
    guessed: DataFrame


def roll_back(warehouse: Warehouse, target: dt.date) -> RollbackReport:
    """Atomically roll the history and tracker back to the end of ``target``.

    Later days become pending again, and staging is unchanged. Only the affected versions are
    written and published to the change feed. Deleted surrogate keys are never reused. Repeating a
    rollback to the same day is a no-op.
    """
    with warehouse.transaction() as warehouse:
        merged_days = collect_days(get_merged_days(warehouse.tracker()))
        reverted_days = [day for day in merged_days if day.ds > target]
        staged_rows = warehouse.staging(day for day in merged_days if day.ds <= target)
        periods = materialize(warehouse.ledger().versions().select(PERIOD.names))

        reverted_periods = materialize(revert_versions(periods, staged_rows, target))
        changes = periods_to_changes(
            get_versions_after(periods, target), ChangeType.REMOVE, target
        )
        changes = changes.union(
            periods_to_changes(reverted_periods, ChangeType.RESTATE, target)
        )
        if not changes.isEmpty():
            warehouse.ledger().record(Revision(changes))
        if reverted_days:
            warehouse.log_unmerged(after=target)
            # Drop the reverted days' quarantined rows; merging again would duplicate them.
            retained_rows = warehouse.read(ROWS_WITHOUT_ID).filter(
                f"ds <= DATE '{target}'"
            )
            warehouse.unlink(ROWS_WITHOUT_ID)
            warehouse.append(ROWS_WITHOUT_ID, retained_rows)
        unstaged_days = sorted(
            set(reverted_days) - set(collect_days(warehouse.staging(reverted_days)))
        )

    for day in unstaged_days:
        log.warning("%s has no staged rows on %s to merge again", *day)
    estimated_periods = reverted_periods.filter("lacks_sighting").select(
        "sk_offer", "offer_source_id", "price_start"
    )
    return RollbackReport(reverted_days, unstaged_days, estimated_periods)
