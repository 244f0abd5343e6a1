"""Load step 1: extract a source into one CSV snapshot per day."""

import datetime as dt
import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from flatledger.functions.snapshots import snapshot_name
from flatledger.operators.records import check_field_names
from flatledger.operators.sightings import deduplicate_sightings
from flatledger.operators.tracker import filter_unstaged_days
from flatledger.schemas import STAGING, conform_to_schema
from flatledger.session import run_concurrently
from flatledger.sources.days import SourceDay, collect_days, source_day_filter
from flatledger.sources.offers import SourceOutput, OfferSource
from flatledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def take_snapshots(
    warehouse: Warehouse, source: OfferSource, day: dt.date | None = None
) -> dict[SourceDay, int]:
    """Write a source's snapshots for one day or all days, overwriting existing ones.

    Returns the number of offers in each snapshot. Trial snapshots are stored separately: they are
    never staged, never overwrite complete snapshots, and are removed when a complete one is
    written.
    """
    return _commit_snapshots(warehouse, source, collect_days(source.days(), day))


def take_missing_snapshots(
    warehouse: Warehouse, source: OfferSource, day: dt.date | None = None
) -> dict[SourceDay, int]:
    """Like ``take_snapshots``, but skip days that already have a snapshot or are staged."""
    if source.is_trial:
        raise ValueError("a trial extraction cannot stand for whole days")
    with warehouse.transaction() as warehouse:
        unstaged_days = collect_days(
            filter_unstaged_days(source.days().distinct(), warehouse.tracker()), day
        )
        return _commit_snapshots(
            warehouse, source, set(unstaged_days) - warehouse.snapshot_paths().keys()
        )


def store_offers(
    warehouse: Warehouse, offers: DataFrame, trial: bool = False
) -> dict[SourceDay, int]:
    """Validate the offers' field names, drop exact duplicates and write the daily snapshots."""
    check_field_names(offers.columns)
    with warehouse.transaction() as warehouse:
        return warehouse.save_snapshots(
            deduplicate_sightings(conform_to_schema(offers, STAGING)), trial
        )


def _commit_snapshots(
    warehouse: Warehouse, source: OfferSource, days: Iterable[SourceDay]
) -> dict[SourceDay, int]:
    """Commit the days' snapshots and rejected records. A day without offers gets no snapshot."""
    if not (days := sorted(days)):
        return {}
    output = source.deliver(days)
    with warehouse.transaction() as warehouse:
        # A trial must not overwrite the quarantined records of a complete snapshot.
        quarantine_days = (
            set(days) - warehouse.snapshot_paths().keys() if source.is_trial else days
        )
        offer_counts, _ = run_concurrently(
            warehouse.spark,
            lambda: store_offers(warehouse, output.offers, source.is_trial),
            lambda: _quarantine_rejects(warehouse, output, quarantine_days),
        )
    for written_day, count in offer_counts.items():
        log.info("%s holds %d offers", written_day.file_name, count)
    for empty_day in sorted(set(days) - set(offer_counts)):
        log.warning("%s has no usable offers on %s; see the quarantine", *empty_day)
    return offer_counts


def _quarantine_rejects(
    warehouse: Warehouse, output: SourceOutput, days: Collection[SourceDay]
) -> None:
    for table, rejects in output.rejects:
        warehouse.unlink(table, [day.file_name for day in days])
        warehouse.replace_parts(
            table, rejects.filter(source_day_filter(days)), snapshot_name()
        )
