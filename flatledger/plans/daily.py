"""End-to-end load pipeline: snapshot, stage, merge.

Each step skips completed work and commits independently, so a run can be interrupted at any point
and restarted.
"""

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flatledger.plans.merging import MERGE_COUNT_COLUMNS, merge_day, merge_pending
from flatledger.plans.snapshots import take_missing_snapshots
from flatledger.plans.staging import stage_snapshots
from flatledger.sources.days import SourceDay, counts_to_dataframe
from flatledger.sources.offers import OfferSource
from flatledger.sources.warehouse import Warehouse

ROW_COUNT_COLUMNS = ["n_extracted", "n_staged", *MERGE_COUNT_COLUMNS]


@dataclass(frozen=True)
class RunReport:
    """The days processed by each step of a run."""

    extracted: list[SourceDay]
    staged: list[SourceDay]
    failed: list[SourceDay]
    merged: list[SourceDay]
    # Per-day values of ``ROW_COUNT_COLUMNS``, as reported by the committed writes.
    counts: Mapping[SourceDay, Counter[str]] = field(
        default_factory=dict, compare=False
    )

    def row_counts(self) -> DataFrame:
        """Return the counts as a DataFrame, with one row per source and day that had any rows."""
        nonzero_counts = {
            day: counts for day, counts in self.counts.items() if counts.total()
        }
        return counts_to_dataframe(
            SparkSession.active(), nonzero_counts, ROW_COUNT_COLUMNS
        )


def run_day(
    warehouse: Warehouse, sources: Sequence[OfferSource], day: dt.date | None = None
) -> RunReport:
    """Run all three steps for one business date, which defaults to today."""
    return _run(warehouse, sources, day or dt.date.today())


def run_outstanding(warehouse: Warehouse, sources: Sequence[OfferSource]) -> RunReport:
    """Process all outstanding days, equivalent to calling ``run_day`` for each in ascending order.

    Each step processes all of its days in a single pass.
    """
    return _run(warehouse, sources, None)


def _run(
    warehouse: Warehouse, sources: Sequence[OfferSource], day: dt.date | None
) -> RunReport:
    warehouse.create()
    extracted = {}
    for source in sources:
        extracted |= take_missing_snapshots(warehouse, source, day)
    staged, failed = stage_snapshots(warehouse, day)
    merged = merge_day(warehouse, day) if day else merge_pending(warehouse)

    counts = defaultdict(Counter, merged)
    for metric, counts_by_day in (("n_extracted", extracted), ("n_staged", staged)):
        for source_day, row_count in counts_by_day.items():
            counts[source_day][metric] = row_count
    return RunReport(list(extracted), list(staged), failed, list(merged), dict(counts))
