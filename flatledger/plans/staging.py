"""Load step 2: load snapshots into staging exactly once, and purge staged days after merging."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from flatledger.functions.snapshots import snapshot_day, snapshot_source
from flatledger.operators.records import parse_snapshot_lines
from flatledger.operators.tracker import (
    SOURCE_DAY_KEY,
    get_expired_days,
    row_counts,
    filter_unstaged_days,
)
from flatledger.schemas import STRING, conform_to_schema, build_schema
from flatledger.sources.day_folders import DayPartition, write_day_partitions
from flatledger.sources.days import SourceDay, collect_days, days_to_dataframe
from flatledger.sources.snapshots import read_fragments, find_multiline_files
from flatledger.sources.torn_records import join_quoted_spans
from flatledger.sources.warehouse import BAD_LINES, STAGING, Warehouse

log = logging.getLogger(__name__)

# Superset schema, so that a partition can be read as either STAGING or BAD_LINES.
_CLASSIFIED_LINES_SCHEMA = build_schema(STAGING.schema, BAD_LINES.schema, kind=STRING)


class StagingResult(NamedTuple):
    """Row counts for each loaded day, and the days whose snapshots had bad lines."""

    loaded: dict[SourceDay, int]
    failed: list[SourceDay]


def stage_snapshots(warehouse: Warehouse, day: dt.date | None = None) -> StagingResult:
    """Load the snapshots not yet marked as staged in the tracker, for one day or all days."""
    with warehouse.transaction() as warehouse:
        paths = warehouse.snapshot_paths()
        unstaged_days = filter_unstaged_days(
            days_to_dataframe(warehouse.spark, paths), warehouse.tracker()
        )
        if not (days := collect_days(unstaged_days, day)):
            return StagingResult({}, [])
        return stage_fragments(
            warehouse, read_fragments(warehouse.spark, map(paths.get, days))
        )


def stage_fragments(warehouse: Warehouse, fragments: DataFrame) -> StagingResult:
    """Stage complete snapshots from the output of ``read_fragments``.

    A single bad line fails its whole snapshot: the bad lines are quarantined, none of its rows are
    staged and the day stays untracked, so a corrected file is picked up later. Rows and tracker
    entries are committed atomically.

    Each snapshot is read and parsed once, with no shuffle. It is reassembled and reparsed only if
    its bad lines indicate a CRLF inside a quoted field.
    """
    with warehouse.transaction() as warehouse:
        valid, bad = _write_valid_and_bad_lines(warehouse, fragments)
        warehouse.link_days(BAD_LINES, bad)
        if multiline_files := bad and find_multiline_files(
            warehouse.read(BAD_LINES, (day.file_name for day in bad))
        ):
            records = join_quoted_spans(
                fragments.filter(col("file_name").isin(multiline_files))
            )
            reparsed_valid, reparsed_bad = _write_valid_and_bad_lines(
                warehouse, records
            )
            valid |= reparsed_valid
            bad = {
                day: bad[day] for day in bad if day.file_name not in multiline_files
            } | reparsed_bad
            warehouse.link_days(BAD_LINES, reparsed_bad)
        loaded = warehouse.link_days(
            STAGING, {day: valid[day] for day in valid if day not in bad}
        )
        warehouse.unlink(BAD_LINES, [day.file_name for day in loaded])
        warehouse.log_staged(loaded)
    for day in sorted(bad):
        log.warning(
            "%s was not staged; its bad lines are in %s", day.file_name, BAD_LINES.name
        )
    log.info("staged %d snapshots", len(loaded))
    return StagingResult(loaded, sorted(bad))


def purge_staging(warehouse: Warehouse, keep_days: int = 3) -> DataFrame:
    """Purge merged days that are at least ``keep_days`` older than the source's latest merged day.

    Unmerged days are always retained. The tracker is unchanged, so purged days are not reloaded.
    Returns ``rows_before`` and ``rows_after`` for each day.
    """
    with warehouse.transaction() as txn:
        before = row_counts(txn.staging(), "rows_before")
        txn.drop_staging(collect_days(get_expired_days(txn.tracker(), keep_days)))
    after = row_counts(warehouse.staging(), "rows_after")
    return before.join(after, SOURCE_DAY_KEY, "left").fillna({"rows_after": 0})


def _write_valid_and_bad_lines(
    warehouse: Warehouse, lines: DataFrame
) -> list[dict[SourceDay, DayPartition]]:
    """Parse lines, write valid and bad ones to separate daily partitions, and return both sets."""
    records = parse_snapshot_lines(lines.select("file_name", "csv_line")).withColumns(
        {
            "kind": expr("IF(problem IS NULL, 'sound', 'bad')"),
            "source": coalesce("source", snapshot_source("file_name")),
            "ds": coalesce("ds", snapshot_day("file_name")),
            "csv_line": expr("IF(problem IS NULL, NULL, csv_line)"),
        }
    )
    folder = warehouse.new_folder(STAGING)
    partitions = write_day_partitions(
        conform_to_schema(records, _CLASSIFIED_LINES_SCHEMA), folder, rebalance=False
    )
    return [partitions["sound"], partitions["bad"]]
