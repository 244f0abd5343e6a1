"""The warehouse: snapshots, staging, price history, load tracker and quarantine in one store."""

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Self, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from flatledger import schemas
from flatledger.operators.tracker import TABLE_PREFIX, roll_up_tracker_rows
from flatledger.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    STRING,
    conform_to_schema,
    build_schema,
)
from flatledger.session import run_concurrently
from flatledger.sources import snapshots
from flatledger.sources.day_folders import (
    DayPartition,
    read_day_partitions,
    write_day_partitions,
)
from flatledger.sources.days import SourceDay, days_to_dataframe, source_day_filter
from flatledger.sources.files import Folder
from flatledger.sources.ledger import BASE, Ledger
from flatledger.sources.store import Store, Table

Value = TypeVar("Value")

# One part per source and day, named after its snapshot. Staging uses the ``day_folders`` layout.
SNAPSHOTS = Table("snapshots", schemas.STAGING)
TRIAL_SNAPSHOTS = Table("trial_snapshots", schemas.STAGING)
STAGING = Table("staging", schemas.STAGING)
# An external staging table that predates the warehouse and is read in place.
ADOPTED_STAGING = Table("adopted_staging", schemas.STAGING)
# The last compacted state, plus one file per subsequent append.
TRACKER = Table("tracker", schemas.TRACKER)
MAX_TRACKER_PARTS = 8

# Quarantine tables.
REJECTED_CARDS = Table(
    "rejected_cards",
    build_schema(
        page_id=LONG,
        card_no=INT,
        source=STRING,
        ds=DATE,
        offer_source_id=STRING,
        reason=STRING,
        is_expected=BOOLEAN,
    ),
)
REJECTED_BATCHES = Table(
    "refused_batches", build_schema(source=STRING, ds=DATE, reason=STRING)
)
BAD_LINES = Table(
    "bad_lines", build_schema(file_name=STRING, problem=STRING, csv_line=STRING)
)
ROWS_WITHOUT_ID = Table("rows_without_id", schemas.STAGING)

# Audit log of the changes made by each repair of late-arriving days.
REPAIRS = Table(
    "repairs",
    build_schema(
        offer_source_id=STRING,
        price_start=DATE,
        change=STRING,
        old_price=MONEY,
        new_price=MONEY,
        old_last_seen=DATE,
        new_last_seen=DATE,
    ),
)

# Metadata key for the days whose rows in the adopted staging table were replaced or purged.
_WITHDRAWN_DAYS = "withdrawn_days"
_VALID_SOURCE_DAY_FILTER = (
    f"source != '' AND ds BETWEEN DATE '{dt.date.min}' AND DATE '{dt.date.max}'"
)


class Warehouse(Store):
    """Store for the daily load's tables. Write methods require the view from ``transaction()``."""

    def create(self) -> Self:
        """Create empty staging, history and tracker tables if they do not exist."""
        with self.transaction() as txn:
            for table in (STAGING, BASE, TRACKER):
                txn.link(table, {})
        return self

    def adopt(
        self,
        staging: str | None = None,
        history: str | None = None,
        tracker: str | None = None,
    ) -> Self:
        """Validate and register existing Parquet tables without copying or modifying them."""
        table_paths = {ADOPTED_STAGING: staging, TRACKER: tracker}
        with self.transaction() as txn:
            jobs = (
                partial(txn._adopt, table, path)
                for table, path in table_paths.items()
                if path
            )
            run_concurrently(self.spark, *jobs)
            # Register the history last, because its bucket sizing also depends on the staged rows.
            if history:
                txn._adopt(BASE, history)
        return self

    def adopt_snapshots(self, snapshot_dir: str) -> Self:
        """Register the snapshots in a directory by source and day, without copying them."""
        paths = snapshots.list_files(Folder(self.spark, snapshot_dir))
        with self.transaction() as txn:
            txn.link(
                SNAPSHOTS,
                {
                    day.file_name: path
                    for day, path in _key_by_source_day(paths).items()
                },
            )
        return self

    def partition_staging(self) -> dict[SourceDay, int]:
        """Copy the adopted staging table into day partitions and return row counts per day.

        The adopted table is then unregistered. Replaced or purged days are not restored. Raises
        ``DefinitionError`` if any row lacks a valid source or day.
        """
        with self.transaction() as txn:
            if not txn.parts(ADOPTED_STAGING):
                return {}
            if (
                not txn.read(ADOPTED_STAGING)
                .filter(f"({_VALID_SOURCE_DAY_FILTER}) IS NOT true")
                .isEmpty()
            ):
                raise schemas.DefinitionError(
                    "the adopted staging has a row without source or day"
                )
            adopted_df = txn.adopted_rows()
            txn.unlink(ADOPTED_STAGING)
            txn.set_note(_WITHDRAWN_DAYS, [])
            return txn.save_staging(adopted_df)

    def snapshot_paths(self, trial: bool = False) -> dict[SourceDay, str]:
        """Return the path of each day's complete snapshot, or its trial snapshot if ``trial``."""
        return _key_by_source_day(self.parts(TRIAL_SNAPSHOTS if trial else SNAPSHOTS))

    def snapshot_rows(self, trial: bool = False) -> DataFrame:
        """Read all complete snapshots, or all ``trial`` snapshots, with a ``file_name`` column."""
        return snapshots.read_snapshots(self.spark, self.snapshot_paths(trial).values())

    def loaded_rows(self, days: Iterable[SourceDay] | None = None) -> DataFrame:
        """Read staged rows, excluding adopted ones, optionally limited to ``days``."""
        paths = _key_by_source_day(self.parts(STAGING))
        selected_paths = (
            paths if days is None else {day: paths[day] for day in days if day in paths}
        )
        return read_day_partitions(
            self.spark, self.folder_of(STAGING), selected_paths, STAGING.schema
        )

    def adopted_rows(self) -> DataFrame:
        """Read the adopted staging table, excluding days that were later replaced or purged."""
        return self.read(ADOPTED_STAGING).filter(
            ~source_day_filter(self._withdrawn_days())
        )

    def staging(self, days: Iterable[SourceDay] | None = None) -> DataFrame:
        """Read staged rows, including adopted ones, optionally limited to ``days``."""
        view = self.pinned()
        if days is None:
            return view.loaded_rows().union(view.adopted_rows())
        days = set(days)
        adopted_df = view.read(ADOPTED_STAGING).filter(
            source_day_filter(days - view._withdrawn_days())
        )
        return view.loaded_rows(days).union(adopted_df)

    def staging_of(self, source: str) -> DataFrame:
        """Read the staged rows for one source. Filtering on ``ds`` prunes day partitions."""
        view = self.pinned()
        loaded_df = view.loaded_rows(
            day
            for day in _key_by_source_day(view.parts(STAGING))
            if day.source == source
        )
        return loaded_df.union(view.adopted_rows().filter(col("source") == source))

    def ledger(self) -> Ledger:
        """Return the stored history and its change feed, pinned to the current commit."""
        return Ledger(self.pinned())

    def history(self) -> DataFrame:
        """Read the full price history."""
        return self.ledger().versions().select(schemas.HISTORY.names)

    def tracker(self) -> DataFrame:
        """Read the load tracker as one partition; it has only a few rows per source and day."""
        return self.read(TRACKER).coalesce(1)

    def save_snapshots(
        self, sightings: DataFrame, trial: bool = False
    ) -> dict[SourceDay, int]:
        """Write daily snapshots, replacing existing ones, and return record counts per day."""
        table = TRIAL_SNAPSHOTS if trial else SNAPSHOTS
        partitions = snapshots.write_snapshots(sightings, self.new_folder(table))
        self.unlink(TRIAL_SNAPSHOTS, partitions)
        return self.link_days(table, _key_by_source_day(partitions))

    def save_staging(self, sightings: DataFrame) -> dict[SourceDay, int]:
        """Stage ``sightings``, replacing matching day partitions, and return row counts per day."""
        staging_df = conform_to_schema(sightings, STAGING.schema).withColumn(
            "kind", lit("sound")
        )
        partitions = write_day_partitions(
            staging_df, self.new_folder(STAGING), rebalance=True
        )
        return self.link_days(STAGING, partitions["sound"])

    def link_days(
        self, table: Table, partitions: Mapping[SourceDay, DayPartition]
    ) -> dict[SourceDay, int]:
        """Register fully written day partitions as table parts and return row counts per day."""
        self.link(
            table,
            {day.file_name: partition.path for day, partition in partitions.items()},
        )
        if table is STAGING:
            self._withdraw_adopted(partitions)
        return {day: partitions[day].rows for day in sorted(partitions)}

    def drop_staging(self, days: Iterable[SourceDay]) -> None:
        """Drop all staged rows for the given days."""
        days = list(days)
        self.unlink(STAGING, _to_file_names(days))
        self._withdraw_adopted(days)

    def log(self, entries: DataFrame) -> None:
        """Append rows to the tracker, compacting it in the same write at ``MAX_TRACKER_PARTS``."""
        entries = conform_to_schema(entries, TRACKER.schema)
        if len(self.parts(TRACKER)) < MAX_TRACKER_PARTS:
            self.append(TRACKER, entries.coalesce(1))
        else:
            self._replace_tracker(roll_up_tracker_rows(self.tracker().union(entries)))

    def log_staged(self, days: Iterable[SourceDay]) -> None:
        """Mark the given days as staged at the current timestamp."""
        self._log_days(days, "localtimestamp() AS stg_load_ts", "false AS dwh_loaded")

    def log_merged(self, days: Iterable[SourceDay]) -> None:
        """Mark the given days as merged at the current timestamp."""
        self._log_days(days, "localtimestamp() AS dwh_load_ts", "true AS dwh_loaded")

    def log_unmerged(self, after: dt.date) -> None:
        """Reset the status of all merged days after the given date to staged."""
        needs_reset = f"dwh_loaded AND ds > '{after}' AND startswith(table_name, '{TABLE_PREFIX}')"
        reset_values = {
            "stg_loaded": "true",
            "dwh_loaded": "false",
            "dwh_load_ts": "NULL",
        }
        columns = {
            name: expr(f"IF({needs_reset}, {value}, {name})")
            for name, value in reset_values.items()
        }
        self._replace_tracker(self.tracker().withColumns(columns))

    def _adopt(self, table: Table, path: str) -> None:
        if self.parts(table) or (table is BASE and self.ledger().exists):
            raise ValueError(f"{self.root} already has a table {table.name}")
        schemas.check_columns(path, self.spark.read.parquet(path).schema, table.schema)
        if table is BASE:
            self.ledger().start_from(Folder(self.spark, path).path, self.staging())
        else:
            self.link(table, {"adopted": Folder(self.spark, path).path})

    def _log_days(self, days: Iterable[SourceDay], *extra_exprs: str) -> None:
        if days := list(days):
            base_exprs = (
                f"'{TABLE_PREFIX}' || source AS table_name",
                "ds",
                "true AS stg_loaded",
            )
            self.log(
                days_to_dataframe(self.spark, days).selectExpr(
                    *base_exprs, *extra_exprs
                )
            )

    def _replace_tracker(self, df: DataFrame) -> None:
        self.unlink(TRACKER)
        self.append(TRACKER, df.coalesce(1))

    def _withdrawn_days(self) -> set[SourceDay]:
        return set(map(SourceDay.of_file, self.note(_WITHDRAWN_DAYS, [])))

    def _withdraw_adopted(self, days: Iterable[SourceDay]) -> None:
        if self.parts(ADOPTED_STAGING) and days:
            self.set_note(
                _WITHDRAWN_DAYS,
                sorted(_to_file_names({*self._withdrawn_days(), *days})),
            )


def _to_file_names(days: Iterable[SourceDay]) -> list[str]:
    return [day.file_name for day in days]


def _key_by_source_day(by_file_name: Mapping[str, Value]) -> dict[SourceDay, Value]:
    return {
        day: value
        for name, value in by_file_name.items()
        if (day := SourceDay.of_file(name))
    }
