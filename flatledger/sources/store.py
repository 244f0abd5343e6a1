"""Parquet tables under one root directory, with atomic commits across tables.

Plain Parquet has no transactions, and a load must update its data and its log atomically. Each
table is therefore a set of named *parts*, each an immutable directory written by Spark. A small
JSON manifest, the *commit*, lists the parts of all tables. Writers add directories and then publish
the next commit; readers use the latest. A job that fails before committing leaves only orphaned
directories.

Files are never overwritten or deleted; see ``Store.unused_paths``.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger.schemas import conform_to_schema, empty_dataframe
from flatledger.sources.files import Folder, write_partitioned


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. No changes were applied, so the step is safe to retry."""


@dataclass(frozen=True)
class Table:
    """The name and schema of a stored table."""

    name: str
    schema: StructType


@dataclass
class _Commit:
    number: int = 0
    # Table name -> part name -> directory path.
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    # Small metadata values committed atomically with the tables, such as a stream's last batch ID.
    notes: dict[str, object] = field(default_factory=dict)


class Store:
    """Transactional store for the tables under ``root``. Writes require ``store.transaction()``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._commits = Folder(spark, f"{self.root}/_commits")
        # Set only on views: the pinned commit, and whether it is a writable draft.
        self._shown: _Commit | None = None
        self._is_draft = False

    def pinned(self) -> Self:
        """Return a view pinned to the current commit, for consistent reads across tables."""
        view = copy(self)
        view._shown = self._commit()
        return view

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Yield a writable view that reads its own writes, and commit them on success.

        Calling this on a writable view joins the existing transaction.
        """
        if self._is_draft:
            yield self
            return
        draft = self._latest_commit()
        draft.number += 1
        initial_state = asdict(draft)
        view = copy(self)
        view._shown, view._is_draft = draft, True
        try:
            yield view
        finally:
            view._is_draft = False
        if asdict(draft) != initial_state:
            try:
                self._commits.publish_text(
                    f"{draft.number:08d}.json", json.dumps(asdict(draft))
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} was changed by another job"
                ) from error

    @property
    def commit_number(self) -> int:
        """The number of the latest commit, or of this view's pinned or draft commit."""
        return self._commit().number

    def parts(self, table: Table) -> dict[str, str]:
        """Return the table's directory paths, keyed by part name."""
        part_paths = self._commit().tables.get(table.name, {})
        return {name: self._absolute(path) for name, path in part_paths.items()}

    def is_empty(self) -> bool:
        """Return True if no table has any parts."""
        return not any(self._commit().tables.values())

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value stored with ``set_note``."""
        return self._commit().notes.get(name, default)

    def read(self, table: Table, part_names: Iterable[str] | None = None) -> DataFrame:
        """Read a table or its named parts, ignoring missing ones. An unwritten table is empty."""
        parts = self.parts(table)
        selected_parts = parts if part_names is None else parts.keys() & set(part_names)
        paths = sorted(parts[name] for name in selected_parts)
        if not paths:
            return empty_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def unused_paths(self) -> list[str]:
        """List unreferenced paths: replaced or purged parts, failed writes, and old commits.

        Deleting them is left to the warehouse operator, and is safe only while no job is running.
        """
        used_paths = {
            path for parts in self._commit().tables.values() for path in parts.values()
        }
        ancestor_paths = {
            str(parent) for path in used_paths for parent in PurePosixPath(path).parents
        }

        def find_unused(parent: str) -> Iterator[str]:
            for name in Folder(self.spark, f"{self.root}/{parent}").names():
                if (path := f"{parent}/{name}") in ancestor_paths or parent == "tables":
                    yield from find_unused(path)
                elif path not in used_paths:
                    yield self._absolute(path)

        old_commits = [
            f"{self._commits.path}/{name}" for name in self._commits.names()[:-1]
        ]
        return [*find_unused("tables"), *old_commits]

    def folder_of(self, table: Table) -> str:
        """Return the base directory for all writes to a table."""
        return f"{self.root}/tables/{table.name}"

    def new_folder(self, table: Table) -> Folder:
        """Return a unique output directory for a single write."""
        name = f"write={self._writable().number:08d}-{uuid.uuid4().hex}"
        return Folder(self.spark, f"{self.folder_of(table)}/{name}")

    def link(self, table: Table, parts: Mapping[str, str]) -> None:
        """Register fully written directories as table parts, replacing any with the same name."""
        part_paths = self._writable().tables.setdefault(table.name, {})
        part_paths.update(
            {name: path.removeprefix(f"{self.root}/") for name, path in parts.items()}
        )

    def unlink(self, table: Table, part_names: Iterable[str] | None = None) -> None:
        """Unregister the named parts from a table, or all parts by default."""
        part_paths = self._writable().tables.get(table.name, {})
        for name in list(part_paths if part_names is None else part_names):
            part_paths.pop(name, None)

    def set_note(self, name: str, value: object) -> None:
        """Store a small JSON-serializable value in this commit's metadata."""
        self._writable().notes[name] = value

    def append(self, table: Table, df: DataFrame) -> str:
        """Append rows to a table and return the name of the new part."""
        folder = self.new_folder(table)
        conform_to_schema(df, table.schema).write.parquet(folder.path)
        part_name = folder.path.rpartition("/")[2]
        self.link(table, {part_name: folder.path})
        return part_name

    def replace_parts(
        self, table: Table, df: DataFrame, partition_col: Column, rebalance: bool = True
    ) -> list[str]:
        """Write or replace one part per value of ``partition_col``, and return the part names.

        Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        """
        folder = self.new_folder(table)
        keyed_df = conform_to_schema(df, table.schema).withColumn("part", partition_col)
        output_df = keyed_df.hint("rebalance", "part") if rebalance else keyed_df
        subdirs = write_partitioned(output_df, "part", folder, "parquet")
        self.link(
            table, {part: f"{folder.path}/{subdir}" for part, subdir in subdirs.items()}
        )
        return sorted(subdirs)

    def _absolute(self, path: str) -> str:
        return f"{self.root}/{path}" if path.startswith("tables/") else path

    def _writable(self) -> _Commit:
        if not self._is_draft:
            raise RuntimeError(
                "a store is written through the view that transaction() yields"
            )
        return self._shown

    def _commit(self) -> _Commit:
        return self._shown or self._latest_commit()

    def _latest_commit(self) -> _Commit:
        names = self._commits.names()
        return (
            _Commit(**json.loads(self._commits.read_text(names[-1])))
            if names
            else _Commit()
        )
