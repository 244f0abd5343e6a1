"""Back up a warehouse as compressed text, and restore it with validation of every table.

A backup is a folder named ``warehouse_MM_DD_YYYY``. Each table is a set of gzip files with one row
per line, encoded as a JSON array of strings and nulls. ``manifest.json`` records each table's
schema, folder and row count. It is written last, so a backup without it is incomplete.

Staging is restored in its original layout: loaded days are partitioned by day, and an adopted
table stays unpartitioned, which avoids a shuffle.
"""

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, from_json, get, size, to_json
from pyspark.sql.types import StructType

from flatledger.functions.evaluation import with_optimizer_barrier, first_matching_case
from flatledger.functions.snapshots import snapshot_name
from flatledger.schemas import STRING_ARRAY, DefinitionError, check_columns
from flatledger.sources import warehouse as tables
from flatledger.sources.files import Folder
from flatledger.sources.ledger import BASE, CHANGES
from flatledger.sources.snapshots import read_lines, write_lines
from flatledger.sources.warehouse import Warehouse

MANIFEST_FILE = "manifest.json"

_DAY_PARTITIONED_TABLES = (tables.REJECTED_CARDS, tables.REJECTED_BATCHES)
_APPEND_ONLY_TABLES = (tables.TRACKER, tables.ROWS_WITHOUT_ID, tables.REPAIRS)


class IncompleteBackupError(RuntimeError):
    """Raised when a backup was never completed, or is missing a table or rows."""


def create_backup(
    warehouse: Warehouse, backup_root: str, day: dt.date | None = None
) -> str:
    """Back up the daily load's tables as of a single commit and return the backup path.

    The backup is dated ``day``, which defaults to today. A completed backup is never overwritten;
    rerun this function to finish an incomplete one.
    """
    backup = Folder(
        warehouse.spark, f"{backup_root}/warehouse_{day or dt.date.today():%m_%d_%Y}"
    )
    if backup.has(MANIFEST_FILE):
        raise FileExistsError(f"{backup.path} is a finished backup")
    manifest = {}
    for name, rows in _read_tables_to_back_up(warehouse.pinned()).items():
        entry = {"columns": rows.schema.toDDL(), "rows": rows.count()}
        if entry["rows"]:
            entry["folder"] = f"{name}-{uuid.uuid4().hex}"
            line = to_json(
                array([col(column).cast("string") for column in rows.columns])
            )
            rows.select(line).write.text(
                f"{backup.path}/{entry['folder']}", compression="gzip"
            )
        manifest[name] = entry
    manifest[tables.STAGING.name]["continued_in"] = tables.ADOPTED_STAGING.name
    backup.publish_text(MANIFEST_FILE, json.dumps(manifest, indent=2))
    return backup.path


def restore(path: str, warehouse: Warehouse) -> Warehouse:
    """Restore a backup into an empty warehouse atomically; commit nothing if validation fails."""
    backup = Folder(warehouse.spark, path)
    if not backup.has(MANIFEST_FILE):
        raise IncompleteBackupError(f"{backup.path} has no {MANIFEST_FILE}")
    manifest = json.loads(backup.read_text(MANIFEST_FILE))
    # Backups that predate the change feed, or that store staging as one table, are still valid.
    optional_tables = {CHANGES.name, tables.ADOPTED_STAGING.name}
    optional_tables.discard(manifest.get(tables.STAGING.name, {}).get("continued_in"))
    with warehouse.transaction() as txn:
        if not txn.is_empty():
            raise FileExistsError(f"{warehouse.root} is not empty")
        for name, target in _read_tables_to_back_up(txn).items():
            if name in optional_tables and name not in manifest:
                continue
            if name not in manifest:
                raise IncompleteBackupError(f"{backup.path} has no table {name}")
            entry = manifest[name]
            check_columns(name, StructType.fromDDL(entry["columns"]), target.schema)
            if entry["rows"]:
                lines = warehouse.spark.read.text(f"{backup.path}/{entry['folder']}")
                _store(
                    txn,
                    name,
                    _parse_and_validate_dump(name, lines, target.schema, entry["rows"]),
                )
    return warehouse


def _read_tables_to_back_up(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        tables.SNAPSHOTS.name: read_lines(
            warehouse.spark, warehouse.snapshot_paths().values()
        ),
        tables.STAGING.name: warehouse.loaded_rows(),
        tables.ADOPTED_STAGING.name: warehouse.adopted_rows(),
        BASE.name: warehouse.history(),
        CHANGES.name: warehouse.ledger().changes(),
        **{
            table.name: warehouse.read(table)
            for table in (
                *_APPEND_ONLY_TABLES,
                *_DAY_PARTITIONED_TABLES,
                tables.BAD_LINES,
            )
        },
    }


def _parse_and_validate_dump(
    name: str, lines: DataFrame, schema: StructType, expected_count: int
) -> DataFrame:
    """Parse a table dump into ``schema``, raising on malformed data or a row count mismatch."""
    raw_values = col("texts")
    parsed = lines.select(
        with_optimizer_barrier(from_json("value", STRING_ARRAY)).alias("texts")
    )
    typed_columns = {
        field.name: get(raw_values, i).try_cast(field.dataType)
        for i, field in enumerate(schema)
    }
    error_cases = [("row", ~size(raw_values).eqNullSafe(len(schema)))]
    for index, (column, value) in enumerate(typed_columns.items()):
        error_cases.append(
            (column, value.isNull() & get(raw_values, index).isNotNull())
        )

    actual_count, parse_error = parsed.select(
        count("*"), F.min(first_matching_case(error_cases))
    ).first()
    if parse_error:
        raise DefinitionError(f"{name} has an unreadable {parse_error}")
    if actual_count != expected_count:
        raise IncompleteBackupError(
            f"{name} has {actual_count} rows, not {expected_count}"
        )
    return parsed.withColumns(typed_columns).drop("texts")


def _store(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Write a restored table in the layout the daily load uses, so that loading can resume."""
    if name == tables.SNAPSHOTS.name:
        warehouse.link(
            tables.SNAPSHOTS, write_lines(rows, warehouse.new_folder(tables.SNAPSHOTS))
        )
    elif name == tables.STAGING.name:
        warehouse.save_staging(rows)
    elif name == tables.ADOPTED_STAGING.name:
        warehouse.append(tables.ADOPTED_STAGING, rows)
    elif name == BASE.name:
        folder = warehouse.new_folder(BASE)
        rows.write.parquet(folder.path)
        warehouse.ledger().start_from(folder.path, warehouse.staging())
    elif name == CHANGES.name:
        warehouse.ledger().add_whole_changes(rows)
    elif name == tables.BAD_LINES.name:
        warehouse.replace_parts(tables.BAD_LINES, rows, col("file_name"))
    else:
        [table] = (
            table
            for table in (*_DAY_PARTITIONED_TABLES, *_APPEND_ONLY_TABLES)
            if table.name == name
        )
        if table in _DAY_PARTITIONED_TABLES:
            warehouse.replace_parts(table, rows, snapshot_name())
        else:
            warehouse.append(table, rows)
