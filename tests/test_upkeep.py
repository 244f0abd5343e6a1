"""Tests for backup, restore and table schema validation."""

import gzip
import json
import shutil
from pathlib import Path

import pytest

from flatledger import schemas
from flatledger.cli import main
from flatledger.plans.backup import (
    MANIFEST_FILE,
    IncompleteBackupError,
    create_backup,
    restore,
)
from flatledger.plans.daily import run_day, run_outstanding
from flatledger.plans.snapshots import store_offers
from flatledger.plans.sql import query_warehouse
from flatledger.schemas import DefinitionError
from flatledger.sources.warehouse import ROWS_WITHOUT_ID, Warehouse
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    sighting,
    values,
    write_parquet,
)

SIGHTINGS = [
    sighting("A", "11-02", 5, offer_title=' "x"\\\r\n￿', county="NULL"),
    sighting("B", "11-02", 7, source="my site"),
    sighting(None, "11-02", 1),
    sighting("A", "11-03", 4),
]


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Return a warehouse with one day merged and the next day's snapshot pending."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("original")))
    store_offers(warehouse, create_df(spark, SIGHTINGS, schemas.STAGING))
    run_day(warehouse, [], day("11-02"))
    return warehouse


@pytest.fixture(scope="module")
def backup(original, tmp_path_factory):
    path = create_backup(
        original, str(tmp_path_factory.mktemp("backups")), day("11-09")
    )
    return Path(path.removeprefix("file:"))


def test_restored_warehouse_resumes_loading_and_is_queryable(
    original, backup, warehouse
):
    assert backup.name == "warehouse_11_09_2020"
    main(["restore", warehouse.root, str(backup)])
    for read_table in (Warehouse.history, Warehouse.staging, Warehouse.tracker):
        assert_same_rows(read_table(warehouse), read_table(original))
    assert warehouse.read(ROWS_WITHOUT_ID).count() == 1
    assert_same_rows(warehouse.ledger().changes(), original.ledger().changes())

    price_query = (
        "SELECT price FROM offers WHERE offer_source_id = 'A' ORDER BY sk_offer;"
    )
    before_merge_df = query_warehouse(warehouse, price_query)
    assert [merged.ds for merged in run_outstanding(warehouse, []).merged] == [
        day("11-03")
    ]
    assert [row.price for row in query_warehouse(warehouse, price_query).collect()] == [
        5,
        4,
    ]
    assert values(before_merge_df, "price") == [(5,)]
    assert values(warehouse.ledger().changes(after_revision=1), "change") == [
        ("close",),
        ("open",),
    ]


def test_backup_and_restore_do_not_overwrite_existing_data(original, backup):
    with pytest.raises(FileExistsError):
        restore(str(backup), original)
    with pytest.raises(FileExistsError):
        create_backup(original, str(backup.parent), day("11-09"))


# Each case deliberately corrupts a copy of the backup.
@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        (lambda rows: rows[1:], "has 1 rows, not 2"),
        (lambda rows: [rows[0], rows[0]], "more than once"),
        (lambda rows: [rows[0], [None, *rows[1][1:]]], "without sk_offer"),
        (lambda rows: [rows[0], [*rows[1][:-1], "soon"]], "unreadable price_end"),
        (lambda rows: [rows[0], rows[1][1:]], "unreadable row"),
    ],
)
def test_corrupt_table_aborts_entire_restore(
    backup, warehouse, tmp_path, damage, reason
):
    copy_dir = shutil.copytree(backup, tmp_path / "copy")
    manifest = json.loads((copy_dir / MANIFEST_FILE).read_text())
    part_files = (copy_dir / manifest["history"]["folder"]).glob("*.gz")
    lines = b"".join(
        gzip.decompress(file.read_bytes()) for file in part_files
    ).splitlines()
    (copy_dir / "damaged").write_text(
        "\n".join(map(json.dumps, damage(list(map(json.loads, lines)))))
    )
    manifest["history"]["folder"] = "damaged"
    (copy_dir / f".{MANIFEST_FILE}.crc").unlink()
    (copy_dir / MANIFEST_FILE).write_text(json.dumps(manifest))

    with pytest.raises((DefinitionError, IncompleteBackupError), match=reason):
        restore(str(copy_dir), warehouse)
    assert warehouse.is_empty()


def test_incomplete_backup_is_rejected(backup, warehouse, tmp_path):
    copy_dir = shutil.copytree(
        backup, tmp_path / "copy", ignore=shutil.ignore_patterns(MANIFEST_FILE)
    )
    with pytest.raises(IncompleteBackupError):
        restore(str(copy_dir), warehouse)


def test_legacy_layout_is_rejected_but_its_backup_can_be_restored(
    backup, warehouse, tmp_path
):
    with Warehouse(
        warehouse.spark, str(tmp_path / "older")
    ).transaction() as legacy_warehouse:
        legacy_warehouse.set_note("greatest_key", 2)
    with pytest.raises(DefinitionError, match="older layout"):
        legacy_warehouse.history()

    copy_dir = shutil.copytree(
        backup, tmp_path / "copy", ignore=shutil.ignore_patterns("*manifest*")
    )
    manifest = json.loads((backup / MANIFEST_FILE).read_text())
    del manifest["changes"]
    (copy_dir / MANIFEST_FILE).write_text(json.dumps(manifest))
    assert restore(str(copy_dir), warehouse).history().count() == 2


def test_only_legacy_backups_may_store_staging_as_one_table(
    backup, warehouse, tmp_path
):
    copy_dir = shutil.copytree(
        backup, tmp_path / "copy", ignore=shutil.ignore_patterns("*manifest*")
    )
    manifest = json.loads((backup / MANIFEST_FILE).read_text())
    del manifest["adopted_staging"]
    (copy_dir / MANIFEST_FILE).write_text(json.dumps(manifest))
    with pytest.raises(IncompleteBackupError, match="no table adopted_staging"):
        restore(str(copy_dir), warehouse)

    del manifest["staging"]["continued_in"]
    (copy_dir / MANIFEST_FILE).write_text(json.dumps(manifest))
    assert restore(str(copy_dir), warehouse).staging().count() == 3


def test_adopt_rejects_column_type_mismatch(warehouse, tmp_path):
    invalid_schema = schemas.build_schema(
        schemas.TRACKER[:-1], dwh_load_ts=schemas.STRING
    )
    with pytest.raises(DefinitionError, match="column 6 .* is dwh_load_ts:string"):
        warehouse.adopt(
            tracker=write_parquet(tmp_path / "tracker.parquet", [], invalid_schema)
        )
