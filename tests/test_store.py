import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatledger.schemas import DATE, INT, STRING, build_schema
from flatledger.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    materialize,
    create_scratch_folder,
)
from flatledger.sources.store import ConcurrentWriteError, Store, Table
from flatledger.streaming.batches import upsert_changes
from tests.support import day, create_df, values

PAIR_SCHEMA = build_schema(name=STRING, n=INT)
LEFT = Table("left", PAIR_SCHEMA)
RIGHT = Table("right", PAIR_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "my store"))


@pytest.fixture
def pairs(spark):
    return lambda **rows: create_df(
        spark, ({"name": name, "n": n} for name, n in rows.items()), PAIR_SCHEMA
    )


def content(store, table):
    return values(store.read(table), "name", "n")


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(LEFT).schema == PAIR_SCHEMA
    assert content(store, LEFT) == []


def test_changes_become_visible_atomically_on_commit(store, pairs):
    with store.transaction() as txn:
        txn.append(LEFT, pairs(a=1))
        txn.append(RIGHT, txn.read(LEFT))
        assert content(store, LEFT) == []
    assert content(store, LEFT) == content(store, RIGHT) == [("a", 1)]


def test_failed_transaction_leaves_only_an_orphaned_folder(store, pairs):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(LEFT, pairs(a=1))
        raise ZeroDivisionError
    assert (store.commit_number, content(store, LEFT), len(store.unused_paths())) == (
        0,
        [],
        1,
    )


def test_second_of_two_concurrent_commits_fails(store, pairs):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.append(LEFT, pairs(slow=1))
        with store.transaction() as fast_txn:
            fast_txn.append(LEFT, pairs(fast=1))
    assert content(store, LEFT) == [("fast", 1)]


def test_write_requires_a_transaction(store, pairs):
    with pytest.raises(RuntimeError, match="transaction"):
        store.append(LEFT, pairs(a=1))


def test_store_resolves_latest_commit(store):
    for commit_number in range(1, 20):
        with store.transaction() as txn:
            txn.set_note("n", commit_number)
        assert store.commit_number == store.note("n") == commit_number


def test_partitions_are_overwritten_by_name_with_snapshot_isolation(store, pairs):
    with store.transaction() as txn:
        txn.replace_parts(LEFT, pairs(a=1, b=1), col("name"))
    before_overwrite_df = store.read(LEFT)
    with store.transaction() as txn:
        txn.replace_parts(LEFT, pairs(b=2), col("name"))

    assert content(store, LEFT) == [("a", 1), ("b", 2)]
    assert values(before_overwrite_df, "n") == [(1,), (1,)]
    unused_names = [path.rpartition("/")[2] for path in store.unused_paths()]
    assert unused_names == ["part=b", "00000001.json"]


def test_upsert_rewrites_only_affected_month_partitions(spark, store):
    table = Table("firsts", build_schema(name=STRING, first=DATE))

    def get_earliest_dates(df):
        return df.groupBy("name").agg(F.min("first").alias("first"))

    def upsert(**days):
        rows = ({"name": name, "first": day(first)} for name, first in days.items())
        with store.transaction() as txn:
            upsert_changes(
                txn,
                table,
                create_df(spark, rows, table.schema),
                ["name"],
                "first",
                get_earliest_dates,
            )
        return store.parts(table)

    before = upsert(a="03-05", b="04-05", c="05-05", d="06-05")
    after = upsert(b="03-09", c="05-09")
    assert after.keys() == {"2020-03", "2020-05", "2020-06"}
    assert [month for month, _ in before.items() & after.items()] == ["2020-06"]
    first_dates = [
        str(first)[5:] for _, first in values(store.read(table), "name", "first")
    ]
    assert first_dates == ["03-05", "03-09", "05-05", "06-05"]


def test_copy_excluding_unused_paths_is_a_valid_backup(spark, store, pairs, tmp_path):
    for df in (pairs(a=1, b=1), pairs(b=2)):
        with store.transaction() as txn:
            txn.replace_parts(LEFT, df, col("name"))
    unused_paths = store.unused_paths()

    def ignore_unused(folder, names):
        return [name for name in names if f"file:{folder}/{name}" in unused_paths]

    backup_dir = shutil.copytree(
        tmp_path / "my store", tmp_path / "backup", ignore=ignore_unused
    )
    backup = Store(spark, backup_dir)
    assert content(backup, LEFT) == [("a", 1), ("b", 2)]
    assert backup.unused_paths() == []
    assert all("/backup/" in path for path in backup.read(LEFT).inputFiles())


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, pairs):
    files = materialize(pairs(a=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_space_deletes_only_its_own_folders(spark):
    before = create_scratch_folder(spark, "before")
    with ScratchSpace() as scratch:
        inside = create_scratch_folder(spark, "inside")
    after = create_scratch_folder(spark, "after")
    scratch.release()
    paths = (Path(folder.removeprefix("file:")) for folder in (before, inside, after))
    assert [path.exists() for path in paths] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
