"""Tests for stored history: merge writes and shuffles, change feed, replication and rollback."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from flatledger import schemas
from flatledger.cli import main
from flatledger.operators.tracker import get_pending_days
from flatledger.plans import merging
from flatledger.plans.replica import (
    VERSIONS,
    PENDING_CHANGES,
    apply_changes,
    read_replica_history,
    replicate,
)
from flatledger.plans.rollback import roll_back
from flatledger.queries import inputs
from flatledger.sources import ledger
from flatledger.sources.days import SourceDay, collect_days
from flatledger.sources.files import Folder
from flatledger.sources.store import Store
from flatledger.sources.warehouse import ROWS_WITHOUT_ID
from tests.brute_force import merge_day_by_day
from tests.support import (
    assert_same_rows,
    day,
    load_rows,
    sighting,
    task_figures,
    values,
    write_parquet,
)
from tests.warehouses import assert_history_matches, get_history_paths, stage_rows


@pytest.fixture
def copy(spark, tmp_path):
    return Store(spark, str(tmp_path / "copy"))


def series(offer_id, *prices, **fields):
    """Build daily sightings of an offer starting on 1 November; a price of 0 skips that day."""
    daily_prices = enumerate(prices, 1)
    return [
        sighting(offer_id, f"11-{day_num:02}", price, **fields)
        for day_num, price in daily_prices
        if price != 0
    ]


def inject_commit_failure(monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    monkeypatch.setattr(Folder, "publish_text", raise_connection_error)


def test_daily_merges_write_only_changed_offers(spark, data_dir):
    warehouse, merged = inputs.create_seeded_warehouse(spark, data_dir), {}
    for ds in ("10-02", "10-03", "10-04"):
        paths_before = get_history_paths(warehouse)
        with task_figures(spark) as metrics:
            daily_counts = merging.merge_day(warehouse, day(ds))
        merged |= daily_counts
        counts = sum(daily_counts.values(), Counter())
        attributes_df, periods_df = (
            spark.read.parquet(*set(warehouse.parts(table).values()) - paths_before)
            for table in (ledger.ATTRIBUTES, ledger.PERIODS)
        )
        num_changed = (
            counts["n_inserted"] + counts["n_extended"] + 2 * counts["n_repriced"]
        )
        assert (attributes_df.count(), periods_df.count()) == (
            counts["n_inserted"],
            num_changed,
        )
        num_logged = counts["n_null_ids"] + len(daily_counts)
        assert metrics["wrote"] == num_changed + counts["n_inserted"] + num_logged
        assert (
            paths_before < get_history_paths(warehouse)
            and "offer_title" not in periods_df.columns
        )

    rows = [
        row
        for row in load_rows(data_dir, "staged_offers")
        if (row["source"], row["ds"]) in merged
    ]
    assert_history_matches(warehouse, rows, load_rows(data_dir, "offer_history"))


def get_ancestor_operators(plan, leaf):
    """Yield operator names from the first plan line containing ``leaf`` up to the root."""
    lines = plan[: plan.index(leaf)].splitlines()
    depth = 10**6
    for match in filter(
        None, (re.search("[A-Z][A-Za-z]+", line) for line in reversed(lines))
    ):
        if match.start() < depth:
            depth = match.start()
            yield match[0]


@pytest.mark.parametrize("buckets", [3, 20])
def test_bucketed_history_is_joined_without_an_exchange(
    warehouse, settings, capsys, buckets
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1, ledger.BUCKETS: buckets})
    settings({"spark.sql.maxMetadataStringLength": 1000})
    stage_rows(warehouse, series("A", 5, 4, 4) + series("B", 0, 7, 8))
    for ds in ("11-01", "11-02"):
        merging.merge_day(warehouse, day(ds))

    preview_df = merging.preview_merge(warehouse, day("11-03"))
    assert values(preview_df, "offer_source_id", "etl_action") == [
        ("A", "update"),
        ("B", "SCD2"),
    ]
    for df, tables in (
        (preview_df, ["periods"]),
        (warehouse.history(), ["periods", "attributes"]),
    ):
        df.explain()
        plan = capsys.readouterr().out
        assert f"SelectedBucketsCount: {buckets} out of" in plan
        for table in tables:
            operators = set(get_ancestor_operators(plan, f"/tables/{table}/"))
            assert "SortMergeJoin" in operators and "Exchange" not in operators
    assert warehouse.spark.catalog.listTables() == []


def test_compacted_adopted_history_is_read_without_a_shuffle(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    adopted = merge_day_by_day(
        [], series("A", 5, 6) + series("B", 7) + series("gone", 1)
    )
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    merging.compact_history(warehouse, buckets=3)
    rows = series("A", 0, 0, 4) + series("B", 0, 0, 7) + series("C", 0, 0, 2)
    stage_rows(warehouse, rows)
    merging.merge_pending(warehouse)

    with task_figures(spark) as metrics:
        assert_history_matches(warehouse, rows, adopted)
    assert metrics["read"] > 0 and metrics["shuffled"] == 0
    assert not any(
        "history.parquet" in path for path in warehouse.history().inputFiles()
    )


def test_change_feed_does_not_shuffle_compacted_history(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    adopted = merge_day_by_day(
        [], [sighting(str(i), "11-01", 9, area=i) for i in range(50)]
    )
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    merging.compact_history(warehouse, buckets=3)
    stage_rows(warehouse, series("7", 0, 8) + series("new", 0, 2))
    merging.merge_pending(warehouse)

    with task_figures(spark) as metrics:
        changes = values(warehouse.ledger().changes(), "change", "price", "area")
    assert changes == [("close", 9, None), ("insert", 2, 40), ("open", 8, 7)]
    assert metrics["shuffled"] == 2


def test_null_and_skewed_ids_are_not_bucketed(warehouse, monkeypatch, tmp_path):
    monkeypatch.setattr(ledger, "MAX_BUCKETED_VERSIONS", 2)
    adopted = merge_day_by_day([], series("crowded", 5, 6, 7) + series("B", 7, 8))
    # Deliberately corrupt: a version with a null offer ID.
    adopted.append(adopted[0] | {"sk_offer": 99, "offer_source_id": None})
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    stage_rows(warehouse, series("crowded", 0, 0, 0, 8) + series("B", 0, 0, 0, 9))
    merging.merge_pending(warehouse)
    history_df = warehouse.history()
    changes_df = warehouse.ledger().changes()

    for buckets in (2, 3):
        merging.compact_history(warehouse, buckets)
        row_counts = (
            warehouse.read(ledger.BASE, [part]).count()
            for part in warehouse.parts(ledger.BASE)
        )
        assert sorted(row_counts) == [2, 4]
    assert_same_rows(warehouse.history(), history_df)
    assert_same_rows(warehouse.ledger().changes(), changes_df)


def test_small_parts_are_compacted_and_bucket_count_can_change(warehouse, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_PERIOD_PARTS", 2)
    rows = series("A", 5, 5, 4, 4, 3) + [
        sighting(f"once {i}", "11-01", 1) for i in range(20)
    ]
    stage_rows(warehouse, rows)
    merging.merge_day(warehouse, day("11-01"))
    large_parts = warehouse.parts(ledger.PERIODS).items()
    for ds in ("11-02", "11-03", "11-04"):
        merging.merge_day(warehouse, day(ds))
        assert len(warehouse.parts(ledger.PERIODS).items() ^ large_parts) == 1

    main(["compact", warehouse.root, "--buckets", "3"])
    # Three buckets of attributes, three of open periods, and one with the closed version.
    assert len(warehouse.history().inputFiles()) == 7
    merging.merge_pending(warehouse)
    assert_history_matches(warehouse, rows)
    changes_df = warehouse.ledger().changes(day("11-03"), day("11-03"))
    assert values(changes_df, "change", "price", "area") == [
        ("close", 5, None),
        ("open", 4, 40),
    ]
    assert sum("/periods/" in path for path in changes_df.inputFiles()) == 1


def test_routine_compaction_rewrites_only_recent_attribute_rows(warehouse, tmp_path):
    adopted = merge_day_by_day([], [sighting("old", "05-01", 1)])
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    rows = [sighting(f"once {i}", "11-01", 1) for i in range(9)]
    rows += series("A", 0, 5, 4) + series("B", 0, 0, 7) + series("old", 0, 2)
    stage_rows(warehouse, rows)
    merging.merge_day(warehouse, day("11-01"))
    merging.compact_history(warehouse)
    base_parts, large_parts = (
        warehouse.parts(table) for table in (ledger.BASE, ledger.ATTRIBUTES)
    )

    for ds in ("11-02", "11-03"):
        merging.merge_day(warehouse, day(ds))
    merging.compact_history(warehouse)
    ((_, compacted_path),) = (
        warehouse.parts(ledger.ATTRIBUTES).items() ^ large_parts.items()
    )
    assert values(warehouse.spark.read.parquet(compacted_path), "offer_source_id") == [
        ("A",),
        ("B",),
    ]
    assert warehouse.parts(ledger.BASE) == base_parts
    assert_history_matches(warehouse, rows, adopted)


def test_merges_skip_ended_versions_until_rollback_reopens_them(warehouse, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_PERIOD_PARTS", 1)
    earlier_rows = series("A", 9, 8) + series("B", 5, 5)
    later_rows = series("A", 0, 0, 7, 6) + series("C", 0, 0, 3, 2)
    stage_rows(warehouse, earlier_rows + later_rows)
    merging.merge_pending(warehouse, through=day("11-03"))
    merging.merge_pending(warehouse)

    def get_scanned_periods():
        files = warehouse.ledger().periods_of(warehouse.staging()).inputFiles()
        periods_df = warehouse.spark.read.parquet(
            *(path for path in files if "/periods/" in path)
        )
        return values(periods_df, "offer_source_id", "price")

    assert get_scanned_periods() == [("A", 6), ("B", 5), ("C", 2)]
    assert_history_matches(warehouse, earlier_rows + later_rows)

    ended_parts = warehouse.parts(ledger.ENDED_PERIODS).items()
    roll_back(warehouse, day("11-02"))
    assert get_scanned_periods() == [("A", 8), ("B", 5)]
    assert ended_parts < warehouse.parts(ledger.ENDED_PERIODS).items()
    assert_history_matches(warehouse, earlier_rows)

    merging.merge_pending(warehouse)
    merging.compact_history(warehouse, buckets=2)
    assert len(warehouse.parts(ledger.ENDED_PERIODS)) == 1
    assert_history_matches(warehouse, earlier_rows + later_rows)
    merging.rebuild_history(warehouse)
    assert_history_matches(warehouse, earlier_rows + later_rows)


def test_change_feed_commits_atomically_and_replication_is_retryable(
    warehouse, copy, monkeypatch
):
    stage_rows(warehouse, series("A", 5, 5, 4) + series("B", 0, 7, None))
    replicate(warehouse, copy)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_commit_failure(patch)
        merging.merge_pending(warehouse)
    assert warehouse.ledger().changes().isEmpty()

    merged = merging.merge_pending(warehouse)
    assert [counts["n_closed"] for counts in merged.values()] == [0, 0, 1]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_commit_failure(patch)
        replicate(warehouse, copy)
    assert copy.read(VERSIONS).isEmpty()

    changes = [(1, "insert"), (2, "insert"), (2, "extend"), (3, "close"), (3, "open")]
    assert replicate(warehouse, copy) == {
        (day(f"11-0{day_num}"), change): 1 for day_num, change in changes
    }
    assert (
        replicate(warehouse, copy)
        == apply_changes(copy, warehouse.ledger().changes())
        == {}
    )
    assert_same_rows(copy.read(VERSIONS), warehouse.history())


def test_replica_syncs_after_merges_repairs_rollbacks_and_rebuilds(
    spark, warehouse, copy, tmp_path
):
    adopted = merge_day_by_day(
        [], [sighting("A", "09-01", 6), sighting("old", "05-01", 1)]
    )
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    lagging_replica = Store(spark, str(tmp_path / "seldom"))
    for replica in (copy, lagging_replica):
        main(["replicate", warehouse.root, replica.root])
    unchanged_part = copy.parts(VERSIONS)["2020-05"]

    def replicate_and_verify(replica):
        replicate(warehouse, replica)
        assert_same_rows(replica.read(VERSIONS), warehouse.history())

    stage_rows(warehouse, series("A", 0, 5, 5, 4) + series("B", 0, 7, 7, 7))
    merging.merge_pending(warehouse)
    replicate_and_verify(copy)
    stage_rows(warehouse, series("A", 3) + series("B", 8, city="gdańsk"))
    merging.repair_late_days(warehouse)
    replicate_and_verify(copy)
    roll_back(warehouse, day("11-02"))
    replicate_and_verify(lagging_replica)
    assert copy.parts(VERSIONS)["2020-05"] == unchanged_part
    merging.rebuild_history(warehouse)
    replicate_and_verify(copy)


@pytest.fixture
def copied_month(warehouse, copy):
    """Replicate six versions from 1 November and return their parts. Only A is seen again."""
    stage_rows(
        warehouse,
        series("A", 5, 5, 4) + [sighting(f"once {i}", "11-01", 1) for i in range(5)],
    )
    merging.merge_day(warehouse, day("11-01"))
    replicate(warehouse, copy)
    merging.merge_day(warehouse, day("11-02"))
    return copy.parts(VERSIONS)


def test_replication_writes_only_changes_until_partition_rewrite_threshold(
    spark, warehouse, copy, copied_month
):
    with task_figures(spark) as metrics:
        assert replicate(warehouse, copy) == {(day("11-02"), "extend"): 1}
    assert metrics["wrote"] == 1 and copy.parts(VERSIONS) == copied_month
    assert_same_rows(read_replica_history(copy), warehouse.history())

    merging.merge_pending(warehouse)
    replicate(warehouse, copy)
    assert not copy.parts(PENDING_CHANGES)
    assert_same_rows(copy.read(VERSIONS), warehouse.history())


def test_pending_changes_are_bounded_and_reflect_rollbacks(
    warehouse, copy, copied_month, monkeypatch, as_if_huge
):
    monkeypatch.setattr("flatledger.plans.replica.VERSIONS_PER_CHANGE", 0)
    monkeypatch.setattr("flatledger.plans.replica.MAX_WAITING_PARTS", 2)
    merging.merge_pending(warehouse)
    replicate(warehouse, copy)
    roll_back(warehouse, day("11-02"))
    replicate(warehouse, copy)
    assert (
        len(copy.parts(PENDING_CHANGES)) == 2 and copy.parts(VERSIONS) == copied_month
    )
    assert_same_rows(read_replica_history(copy), warehouse.history())

    merging.merge_pending(warehouse)
    replicate(warehouse, copy)
    assert not copy.parts(PENDING_CHANGES)
    assert_same_rows(read_replica_history(copy), warehouse.history())


def test_settle_flag_materializes_replica_as_plain_parquet(
    warehouse, copy, copied_month
):
    main(["replicate", warehouse.root, copy.root, "--settle"])
    assert_same_rows(copy.read(VERSIONS), warehouse.history())


def test_bad_day_can_be_rolled_back_corrected_and_remerged(warehouse, monkeypatch):
    good_rows = series("A", 5, 5) + series("B", 7, 6) + series(None, 1, 1)
    bad_rows = series("A", 0, 0, 50, 5) + series("B", 0, 0, 6) + series("C", 0, 0, 1)
    null_id_rows = series(None, 0, 0, 0, 1)
    stage_rows(warehouse, good_rows + bad_rows + null_id_rows)
    merging.merge_pending(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_commit_failure(patch)
        roll_back(warehouse, day("11-02"))
    assert_history_matches(warehouse, good_rows + bad_rows)

    report = roll_back(warehouse, day("11-02"))
    assert report.undone == collect_days(get_pending_days(warehouse.tracker()))
    assert (len(report.undone), report.unstaged, report.guessed.count()) == (2, [], 0)
    assert_history_matches(warehouse, good_rows)
    assert_same_rows(warehouse.staging(), good_rows + bad_rows + null_id_rows)
    commit_before = warehouse.commit_number
    main(["rollback", warehouse.root, "2020-11-02"])
    assert warehouse.commit_number == commit_before

    stage_rows(warehouse, series("A", 0, 0, 5))
    merging.merge_pending(warehouse)
    assert_history_matches(warehouse, good_rows + series("A", 0, 0, 5, 5))
    assert warehouse.read(ROWS_WITHOUT_ID).count() == 3


def test_rollback_reports_purged_days_and_estimated_versions(warehouse):
    stage_rows(warehouse, series("A", 5, 5, 0, 5, 5) + series("B", 7, 7, 7, 0, 7))
    merging.merge_pending(warehouse)
    purged_days = [SourceDay("demo", day(ds)) for ds in ("11-01", "11-02", "11-04")]
    with warehouse.transaction() as txn:
        txn.drop_staging(purged_days)

    report = roll_back(warehouse, day("11-03"))
    assert (report.unstaged, values(report.guessed, "offer_source_id")) == (
        purged_days[2:],
        [("A",)],
    )
    lifetimes = values(warehouse.history(), "offer_source_id", "offer_days_total")
    assert lifetimes == [("A", 1), ("B", 3)]


def test_version_left_open_is_matched_after_rollback(warehouse, tmp_path):
    # Deliberately corrupt: the first version is still open, and its surrogate key is out of order.
    adopted = merge_day_by_day([], series("A", 5, 6, 7))
    overrides = [
        {"sk_offer": 8, "row_actv_flg": None},
        {"sk_offer": 2},
        {"sk_offer": 9},
    ]
    adopted = [version | override for version, override in zip(adopted, overrides)]
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    roll_back(warehouse, day("11-02"))
    stage_rows(warehouse, series("A", 0, 0, 5))
    matched_df = merging.match_day(warehouse, day("11-03"))
    assert values(matched_df, "sk_offer", "old_price") == [(8, Decimal(5))]
