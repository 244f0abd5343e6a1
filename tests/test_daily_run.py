"""End-to-end tests of the daily load: reruns, late-arriving data, failures, repairs and purges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark import TaskContext

from flatledger import schemas
from flatledger.operators.audit import audit_history
from flatledger.operators.records import UnknownFieldError
from flatledger.operators.tracker import aggregate_tracker, load_status
from flatledger.plans import merging
from flatledger.plans.daily import (
    ROW_COUNT_COLUMNS,
    RunReport,
    run_day,
    run_outstanding,
)
from flatledger.plans.snapshots import take_snapshots
from flatledger.plans.staging import purge_staging, stage_snapshots
from flatledger.queries import load_sql
from flatledger.queries.loading.steps import load_tracker
from flatledger.sources import warehouse as tables
from flatledger.sources.days import SourceDay
from flatledger.sources.files import Folder
from flatledger.sources.offers import JsonFeed, ProducedOffers, RecordTable, StoredPages
from tests.support import (
    RENT_LISTING,
    assert_same_rows,
    card_html,
    day,
    create_df,
    page,
    run_sql,
    sighting,
    values,
    write_parquet,
)
from tests.warehouses import assert_history_matches, get_history_paths, stage_rows

EMPTY_REPORT = RunReport([], [], [], [])
NOV_2 = SourceDay("demo", day("11-02"))
NOV_3 = SourceDay("demo", day("11-03"))


def make_priced_card(offer_id, price):
    return card_html(offer_id, params=("2 pokoje", f"{price} zł", "40 m²"))


def make_stored_pages(spark, **options):
    pages = [
        page(
            1,
            make_priced_card("A", 2000),
            make_priced_card("", 1),
            card_html("bad", footer=()),
            count=2,
        ),
        page(2, make_priced_card("A", 2000), make_priced_card("B", 900), idx=2),
        page(3, make_priced_card("A", 1900), ds="11-03"),
        page(4, card_html("bad", footer=()), ds="11-03", source="empty"),
    ]
    place = {"slug": "krakow", "is_selected": True, "is_expandable": False}
    return StoredPages(
        create_df(spark, [{"listing_url": RENT_LISTING}], schemas.START_URLS),
        create_df(spark, [place], schemas.PLACES),
        create_df(spark, pages, schemas.PAGES),
        **options,
    )


def records(spark, rows):
    return RecordTable("demo", create_df(spark, rows, schemas.STAGING).drop("source"))


def get_day_states(warehouse):
    status = load_status(warehouse.tracker(), warehouse.staging())
    return [state for _, state in values(status, "ds", "state")]


def test_loads_pages_into_history_incrementally(spark, warehouse):
    crawl = make_stored_pages(spark)
    assert run_day(warehouse, [crawl], NOV_2.ds) == RunReport(
        [NOV_2], [NOV_2], [], [NOV_2]
    )
    assert run_day(warehouse, [crawl], NOV_2.ds) == EMPTY_REPORT
    assert run_day(warehouse, [crawl], NOV_3.ds).merged == [NOV_3]
    assert run_outstanding(warehouse, [crawl]) == EMPTY_REPORT

    assert values(warehouse.history(), "offer_source_id", "price", "row_actv_flg") == [
        ("A", 1900, True),
        ("A", 2000, False),
        ("B", 900, True),
    ]
    assert values(warehouse.read(tables.REJECTED_CARDS), "page_id") == [(1,), (4,)]
    assert values(warehouse.read(tables.ROWS_WITHOUT_ID), "price") == [(1,)]
    logged = aggregate_tracker(warehouse.tracker()).filter(
        "dwh_loaded AND dwh_load_ts > stg_load_ts"
    )
    assert values(logged, "table_name", "ds") == [
        ("stg_demo", NOV_2.ds),
        ("stg_demo", NOV_3.ds),
    ]


def test_trial_snapshot_reports_row_count_and_can_be_replaced(spark, warehouse):
    assert take_snapshots(
        warehouse, make_stored_pages(spark, page_limit=1), NOV_2.ds
    ) == {NOV_2: 2}
    assert take_snapshots(warehouse, make_stored_pages(spark), NOV_2.ds) == {NOV_2: 3}
    assert warehouse.snapshot_rows().count() == 3


def test_daily_run_never_loads_trial_snapshot(spark, warehouse):
    trial = make_stored_pages(spark, page_limit=1)
    take_snapshots(warehouse, trial, NOV_2.ds)
    assert run_day(warehouse, [], NOV_2.ds) == EMPTY_REPORT
    with pytest.raises(ValueError, match="trial"):
        run_day(warehouse, [trial], NOV_2.ds)

    report = run_day(warehouse, [make_stored_pages(spark)], NOV_2.ds)
    assert values(warehouse.history(), "offer_source_id") == [("A",), ("B",)]
    assert warehouse.snapshot_paths(trial=True) == {}
    assert run_outstanding(warehouse, []).row_counts().isEmpty()
    assert values(report.row_counts(), "ds", *ROW_COUNT_COLUMNS) == [
        (NOV_2.ds, 3, 3, 3, 1, 0, 2, 0, 0, 0)
    ]


def test_row_counts_reconcile_with_merged_rows(warehouse):
    prices = {"A": [5, None, 5, 4], "B": [None, 3], None: [1]}
    rows = [
        sighting(offer_id, f"11-0{day_of_month}", price)
        for offer_id, daily_prices in prices.items()
        for day_of_month, price in enumerate(daily_prices, 1)
    ]
    stage_rows(warehouse, [*rows, rows[0], sighting("A", "11-04", 3, source="other")])
    counts = run_outstanding(warehouse, []).row_counts()
    assert counts.inputFiles() == []
    assert values(counts, "source", "ds", *ROW_COUNT_COLUMNS[2:]) == [
        ("demo", day("11-01"), 4, 1, 1, 2, 0, 0, 0),
        ("demo", day("11-02"), 2, 0, 0, 0, 0, 0, 2),
        ("demo", day("11-03"), 1, 0, 0, 0, 1, 0, 0),
        ("demo", day("11-04"), 1, 0, 1, 0, 0, 0, 0),
        ("other", day("11-04"), 1, 0, 0, 0, 0, 1, 0),
    ]


def test_merges_and_repairs_preserve_existing_history_paths(warehouse):
    old = [
        sighting("gone", "03-01", 9),
        sighting("gone", "04-01", 8),
        sighting("back", "05-01", 7),
    ]
    recent = [sighting("back", "11-02", 6), sighting("back", "11-04", 6)]
    late = [sighting("back", "11-03", 5)]
    stage_rows(warehouse, old)
    merging.merge_pending(warehouse)

    for rows, merge in (
        (recent, merging.merge_pending),
        (late, merging.repair_late_days),
    ):
        paths_before = get_history_paths(warehouse)
        stage_rows(warehouse, rows)
        merge(warehouse)
        assert paths_before < get_history_paths(warehouse)
    assert_history_matches(warehouse, old + recent + late)
    assert (warehouse.ledger().greatest_key,) == values(
        warehouse.history(), "sk_offer"
    )[-1]


def test_run_date_defaults_to_today_and_missing_fields_are_null(spark, warehouse):
    rows = [sighting("A", str(dt.date.today()), 1), sighting("B", "11-02", 1)]
    source = RecordTable(
        "demo", create_df(spark, rows, schemas.STAGING).select("offer_source_id", "ds")
    )
    run_day(warehouse, [source])
    assert values(warehouse.history(), "offer_source_id", "price") == [("A", None)]


def test_unknown_field_raises_and_writes_no_snapshot(spark, warehouse):
    df = create_df(spark, [sighting("A", "11-02", 1)], schemas.STAGING).selectExpr(
        "*", "3 AS floor"
    )
    with pytest.raises(UnknownFieldError):
        run_outstanding(warehouse, [RecordTable("demo", df)])
    assert warehouse.snapshot_paths() == {}


def test_rejected_batch_is_reported_once_and_does_not_block_later_days(
    spark, warehouse
):
    payloads = {
        NOV_2.ds: '{"offer_source_id": "A", "price": "do negocjacji"}',
        NOV_3.ds: '{"offer_source_id": "A", "price": "900"}',
    }
    rows = [
        {"source": "demo", "ds": ds, "payload": payload}
        for ds, payload in payloads.items()
    ]
    feed = JsonFeed(create_df(spark, rows, schemas.FEED_RECORDS))
    assert run_outstanding(warehouse, [feed]).merged == [NOV_3]
    assert run_outstanding(warehouse, [feed]) == EMPTY_REPORT
    assert values(warehouse.read(tables.REJECTED_BATCHES), "ds", "reason") == [
        (NOV_2.ds, "bad_price")
    ]
    assert get_day_states(warehouse) == ["merged"]


def test_producer_runs_on_executors_and_output_is_validated_and_merged(
    spark, warehouse
):
    def read_export(export):
        assert TaskContext.get() is not None
        for line in export.body.splitlines():
            yield dict(pair.split("=") for pair in line.split())

    # Synthetic exports: two valid days, one day per batch rejection reason, and an empty day.
    bodies = {
        "11-01": "offer_source_id=A price=900.005\noffer_source_id=B price=",
        "11-02": "offer_source_id=A floor=3",
        "11-03": "offer_source_id=A price=1\noffer_source_id=B",
        "11-04": "offer_source_id=A price=cheap",
        "11-05": "offer_source_id=A price=1\ncut off",
        "11-06": "offer_source_id=A price=800",
        "11-07": "",
    }
    rows = [
        {"source": "agency", "ds": day(ds), "body": body} for ds, body in bodies.items()
    ]
    schema = schemas.build_schema(
        source=schemas.STRING, ds=schemas.DATE, body=schemas.STRING
    )
    source = ProducedOffers(create_df(spark, rows, schema), read_export)

    assert [
        source_day.ds.day for source_day in run_outstanding(warehouse, [source]).merged
    ] == [1, 6]
    assert values(warehouse.history(), "offer_source_id", "price") == [
        ("A", 800),
        ("A", Decimal("900.01")),
        ("B", None),
    ]
    reasons = [
        reason
        for _, reason in values(warehouse.read(tables.REJECTED_BATCHES), "ds", "reason")
    ]
    assert reasons == ["unknown_field", "multiple_schemas", "bad_price", "malformed"]


def test_tracker_compaction_preserves_load_status(spark, warehouse, tmp_path):
    existing_entries = [
        {"table_name": "offers", "ds": day("01-01"), "dwh_loaded": True},
        {"table_name": "stg_demo", "ds": day("01-01"), "stg_loaded": False},
    ]
    warehouse.adopt(
        tracker=write_parquet(
            tmp_path / "tracker.parquet", existing_entries, schemas.TRACKER
        )
    )
    steps = [(9, "stg_loaded", "stg_load_ts"), (10, "dwh_loaded", "dwh_load_ts")]
    entries = [
        {
            "table_name": "stg_demo",
            "ds": day("08-01") + dt.timedelta(day_offset),
            flag_col: True,
        }
        | {timestamp_col: dt.datetime(2020, 8, 1, hour) + dt.timedelta(day_offset)}
        for day_offset in range(1, 101)
        for hour, flag_col, timestamp_col in steps
        if hour == 9 or day_offset % 4
    ]
    for entry in entries:
        with warehouse.transaction() as txn:
            txn.log(create_df(spark, [entry], schemas.TRACKER))
        assert len(warehouse.tracker().inputFiles()) <= tables.MAX_TRACKER_PARTS

    full_log = create_df(spark, existing_entries + entries, schemas.TRACKER)
    staging = warehouse.staging()
    assert_same_rows(
        load_status(warehouse.tracker(), staging), load_status(full_log, staging)
    )
    assert warehouse.tracker().filter("table_name = 'offers'").count() == 1


def test_retries_recover_from_failure_before_each_commit(spark, warehouse, monkeypatch):
    rows = [
        sighting("A", "11-02", 5),
        sighting("A", "11-03", 4),
        sighting(None, "11-03", 1),
    ]
    source = records(spark, rows)
    run_day(warehouse, [source], NOV_2.ds)
    original_publish = Folder.publish_text
    attempted = set()

    def fail_on_first_attempt(folder, name, text):
        if name not in attempted:
            attempted.add(name)
            raise ConnectionError
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", fail_on_first_attempt)
    for expected_states in (["merged"], ["merged"], ["merged", "pending"]):
        with pytest.raises(ConnectionError):
            run_day(warehouse, [source], NOV_3.ds)
        assert get_day_states(warehouse) == expected_states
        assert_history_matches(warehouse, rows[:1])

    assert run_day(warehouse, [source], NOV_3.ds) == RunReport([], [], [], [NOV_3])
    assert_history_matches(warehouse, rows)
    assert_same_rows(warehouse.staging(), rows)
    assert warehouse.read(tables.ROWS_WITHOUT_ID).count() == 1


def test_failed_snapshot_is_staged_only_after_file_is_corrected(
    spark, warehouse, tmp_path
):
    existing_rows = [
        sighting("half-loaded", "11-02", 1),
        sighting("other day", "11-01", 1),
    ]
    warehouse.adopt(
        staging=write_parquet(
            tmp_path / "staging.parquet", existing_rows, schemas.STAGING
        )
    )
    snapshot_path = tmp_path / NOV_2.file_name
    valid_line = b"2020-11-02,demo,A,,,,,,,,,,2,900,40,\r\n"
    snapshot_path.write_bytes(valid_line + valid_line.replace(b",2,", b",dwa,"))
    warehouse.adopt_snapshots(str(tmp_path))

    source = records(spark, existing_rows[:1])
    assert run_outstanding(warehouse, [source]) == RunReport([], [], [NOV_2], [])
    assert stage_snapshots(warehouse).failed == [NOV_2]
    assert values(warehouse.read(tables.BAD_LINES), "problem") == [("no_rooms",)]
    assert warehouse.tracker().isEmpty()

    snapshot_path.write_bytes(valid_line * 2)
    assert stage_snapshots(warehouse).loaded == {NOV_2: 2}
    assert stage_snapshots(warehouse).loaded == {}
    assert values(warehouse.staging(), "offer_source_id") == [
        ("A",),
        ("A",),
        ("other day",),
    ]
    assert warehouse.read(tables.BAD_LINES).isEmpty()


def test_incremental_backfill_does_not_rewrite_closed_versions(warehouse):
    rows = [
        sighting("A", f"11-0{day_of_month}", price)
        for day_of_month, price in enumerate([5, 4, 4, 3], 1)
    ]
    stage_rows(warehouse, rows)
    merging.merge_pending(warehouse, through=NOV_2.ds)
    assert get_day_states(warehouse) == ["merged", "merged", "pending", "pending"]
    paths_before = get_history_paths(warehouse)

    merging.merge_pending(warehouse)
    assert_history_matches(warehouse, rows)
    assert paths_before < get_history_paths(warehouse)


def test_late_arriving_day_is_merged_only_by_repair(warehouse):
    on_time = [
        sighting(offer_id, ds, 5)
        for offer_id in "AB"
        for ds in ("11-01", "11-02", "11-04", "11-05")
    ]
    late = [
        sighting("A", "11-03", 4),
        sighting("B", "11-03", 5),
        sighting("C", "11-03", 5),
    ]
    for rows in (on_time, late):
        stage_rows(warehouse, rows)
        merging.merge_pending(warehouse)
    assert get_day_states(warehouse)[2] == "late"
    assert_history_matches(warehouse, on_time)
    keys_before = values(
        warehouse.history(), "sk_offer", "offer_source_id", "price_start"
    )

    changes = merging.repair_late_days(warehouse)
    assert values(
        changes, "offer_source_id", "price_start", "change", "new_last_seen"
    ) == [
        ("A", day("11-01"), "changed", day("11-02")),
        ("A", day("11-03"), "added", day("11-03")),
        ("A", day("11-04"), "added", day("11-05")),
        ("C", day("11-03"), "added", day("11-03")),
    ]
    assert_history_matches(warehouse, on_time + late)
    assert (
        values(warehouse.history(), "sk_offer", "offer_source_id", "price_start")[:2]
        == keys_before
    )
    assert set(get_day_states(warehouse)) == {"merged"}

    commit_before = warehouse.commit_number
    assert merging.repair_late_days(warehouse).isEmpty()
    assert warehouse.commit_number == commit_before


def test_purge_preserves_unmerged_days_and_history(warehouse):
    prices = {"11-01": 9, "11-02": 8, "11-04": 8, "11-09": 7}
    rows = [sighting("A", *day_price) for day_price in prices.items()]
    late = [sighting("A", "11-03", 6)]
    stage_rows(warehouse, rows)
    merging.merge_pending(warehouse)
    stage_rows(warehouse, late)

    purged = values(purge_staging(warehouse), "ds", "rows_before", "rows_after")
    assert [counts for _, *counts in purged] == [[1, 0], [1, 0], [1, 1], [1, 0], [1, 1]]
    assert values(purge_staging(warehouse), "rows_before", "rows_after") == [(1, 1)] * 2
    assert sum("/staging/" in path for path in warehouse.unused_paths()) == 3
    with pytest.raises(merging.IncompleteStagingError):
        merging.rebuild_history(warehouse)

    merging.repair_late_days(warehouse)
    assert_history_matches(warehouse, rows + late)
    assert audit_history(warehouse.history()).isEmpty()


def test_rebuild_replaces_history_and_quarantine(warehouse):
    rows = [
        sighting("A", "11-03", 5),
        sighting("A", "11-04", 4),
        sighting(None, "11-03", 1),
    ]
    late = [sighting("A", "11-02", 5, city="gdańsk")]
    stage_rows(warehouse, rows)
    merging.merge_pending(warehouse)
    stage_rows(warehouse, late)
    merging.rebuild_history(warehouse)

    assert_history_matches(warehouse, rows + late)
    assert set(get_day_states(warehouse)) == {"merged"}
    assert warehouse.read(tables.ROWS_WITHOUT_ID).count() == 1


def test_tracker_records_exactly_the_loaded_days(spark, data_dir):
    staged_sql = f"SELECT source, ds FROM ({load_sql('logged_days')}) WHERE staged"
    loaded_sql = f"SELECT source, ds FROM ({load_sql('stage_load')})"
    expected = run_sql(
        data_dir,
        f"SELECT 'stg_' || source table_name, ds FROM ({staged_sql} UNION {loaded_sql})",
    )
    logged = (
        load_tracker(spark, data_dir).filter("stg_loaded").select("table_name", "ds")
    )
    assert_same_rows(logged, expected.to_pylist())
