"""Check that streams produce the same tables regardless of batching, crashes and restarts.

Each stream is restarted for every input batch. To simulate application crashes, one batch
fails before its commit, and another fails after its commit and is replayed.
Streams must not keep state in Spark or accumulate per-batch data in the checkpoint directory.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from flatledger.plans.merging import repair_late_days
from flatledger.queries import load_sql
from flatledger.sources.files import Folder
from flatledger.sources.snapshots import write_lines
from flatledger.sources.tables import (
    INPUT_SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
from flatledger.sources.warehouse import BAD_LINES, REJECTED_CARDS, ROWS_WITHOUT_ID
from flatledger.streaming import announcements, landing, market, offers, pages
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    load_rows,
    run_sql,
    sighting,
    values,
    without,
    write_parquet,
)

NUM_BATCHES = 3


@pytest.fixture
def stated(awkward_dir):
    return lambda name: run_sql(awkward_dir, load_sql(name)).to_pylist()


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Call ``add_batch(batch_id)`` and run ``start_query()`` for each batch, injecting crashes."""
    original_publish = Folder.publish_text

    def fail_before_commit(*_):
        raise ConnectionError("staged crash")

    def fail_after_commit(*args):
        original_publish(*args)
        fail_before_commit()

    def run(add_batch, start_query):
        for batch_id, crash in enumerate([None, fail_after_commit, fail_before_commit]):
            add_batch(batch_id)
            if crash:
                # Once a stream has started, it must not need scratch folders.
                monkeypatch.setattr(Folder, "make_temporary", None)
                with monkeypatch.context() as patch:
                    patch.setattr(Folder, "publish_text", crash)
                    with pytest.raises(StreamingQueryException, match="staged crash"):
                        start_query().awaitTermination()
            query = start_query()
            query.awaitTermination()
            assert not any(
                progress["stateOperators"] for progress in query.recentProgress
            )

    return run


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, run_with_crashes):
    """Stream a table to ``start_query(stream)``: the tracker in arrival order, others randomly."""

    def run(name, start_query):
        rows = load_rows(awkward_dir, name)
        random.Random(0).shuffle(rows)
        offsets = [0, len(rows) // 5, len(rows) // 2, len(rows)]
        if name == "etl_tracker":
            rows.sort(
                key=lambda row: (row["stg_load_ts"] or dt.datetime.max, row["ds"])
            )

        def add_batch(batch_id):
            path = tmp_path / f"{name}.parquet" / f"{batch_id}.parquet"
            write_parquet(
                path,
                rows[offsets[batch_id] : offsets[batch_id + 1]],
                INPUT_SCHEMAS[name],
            )

        run_with_crashes(
            add_batch, lambda: start_query(stream_table(spark, str(tmp_path), name))
        )

    return run


def test_history_merge_and_late_day_repair(replay, warehouse, awkward_dir, stated):
    warehouse.adopt(staging=table_path(awkward_dir, "staged_offers"))
    replay("etl_tracker", lambda df: announcements.merge_announced_days(df, warehouse))

    history = warehouse.history().selectExpr(
        "* EXCEPT (price_end)", "string(price_end) price_end"
    )
    assert_same_rows(
        history.drop("sk_offer"), without(stated("stream_history"), "sk_offer")
    )
    keys_by_offer = defaultdict(list)
    for offer_id, _, key in values(
        history, "offer_source_id", "price_start", "sk_offer"
    ):
        keys_by_offer[offer_id].append(key)
    assert all(keys == sorted(keys) for keys in keys_by_offer.values())
    assert history.select("sk_offer").distinct().count() == history.count()

    arrivals = stated("first_arrivals")
    on_time_days = {
        (r["source"], r["ds"]) for r in arrivals if r["ds"] > r["high_water_mark"]
    }
    null_id_rows = [
        row
        for row in load_rows(awkward_dir, "staged_offers")
        if row["offer_source_id"] is None
    ]
    assert_same_rows(
        warehouse.read(ROWS_WITHOUT_ID),
        [r for r in null_id_rows if (r["source"], r["ds"]) in on_time_days],
    )
    assert_same_rows(repair_late_days(warehouse), stated("late_day_repair"))


def test_late_days(replay, warehouse, awkward_dir, stated):
    warehouse.adopt(staging=table_path(awkward_dir, "staged_offers"))
    replay("etl_tracker", lambda df: announcements.record_late_days(df, warehouse))
    assert_same_rows(
        warehouse.read(announcements.LATE_DAYS), stated("stream_late_days")
    )


def test_price_alerts(replay, warehouse, stated):
    replay("staged_offers", lambda df: offers.track_price_drops(df, warehouse))
    assert_same_rows(
        offers.read_findings(warehouse, offers.PRICE_ALERTS),
        stated("stream_price_alerts"),
    )


def test_running_stream_emits_alert_and_retracts_it_on_late_data(
    spark, warehouse, tmp_path
):
    def process_batch(name, *rows):
        write_parquet(tmp_path / name, rows, INPUT_SCHEMAS["staged_offers"])
        (tmp_path / name).rename(tmp_path / "staged_offers.parquet" / name)
        query.processAllAvailable()
        return values(
            offers.read_findings(warehouse, offers.PRICE_ALERTS), "ds", "new_price"
        )

    (tmp_path / "staged_offers.parquet").mkdir()
    sightings = stream_table(spark, str(tmp_path), "staged_offers")
    query = offers.track_price_drops(sightings, warehouse, every="1 second")
    try:
        price_drop_rows = sighting("A", "11-01", 100), sighting("A", "11-03", 95)
        assert process_batch("first", *price_drop_rows) == [(day("11-03"), 95)]
        assert process_batch("late", sighting("A", "11-02", 97)) == []
    finally:
        query.stop()


def test_spells(replay, warehouse, stated):
    replay("staged_offers", lambda df: offers.track_spells(df, warehouse))
    assert_same_rows(
        offers.read_findings(warehouse, offers.SPELLS), stated("stream_offer_spells")
    )


def test_weekly_market(replay, warehouse, stated):
    replay("staged_offers", lambda df: market.track_weekly_market(df, warehouse))
    assert_same_rows(
        warehouse.read(market.WEEKLY_MARKET), stated("stream_weekly_market")
    )


def test_bargains(spark, replay, warehouse, awkward_dir, stated, as_if_huge):
    history = read_table(spark, awkward_dir, "offer_history")
    replay("staged_offers", lambda df: market.flag_bargains(df, history, warehouse))
    assert_same_rows(warehouse.read(market.BARGAINS), stated("stream_bargains"))


def test_offer_extraction(replay, warehouse, awkward_dir):
    replay("listing_pages", lambda df: pages.start_offer_extraction(df, warehouse))

    page_rows = load_rows(awkward_dir, "listing_pages")
    rejected_cards = [
        card for card in brute_force.parse_cards(page_rows) if card["reason"]
    ]
    columns = ("page_id", "card_no", "reason")
    assert_same_rows(
        warehouse.read(pages.EXTRACTED_OFFERS),
        brute_force.extract_distinct_offers(page_rows),
    )
    assert values(warehouse.read(REJECTED_CARDS), *columns) == values(
        rejected_cards, *columns
    )


def test_landing_files(
    spark, run_with_crashes, warehouse, awkward_dir, tmp_path, stated
):
    write_lines(
        read_table(spark, awkward_dir, "snapshot_lines"),
        Folder(spark, tmp_path / "outbox"),
    )
    files = sorted((tmp_path / "outbox").glob("[!._]*"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def add_batch(batch_id):
        for file in files[batch_id::NUM_BATCHES]:
            file.rename(inbox / file.name)

    warehouse.adopt(tracker=table_path(awkward_dir, "etl_tracker"))
    run_with_crashes(
        add_batch, lambda: landing.stage_landing_files(str(inbox), warehouse)
    )

    outcomes = stated("stream_stage_load")
    failed_loads = [row for row in outcomes if row["outcome"] == "failed"]
    assert_same_rows(landing.build_landing_report(warehouse), outcomes)
    assert_same_rows(warehouse.staging(), stated("stage_load"))
    assert set(values(warehouse.read(BAD_LINES), "file_name")) == set(
        values(failed_loads, "file_name")
    )
