"""Tests for per-task memory use and shuffle volume as inputs grow. All offers are synthetic."""

import weakref
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import SparkContext

from flatledger import schemas
from flatledger.operators import history, pages, sightings
from flatledger.operators.skew import HOT_GROUP_ROWS, TASK_ROWS, first_rows
from flatledger.plans import merging
from flatledger.plans.backup import create_backup, restore
from flatledger.queries import all_queries
from flatledger.session import ARROW_BATCH_BYTES
from flatledger.sources.days import SourceDay
from flatledger.sources.tables import INPUT_SCHEMAS
from flatledger.sources.warehouse import Warehouse
from tests.brute_force import merge_day_by_day
from tests.support import (
    RENT_LISTING,
    assert_same_rows,
    card_html,
    day,
    create_df,
    page,
    sighting,
    task_figures,
    values,
    write_parquet,
)
from tests.warehouses import assert_history_matches, stage_rows

QUERIES = all_queries()
DAYS = [f"11-{number:02}" for number in range(1, 21)]
# Ten offers, each seen daily under a new title, and repriced once.
SIGHTINGS = [
    sighting(f"A{offer}", ds, 2000 if ds < "11-10" else 1900, offer_title=ds)
    for offer in range(10)
    for ds in DAYS
]
PAGE_QUERIES = [
    "daily_etl_run",
    "pages_to_snapshot",
    "card_numbers",
    "run_row_counts",
    "card_filter",
    "parse_area",
    "daily_etl_resume",
    "card_advertiser",
    "extract_rejects",
]


@pytest.fixture
def plain_session(spark):
    """Yield the session with Spark's default Arrow batch size."""
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES)
    spark.conf.unset(ARROW_BATCH_BYTES)
    yield spark
    spark.conf.set(ARROW_BATCH_BYTES, original_batch_bytes)


@pytest.fixture
def small_tasks(settings):
    settings({TASK_ROWS: 20})


@pytest.fixture
def two_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)


@pytest.fixture
def ranked(small_tasks, monkeypatch):
    """Record the number of full sighting rows passed to each ``first_rows`` call."""
    row_counts = []

    def first_rows_spy(df, keys, order):
        row_counts.append(df.count())
        return first_rows(df, keys, order)

    monkeypatch.setattr(sightings, "first_rows", first_rows_spy)
    return row_counts


def write_input_tables(directory, **tables):
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def write_staging_file(directory, rows=SIGHTINGS):
    return write_parquet(directory / "staging.parquet", rows, schemas.STAGING)


def test_html_extraction_bounds_live_python_objects(spark, monkeypatch):
    class TrackedResult(str):
        pass

    live_results = weakref.WeakSet()
    live_counts = []
    udfs = []

    def parse(html):
        live_results.add(result := TrackedResult(html))
        live_counts.append(len(live_results))
        return [result]

    monkeypatch.setattr(
        pages.F, "arrow_udf", lambda func, _: lambda _: udfs.append(func)
    )
    pages._extract_from_html(parse, schemas.STRING)
    texts = [str(number) for number in range(1000)]
    assert udfs[0](pa.array(texts, pa.binary())).to_pylist() == [
        [text] for text in texts
    ]
    assert max(live_counts) <= 64
    assert udfs[0](pa.array([], pa.binary())).to_pylist() == []


def test_explicit_arrow_batch_size_is_preserved(plain_session):
    plain_session.conf.set(ARROW_BATCH_BYTES, "32m")
    pages.offer_cards(create_df(plain_session, [page(1, card_html())], schemas.PAGES))
    assert plain_session.conf.get(ARROW_BATCH_BYTES) == "32m"


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_page_queries_default_to_small_arrow_batches(plain_session, tmp_path, name):
    input_dir = write_input_tables(
        tmp_path,
        start_urls=[{"listing_url": RENT_LISTING}],
        crawl_places=[{"slug": "krakow", "is_selected": True, "is_expandable": True}],
        listing_pages=[page(1, card_html(), card_html("B2", params=["2 pokoje"]))],
    )
    assert QUERIES[name](plain_session, input_dir).collect()
    assert plain_session.conf.get(ARROW_BATCH_BYTES) == "8m"


def test_drift_ranks_only_the_last_day_of_each_offer(spark, tmp_path, ranked):
    history_rows = merge_day_by_day([], SIGHTINGS)
    input_dir = write_input_tables(
        tmp_path, staged_offers=SIGHTINGS, offer_history=history_rows
    )
    drift_df = QUERIES["attribute_drift"](spark, input_dir)
    assert values(drift_df, "ds", "title_changed") == [(day("11-20"), True)] * 10
    assert ranked == [10]


@pytest.mark.parametrize("pick", [sightings.first_sightings, sightings.last_sightings])
def test_prefiltering_preserves_selected_sightings(spark, settings, pick):
    edge_cases = [
        sighting("A1", "11-01", 5),
        sighting("A1", "11-20", None),
        sighting(None, "11-01", 5),
        sighting("A2", "11-01", 5) | {"ds": None},
        sighting("undated", "11-01", 5) | {"ds": None},
    ]
    staging_df = create_df(spark, SIGHTINGS + edge_cases + edge_cases, schemas.STAGING)
    expected_df = pick(staging_df)
    settings({TASK_ROWS: 20})
    assert_same_rows(pick(staging_df), expected_df)


def test_rebuild_ranks_first_days_and_sets_bucket_count(
    warehouse, tmp_path, ranked, two_cores
):
    merging.rebuild_history(warehouse.adopt(staging=write_staging_file(tmp_path)))
    assert ranked == [10] and warehouse.ledger().buckets == 4
    assert_history_matches(warehouse, SIGHTINGS)


def test_report_ranks_only_the_first_day_of_each_offer(spark, tmp_path, ranked):
    report_df = QUERIES["staging_to_report"](
        spark, write_input_tables(tmp_path, staged_offers=SIGHTINGS)
    )
    assert values(report_df, "city", "no_offers", "avg_price") == [
        ("warszawa", 10, 1900)
    ]
    assert ranked == [10]


def test_prefiltering_preserves_surrogate_keys(spark, tmp_path, ranked, settings):
    input_dir = write_input_tables(tmp_path, staged_offers=SIGHTINGS)
    prefiltered_df = QUERIES["surrogate_keys"](spark, input_dir)
    settings({TASK_ROWS: len(SIGHTINGS)})
    assert_same_rows(prefiltered_df, QUERIES["surrogate_keys"](spark, input_dir))
    assert ranked == [10, len(SIGHTINGS)]


def test_unchanged_adopted_history_is_read_without_a_shuffle(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    adopted = merge_day_by_day([], SIGHTINGS)
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    with task_figures(spark) as metrics:
        assert_same_rows(warehouse.history(), adopted)
    assert metrics["shuffled"] == 0


def test_adopted_staging_is_restored_without_a_shuffle(spark, warehouse, tmp_path):
    first_row = sighting("B", "11-01", 7)
    second_row = sighting("C", "11-02", 8)
    stage_rows(warehouse.adopt(staging=write_staging_file(tmp_path)), [first_row])
    backup = create_backup(warehouse, str(tmp_path / "backups"))
    with task_figures(spark) as metrics:
        restored = restore(backup, Warehouse(spark, str(tmp_path / "restored")))
    assert metrics["shuffled"] < 10
    assert_same_rows(restored.staging(), warehouse.staging())
    assert_same_rows(restored.loaded_rows(), [first_row])

    stage_rows(restored, [second_row])
    later_rows = [row for row in SIGHTINGS if row["ds"] > second_row["ds"]]
    assert_same_rows(restored.staging(), [first_row, second_row, *later_rows])


def test_dedup_bounds_partition_size_and_preaggregates_hot_keys(
    spark, tmp_path, settings
):
    settings({TASK_ROWS: 20, HOT_GROUP_ROWS: 50})
    regular_rows = [sighting(f"A{offer}", "11-01", 5) for offer in range(300)]
    hot_key_rows = [
        sighting("promoted", "11-01", 5),
        sighting(None, "11-01", None, area=float("nan")),
    ]
    input_dir = write_input_tables(
        tmp_path, staged_offers=regular_rows + regular_rows[:20] + hot_key_rows * 150
    )
    deduplicated_df = QUERIES["dedup_exact"](spark, input_dir)
    partition_sizes = Counter(
        values(deduplicated_df.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert max(partition_sizes.values()) <= 20
    assert_same_rows(deduplicated_df, regular_rows + hot_key_rows)

    with task_figures(spark) as metrics:
        duplicates_df = spark.read.parquet(
            write_staging_file(tmp_path, hot_key_rows * 150)
        )
        assert_same_rows(sightings.deduplicate_sightings(duplicates_df), hot_key_rows)
    assert metrics["shuffled"] < 20


def test_snapshots_are_deduplicated_in_small_partitions(
    spark, tmp_path, small_tasks, monkeypatch
):
    rows = [sighting(f"A{offer}", "11-01", 5) for offer in range(150)]
    partition_counts = []
    original_save = Warehouse.save_snapshots

    def save_snapshots_spy(warehouse, offers, trial):
        partition_counts.append(offers.rdd.getNumPartitions())
        return original_save(warehouse, offers, trial)

    monkeypatch.setattr(Warehouse, "save_snapshots", save_snapshots_spy)
    written_df = QUERIES["snapshot_write"](
        spark, write_input_tables(tmp_path, staged_offers=rows * 2)
    )
    assert_same_rows(written_df.drop("file_name"), rows)
    assert partition_counts[0] >= 15


def test_adopted_history_bucket_count_accounts_for_backlog(
    warehouse, tmp_path, ranked, two_cores
):
    adopted = merge_day_by_day(
        [], [sighting("A1", "10-01", 2100), sighting("gone", "10-01", 5)]
    )
    history_path = write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    with warehouse.adopt(
        write_staging_file(tmp_path), history_path
    ).transaction() as txn:
        txn.log_staged(SourceDay("demo", day(ds)) for ds in DAYS)
    merging.merge_pending(warehouse)
    assert ranked == [10] and warehouse.ledger().buckets == 4
    assert_history_matches(warehouse, SIGHTINGS, adopted)


def test_only_first_merged_batch_sets_bucket_count(
    warehouse, tmp_path, settings, two_cores
):
    settings({TASK_ROWS: 5})
    warehouse.adopt(staging=write_staging_file(tmp_path))
    for days in (DAYS[:6], DAYS[6:]):
        merging.merge_out_of_order(
            warehouse, [SourceDay("demo", day(ds)) for ds in days]
        )
        assert warehouse.ledger().buckets == 4
    assert_history_matches(warehouse, SIGHTINGS)


def test_change_feed_shuffles_only_repriced_adopted_versions(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    initial_rows = [
        sighting(f"A{offer}", "10-01", 5, offer_title=f"T{offer}")
        for offer in range(300)
    ]
    adopted = merge_day_by_day([], initial_rows)
    warehouse.adopt(
        history=write_parquet(tmp_path / "history.parquet", adopted, schemas.HISTORY)
    )
    stage_rows(warehouse, [sighting("A7", "11-01", 4)])
    merging.merge_pending(warehouse)
    with task_figures(spark) as metrics:
        changes = values(warehouse.ledger().changes(), "change", "offer_title")
    assert changes == [("close", None), ("open", "T7")] and metrics["shuffled"] < 20


def test_report_price_aggregation_partitions_scale_with_staging_size(
    spark, tmp_path, small_tasks, two_cores, monkeypatch
):
    original_winning_days = history._winning_days
    partition_counts = []

    def winning_days_spy(df, buckets):
        series_df = original_winning_days(df, buckets)
        partition_counts.append(series_df.rdd.getNumPartitions())
        return series_df

    monkeypatch.setattr(history, "_winning_days", winning_days_spy)
    for num_offers in (10, 30):
        rows = [
            sighting(f"A{offer}", ds, 2000)
            for offer in range(num_offers)
            for ds in DAYS
        ]
        input_dir = write_input_tables(tmp_path / str(num_offers), staged_offers=rows)
        report_df = QUERIES["staging_to_report"](spark, input_dir)
        assert values(report_df, "no_offers", "avg_price") == [(num_offers, 2000)]
    assert partition_counts == [10, 30]


@pytest.mark.parametrize("buckets", [None, 3])
def test_repartitioning_preserves_price_series(spark, tmp_path, settings, buckets):
    conflicting_rows = [
        sighting(offer, ds, price, source)
        for offer in ("A1", "promoted", None)
        for ds, price in (("11-01", None), ("11-01", 7), ("11-01", 5), ("11-21", None))
        for source in ("demo", "other")
    ]
    hot_key_rows = [sighting("promoted", "11-02", price) for price in range(1, 1001)]
    null_date_rows = [sighting("A2", "11-01", 5) | {"ds": None}]
    staging_df = spark.read.parquet(
        write_staging_file(
            tmp_path, SIGHTINGS + (conflicting_rows + null_date_rows) * 2 + hot_key_rows
        )
    )
    expected = history._winning_days(staging_df, buckets).collect()
    settings({TASK_ROWS: 20, HOT_GROUP_ROWS: 50})
    with task_figures(spark) as metrics:
        assert sorted(history._winning_days(staging_df, buckets).collect()) == sorted(
            expected
        )
    assert metrics["shuffled"] < 300


def test_short_lived_offers_get_surrogate_keys_in_small_partitions(
    spark, tmp_path, settings, monkeypatch
):
    rows = [sighting(f"A{offer}", "11-01", 5) for offer in range(300)]
    hot_key_rows = [sighting("promoted", "11-01", price) for price in range(1, 301)]
    input_dir = write_input_tables(tmp_path, staged_offers=rows + hot_key_rows)
    max_partition_sizes = []
    expected_df = QUERIES["surrogate_keys"](spark, input_dir)

    def first_rows_spy(df, keys, order):
        max_partition_sizes.append(max(df.rdd.glom().map(len).collect()))
        return first_rows(df, keys, order)

    monkeypatch.setattr(sightings, "first_rows", first_rows_spy)
    settings({TASK_ROWS: 60, HOT_GROUP_ROWS: 50})
    assert_same_rows(QUERIES["surrogate_keys"](spark, input_dir), expected_df)
    assert max_partition_sizes[-1] <= 60


@pytest.mark.parametrize("pick", [sightings.first_sightings, sightings.last_sightings])
def test_repartitioning_short_lived_offers_preserves_selected_sightings(
    spark, settings, pick
):
    short_lived_rows = [
        sighting(f"A{offer}", ds, 5) for offer in range(100) for ds in DAYS[:2]
    ]
    hot_key_rows = [
        sighting("promoted", ds, price) for ds in DAYS for price in (7, None, 5)
    ]
    edge_cases = [sighting(None, "11-01", 5), sighting("A2", "11-01", 4) | {"ds": None}]
    staging_df = create_df(
        spark, short_lived_rows + (hot_key_rows + edge_cases) * 2, schemas.STAGING
    )
    expected_df = pick(staging_df)
    settings({TASK_ROWS: 40, HOT_GROUP_ROWS: 50})
    assert_same_rows(pick(staging_df), expected_df)


@pytest.mark.parametrize("offer", ["promoted", None])
def test_differing_rows_of_a_hot_key_are_deduplicated_in_small_partitions(
    spark, tmp_path, settings, monkeypatch, offer
):
    settings({TASK_ROWS: 60, HOT_GROUP_ROWS: 50})
    rows = [sighting(offer, "11-01", price) for price in range(1, 301)]
    partition_sizes = []
    original_save = Warehouse.save_snapshots

    def save_snapshots_spy(warehouse, offers, trial):
        partition_sizes.extend(offers.rdd.glom().map(len).collect())
        return original_save(warehouse, offers, trial)

    monkeypatch.setattr(Warehouse, "save_snapshots", save_snapshots_spy)
    input_dir = write_input_tables(tmp_path, staged_offers=rows * 2 + rows[:1] * 100)
    assert_same_rows(
        QUERIES["snapshot_write"](spark, input_dir).drop("file_name"), rows
    )
    assert max(partition_sizes) <= 60
