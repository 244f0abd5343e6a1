"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from flatledger.operators import listings
from flatledger.operators.key_filter import bloom_filter_rows
from flatledger.queries import all_queries, inputs
from tests.support import values

QUERIES = all_queries()
ANALYTICAL_QUERIES = """
    monthly_price_report staging_to_report calendar_price_report current_offers market_as_of
    price_changes history_audit history_reconcile attribute_drift price_trend rental_yield
    location_price_rollup advertiser_share daily_inventory time_on_market offer_survival
    top_price_drops comparable_offers duplicate_offers rent_forecast batch_counts staging_profile
    sample_offers snapshot_diff dedup_by_key load_status snapshot_catalog snapshot_read
    schema_check conform_records page_fanout approx_distinct_offers approx_heavy_hitters
    surrogate_keys scd2_open
""".split()


@pytest.fixture
def plan(spark, data_dir, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(name):
        QUERIES[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def write_plans(spark, data_dir, settings, capsys, monkeypatch):
    """Capture the plan of every DataFrame a query writes, with automatic broadcasts disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = []

    def capture_plan(write):
        def wrapper(writer, *args, **kwargs):
            writer._df.explain("formatted")
            plans.append(capsys.readouterr().out)
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plan(getattr(DataFrameWriter, method))
        )

    def run(name):
        QUERIES[name](spark, data_dir)
        return plans

    return run


def test_html_is_never_shuffled(write_plans, as_if_huge, monkeypatch):
    # Simulate an input with many splits, which is read without repartitioning.
    monkeypatch.setattr(inputs, "use_all_cores", lambda scan, key: scan)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", "".join(write_plans("pages_to_snapshot"))
    )
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


def test_unmatched_pages_are_filtered_before_python_parsing_without_broadcast(
    spark, data_dir, as_if_huge, monkeypatch
):
    pages = inputs.pages(spark, data_dir)
    parser_inputs = []
    counts = listings.get_page_counts(pages).where("xxhash64(listing_url) % 3 = 0")
    monkeypatch.setattr(
        listings, "parse_cards", lambda df, site: parser_inputs.append(df) or df
    )
    listings.parse_selected_cards(pages, counts)

    matched_ids = set(values(pages.join(counts, listings.LISTING_KEY), "page_id"))
    parsed_ids = set(values(parser_inputs[0], "page_id"))
    assert (
        matched_ids
        and matched_ids <= parsed_ids
        and len(parsed_ids - matched_ids) < pages.count() / 100
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_filter_rows(spark.range(500_000), spark.range(100_000), ["id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 800


def test_snapshots_are_parsed_once_and_staged_without_a_shuffle(write_plans):
    [parse_plan] = (
        plan_text
        for plan_text in write_plans("stage_load")
        if "regexp_extract_all" in plan_text
    )
    assert parse_plan.count("regexp_extract_all") == 1 and "Exchange" not in parse_plan


@pytest.mark.parametrize(("name", "most"), [("history_audit", 3), ("price_changes", 2)])
def test_hot_key_detection_is_not_repeated(plan, name, most):
    assert 0 < plan(name).count("offer_history.parquet") <= most


@pytest.mark.parametrize("name", ANALYTICAL_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_global_window(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan_text
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan_text)


def test_report_pushes_down_filters_and_prunes_columns(plan):
    plan_text = plan("monthly_price_report")
    assert re.search(
        r"PushedFilters: .*In\(city.*EqualTo\(offer_type,rent\)", plan_text
    )
    assert "offer_title" not in plan_text


def test_merge_pushes_down_date_filter(plan):
    assert re.search(r"PushedFilters: .*EqualTo\(ds,2020-10-01\)", plan("day_slice"))


@pytest.mark.parametrize(
    "name", ["monthly_price_report", "dedup_by_key", "attribute_drift"]
)
def test_rows_per_offer_are_limited_before_the_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count(" Window ")
        == len(re.findall("WindowGroupLimit .*Partial", plan_text))
        > 0
    )


def test_staging_report_does_not_compute_version_numbers(plan):
    assert "md5" not in plan("staging_to_report")


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("extract_offers", "ArrowEvalPython"),
        ("snapshot_stamp", "from_json"),
        ("snapshot_read", "regexp_extract_all"),
    ],
)
def test_input_is_parsed_once(plan, name, parser):
    assert plan(name).count(parser) == 1
