import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from flatledger.functions.numbers import rounded_mean
from flatledger.operators import reports
from flatledger.operators.audit import audit_history
from flatledger.operators.history import build_history, merge_sightings
from flatledger.schemas import HISTORY, OPEN_END_DATE, STAGING
from flatledger.sources.tables import read_table
from tests.brute_force import merge_day_by_day
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    load_rows,
    collect_rows,
    sighting,
    values,
    without,
)

SAMPLE_SIGHTINGS = [
    # The price changes and then reverts; the advertised area also changes.
    sighting("A", "10-30", 2000, area=38.0),
    sighting("A", "11-02", 2000, area=38.0),
    sighting("A", "11-20", 2101),
    sighting("A", "12-02", 2000),
    # Two prices on the same day, followed by a null price.
    sighting("B", "11-02", 1950, area=30.0),
    sighting("B", "11-02", 1900, area=30.0),
    sighting("B", "11-20", None),
    # Absent in November, then seen again at the same price (C) or a new one (D).
    sighting("C", "10-30", 3000, city="kraków", area=60.0),
    sighting("C", "12-02", 3000),
    sighting("D", "10-30", 3100, city="kraków"),
    sighting("D", "12-02", 3200),
    # Active across the year boundary.
    sighting("E", "11-20", 4000, city="gdańsk", area=90.0),
    sighting("E", "2021-01-05", 4000),
    sighting("F", "11-02", 1500, city="łódź"),
    sighting("G", "11-02", 6000, area=90.5),
    # First seen without a price.
    sighting("H", "11-02", None, offer_type="sell"),
    sighting("H", "11-20", 500000),
    sighting(None, "11-02", 1),
]


@pytest.fixture(scope="module")
def story(spark):
    return create_df(
        spark,
        collect_rows(build_history(create_df(spark, SAMPLE_SIGHTINGS, STAGING))),
        HISTORY,
    )


def test_sample_history_has_expected_versions(story):
    columns = (
        "offer_source_id",
        "price_start",
        "price",
        "offer_days_total",
        "price_end",
    )
    assert values(story, *columns) == [
        ("A", day("10-30"), 2000, 4, day("11-02")),
        ("A", day("11-20"), 2101, 22, day("11-20")),
        ("A", day("12-02"), 2000, 34, OPEN_END_DATE),
        ("B", day("11-02"), 1900, 1, OPEN_END_DATE),
        ("C", day("10-30"), 3000, 34, OPEN_END_DATE),
        ("D", day("10-30"), 3100, 1, day("10-30")),
        ("D", day("12-02"), 3200, 34, OPEN_END_DATE),
        ("E", day("11-20"), 4000, 47, OPEN_END_DATE),
        ("F", day("11-02"), 1500, 1, OPEN_END_DATE),
        ("G", day("11-02"), 6000, 1, OPEN_END_DATE),
        ("H", day("11-02"), None, 1, OPEN_END_DATE),
    ]
    assert values(story.filter("offer_source_id = 'A'"), "area") == [(38.0,)] * 3
    assert audit_history(story).isEmpty()


def test_sample_history_produces_expected_price_reports(story):
    columns = (
        "city",
        "area_category",
        "no_offers",
        "max_price",
        "min_price",
        "avg_price",
    )
    expected_monthly = [
        ("kraków", "38-60", 1, 3000, 3000, 3000),
        ("warszawa", "0-38", 2, 2101, 1900, 2001),
    ]
    expected_calendar = [
        ("gdańsk", "60-90", 1, *[4000] * 3),
        *expected_monthly,
        ("łódź", "38-60", 1, *[1500] * 3),
    ]
    november_df = reports.calendar_price_report(story).filter(
        "month_start = DATE '2020-11-01'"
    )

    assert values(reports.monthly_price_report(story, 11), *columns) == expected_monthly
    assert values(november_df, *columns) == expected_calendar
    assert_same_rows(
        reports.monthly_price_report(story, 11, 2020, reports.BIG_CITY_RENTS),
        november_df.drop("month_start"),
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_rounded_mean_avoids_double_rounding(spark, sign):
    price = when(col("id") == 0, sign * Decimal("100.49")).otherwise(
        sign * Decimal("100.50")
    )
    prices_df = spark.range(30_000).select("id", price.alias("price"))
    assert prices_df.agg(rounded_mean("price")).first()[0] == sign * 100
    assert (
        prices_df.filter("id > 0").agg(rounded_mean("price")).first()[0] == sign * 101
    )


def assert_surrogate_key_invariants(versions, above=0):
    """Assert that surrogate keys are unique and assigned in order.

    Keys greater than ``above`` must be ordered by start date, with initial versions
    before price changes on the same date.
    """
    assert len({row["sk_offer"] for row in versions}) == len(versions)
    sorted_by_key = values(versions, "sk_offer", "price_start", "offer_first_seen")
    sort_keys = [
        (start, start != first_seen)
        for key, start, first_seen in sorted_by_key
        if key > above
    ]
    assert sort_keys == sorted(sort_keys)


sightings = st.builds(
    sighting,
    st.sampled_from(["a", "A", "b", None]),
    st.dates(day("12-28"), day("2021-01-04")).map(dt.date.isoformat),
    st.sampled_from([None, 0, 1, 2]),
    st.sampled_from(["one", "two"]),
    city=st.sampled_from([None, "łódź", "zabrze"]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(sightings, min_size=15, max_size=40))
def test_two_batch_merge_matches_daily_merges(spark, rows):
    first_batch, second_batch = (
        [row for row in rows if row["ds"].year == year] for year in (2020, 2021)
    )
    history_df = create_df(
        spark,
        collect_rows(build_history(create_df(spark, first_batch, STAGING))),
        HISTORY,
    )
    merged = collect_rows(
        merge_sightings(history_df, create_df(spark, second_batch, STAGING))
    )

    assert_same_rows(
        without(merged, "sk_offer"), without(merge_day_by_day([], rows), "sk_offer")
    )
    assert_surrogate_key_invariants(merged)


def test_merge_into_corrupt_history_matches_daily_merges(spark, awkward_dir):
    existing, staged = (
        load_rows(awkward_dir, name) for name in ("offer_history", "staged_offers")
    )
    merged = collect_rows(
        merge_sightings(
            create_df(spark, existing, HISTORY), create_df(spark, staged, STAGING)
        )
    )
    max_existing_key = max(row["sk_offer"] for row in existing)

    def mask_new_keys(versions):
        return [
            row | {"sk_offer": min(row["sk_offer"], max_existing_key + 1)}
            for row in versions
        ]

    assert_same_rows(
        mask_new_keys(merged), mask_new_keys(merge_day_by_day(existing, staged))
    )
    assert_surrogate_key_invariants(merged, above=max_existing_key)


def test_surrogate_keys_are_stable_under_duplicates_and_repartitioning(
    spark, awkward_dir, settings
):
    staging_df = read_table(spark, awkward_dir, "staged_offers")
    expected = collect_rows(build_history(staging_df))
    settings({"spark.sql.adaptive.enabled": "false"})
    assert_same_rows(
        build_history(staging_df.union(staging_df).repartition(5)), expected
    )
