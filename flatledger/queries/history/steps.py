"""Read-only queries for the individual steps of a daily merge."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatledger.functions import offers
from flatledger.operators import history, versions
from flatledger.plans.merging import match_day, get_mergeable_rows
from flatledger.queries import inputs
from flatledger.queries.history import MERGE_DAY
from flatledger.schemas import OFFER_ID, STAGING


def day_slice(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the staged rows eligible for the day's merge."""
    tables = {"staging": "staged_offers", "tracker": "etl_tracker"}
    return get_mergeable_rows(
        inputs.create_scratch_warehouse(spark, data_dir, **tables), day
    )


def match_current(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the day's offers with the surrogate key and price of their current versions."""
    matched_df = _get_matched_offers(spark, data_dir, day)
    return matched_df.selectExpr(*STAGING.names, "sk_offer", "old_price")


def action_join(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the existing versions the merge updates, joined to their incoming sightings."""
    matched_df = _get_matched_offers(spark, data_dir, day)
    return matched_df.filter("etl_action != 'insert'").selectExpr(
        "sk_offer",
        OFFER_ID,
        "etl_action",
        "old_price",
        "price AS new_price",
        "offer_last_seen",
        "ds",
    )


def scd2_insert(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the initial versions the merge inserts for new offers."""
    return _get_versions_by_effect(spark, data_dir, day, "inserted")


def scd2_touch(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the versions the merge extends because their price is unchanged."""
    return _get_versions_by_effect(spark, data_dir, day, "extended")


def scd2_close(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the versions the merge closes because their price changed."""
    return _get_versions_by_effect(spark, data_dir, day, "closed")


def scd2_open(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Return the versions the merge opens for new prices."""
    return _get_versions_by_effect(spark, data_dir, day, "opened")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's surrogate key after rebuilding the history from staging."""
    rebuilt_df = history.build_history(inputs.staging(spark, data_dir))
    return rebuilt_df.select("sk_offer", OFFER_ID, "price_start")


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each offer's first to last sighting, inclusive."""
    return versions.latest_versions(inputs.history(spark, data_dir)).select(
        OFFER_ID,
        "offer_first_seen",
        "offer_last_seen",
        offers.days_on_market().alias("days_on_market"),
    )


def _get_matched_offers(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    return match_day(inputs.create_seeded_warehouse(spark, data_dir), day)


def _get_versions_by_effect(
    spark: SparkSession, data_dir: str, day: dt.date, effect: str
) -> DataFrame:
    sightings_df = day_slice(spark, data_dir, day)
    effects_df = history.compute_merge_effects(
        inputs.history(spark, data_dir), sightings_df
    )
    return inputs.format_for_export(
        effects_df.filter(col("effect") == effect).drop("effect")
    )
