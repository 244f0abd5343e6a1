"""Individual steps of the monthly report, for tracing a metric back to its offers."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import reports, versions
from flatledger.queries import inputs
from flatledger.queries.reports import NOVEMBER
from flatledger.schemas import OFFER_ID

_OUTPUT_COLUMNS = ("sk_offer", OFFER_ID, "city", "area", "price", "price_start")


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of rent offers in the report's cities."""
    history_df = inputs.history(spark, data_dir)
    return reports.filter_segment(history_df, reports.CLASSIC_RENTS).select(
        *_OUTPUT_COLUMNS
    )


def seen_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen and last-seen month numbers of each version."""
    months_df = reports.with_seen_months(inputs.history(spark, data_dir))
    return months_df.select("sk_offer", OFFER_ID, "month_first_seen", "month_last_seen")


def seen_in_month(
    spark: SparkSession, data_dir: str, month: int = NOVEMBER
) -> DataFrame:
    """Return the versions that match the report's filter for the given month number."""
    return reports.filter_seen_in_month(inputs.history(spark, data_dir), month).select(
        *_OUTPUT_COLUMNS
    )


def latest_version(
    spark: SparkSession, data_dir: str, month: int = NOVEMBER
) -> DataFrame:
    """Return the single version of each offer whose price is used in the monthly report."""
    return reports.select_report_offers(inputs.history(spark, data_dir), month).select(
        *_OUTPUT_COLUMNS
    )


def area_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor-area band of every version that has one."""
    banded_df = reports.with_area_band(inputs.history(spark, data_dir))
    return banded_df.select("sk_offer", "area", "area_category")


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report statistics over all offers in the history by type, city and area band."""
    offers_df = reports.with_area_band(
        versions.latest_versions(inputs.history(spark, data_dir))
    )
    return reports.price_stats(offers_df, ["offer_type", "city", "area_category"])
