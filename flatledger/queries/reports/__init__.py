"""Rent reports by city and floor-area band."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import reports
from flatledger.queries import inputs

NOVEMBER = 11


def monthly_price_report(
    spark: SparkSession, data_dir: str, month: int = NOVEMBER
) -> DataFrame:
    """Report the rent offer count and the max, min and mean latest price for a month."""
    return reports.monthly_price_report(inputs.history(spark, data_dir), month)


def staging_to_report(
    spark: SparkSession, data_dir: str, month: int = NOVEMBER
) -> DataFrame:
    """Build the price history from raw sightings and derive the monthly report in one job."""
    return reports.build_report_from_sightings(inputs.staging(spark, data_dir), month)


def calendar_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for each year and month, including Łódź."""
    return reports.calendar_price_report(inputs.history(spark, data_dir))
