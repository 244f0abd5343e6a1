"""Approximate and model-based queries, which have no exact SQL equivalent."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flatledger.models import forecast, price_cuts, rooms, segments, valuation
from flatledger.operators import sketches
from flatledger.queries import inputs

TRAIN_CUTOFF_DATE = dt.date(2020, 6, 1)
# Earlier cutoff, because observing a price cut takes another month of data.
PRICE_CUT_TRAIN_CUTOFF_DATE = dt.date(2020, 3, 1)


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct offer count per city over a trailing 28-day window."""
    return sketches.trailing_distinct_offers(inputs.staging(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price quantiles by city and offer type, weighting offers by days listed."""
    return sketches.price_quantiles(inputs.staging(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers, advertisers and cities that each account for at least 1% of staged rows."""
    return sketches.heavy_hitters(inputs.staging(spark, data_dir))


def price_model(
    spark: SparkSession, data_dir: str, day: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict prices for offers first seen on or after ``day``, training on earlier offers."""
    return valuation.value_new_offers(inputs.history(spark, data_dir), day)


def price_cut_model(
    spark: SparkSession, data_dir: str, day: dt.date = PRICE_CUT_TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict the probability of a price cut within 30 days for each offer from ``day`` onward."""
    return price_cuts.predict_price_cuts(inputs.history(spark, data_dir), day)


def rooms_imputation(
    spark: SparkSession, data_dir: str, day: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Impute missing room counts, and predict those from ``day`` onward as a holdout test."""
    return rooms.impute_rooms(inputs.history(spark, data_dir), day)


def rent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rental offers into six segments by size and price level."""
    return segments.rent_segments(inputs.history(spark, data_dir))


def rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rent report's mean prices for the next three months, with 90% intervals."""
    return forecast.forecast_rents(inputs.history(spark, data_dir))
