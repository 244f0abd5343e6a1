"""Price, supply and time-on-market metrics computed from the price history."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import lifetimes, market, price_index
from flatledger.queries import inputs


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median price per square metre of new offers, and its change."""
    return market.price_trend(inputs.history(spark, data_dir))


def adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index, mix-adjusted for location and flat size."""
    return price_index.adjusted_price_index(inputs.history(spark, data_dir))


def location_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price per square metre at every level from neighbourhood to the whole market."""
    return market.location_price_rollup(inputs.history(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yield by city, district and year."""
    return market.rental_yield(inputs.history(spark, data_dir))


def advertiser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advertiser market share, rank and market concentration per city."""
    return market.advertiser_share(inputs.history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions with outlier prices for their market, such as placeholders and parse errors."""
    return market.price_outliers(inputs.history(spark, data_dir))


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and delisted offers per day, city and offer type."""
    return lifetimes.daily_inventory(inputs.history(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time on market for delisted offers and how many had a price reduction."""
    return lifetimes.time_on_market(inputs.history(spark, data_dir))


def offer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the share of offers still listed after N days."""
    return lifetimes.offer_survival(inputs.history(spark, data_dir))


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten active offers with the largest price drops per city and offer type."""
    return lifetimes.top_price_drops(inputs.history(spark, data_dir))
