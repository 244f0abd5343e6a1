"""Price level and market structure metrics computed from the price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from flatledger.functions.offers import (
    has_area,
    has_price_and_area,
    all_not_null,
    price_per_m2,
)
from flatledger.operators.medians import exact_median
from flatledger.operators.skew import join_lookup, join_salted
from flatledger.operators.versions import earliest_versions, latest_versions
from flatledger.sources.scratch import materialize

MARKET_KEY = ["city", "offer_type"]
_PLACE_LEVELS = ("city", "district", "neighbourhood")
# Ratio of median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_PER_SIGMA = 0.6745


def price_trend(history: DataFrame) -> DataFrame:
    """Compute new offers' monthly median price per square metre, with MoM and YoY ratios."""
    offers = (
        earliest_versions(history)
        .filter(all_not_null(*MARKET_KEY) & has_price_and_area())
        .withColumn("month_start", trunc("offer_first_seen", "month"))
    )
    monthly = exact_median(
        offers,
        [*MARKET_KEY, "month_start"],
        price_per_m2(),
        "median_price_m2",
        _n_offers(),
    )
    month_number = expr("year(month_start) * 12 + month(month_start)")
    month_window = Window.partitionBy(*MARKET_KEY).orderBy(month_number)
    median = col("median_price_m2")
    return monthly.withColumns(
        {
            name: median / F.max(median).over(month_window.rangeBetween(-lag, -lag))
            for name, lag in (("month_ratio", 1), ("year_ratio", 12))
        }
    )


def location_price_rollup(history: DataFrame) -> DataFrame:
    """Roll up price per square metre by offer type: overall, city, district and neighbourhood."""
    levels = []
    for depth, level in enumerate(("all", *_PLACE_LEVELS)):
        places = [
            *_PLACE_LEVELS[:depth],
            *(f"NULL AS {name}" for name in _PLACE_LEVELS[depth:]),
        ]
        levels.append(f"struct('{level}' AS level, {', '.join(places)})")
    offers = (
        latest_versions(history)
        .filter(all_not_null("offer_type") & has_price_and_area())
        .selectExpr(
            "offer_type", "price", "area", f"inline(array({', '.join(levels)}))"
        )
    )
    mean = expr("double(sum(price)) / sum(area) AS mean_price_m2")
    keys = ["offer_type", "level", *_PLACE_LEVELS]
    return exact_median(
        offers, keys, price_per_m2(), "median_price_m2", _n_offers(), mean
    )


def rental_yield(history: DataFrame) -> DataFrame:
    """Divide annual median rent by median sale price, per square metre, by district and year."""
    keys = ["city", "district", "year"]
    offers = (
        latest_versions(history)
        .filter(all_not_null("city", "district") & has_price_and_area())
        .filter("offer_type IN ('rent', 'sell', 'sell_new')")
        .selectExpr(
            "*", "year(offer_last_seen) AS year", "offer_type = 'rent' AS is_rent"
        )
    )
    return (
        exact_median(
            offers, [*keys, "is_rent"], price_per_m2(), "price_m2", _n_offers()
        )
        .groupBy(*keys)
        .agg(
            expr("max(n_offers) FILTER (WHERE is_rent) AS n_rent"),
            expr("max(n_offers) FILTER (WHERE NOT is_rent) AS n_sale"),
            expr("max(price_m2) FILTER (WHERE is_rent) AS rent_m2"),
            expr("max(price_m2) FILTER (WHERE NOT is_rent) AS sale_m2"),
        )
        .filter(all_not_null("n_rent", "n_sale"))
        .withColumn("gross_yield", expr("12 * rent_m2 / sale_m2"))
    )


def advertiser_share(history: DataFrame) -> DataFrame:
    """Compute each advertiser's market share and rank per city, and the city's Herfindahl index.

    Ranking runs over buckets of advertisers with the same offer count rather than over individual
    advertisers. A city with n offers has fewer than sqrt(2n) buckets, whatever its advertiser count.
    """
    advertisers = (
        latest_versions(history)
        .filter(all_not_null("city", "offer_source"))
        .groupBy("city", "offer_source")
        .agg(_n_offers())
    )
    by_city = "PARTITION BY city"
    buckets = (
        advertisers.groupBy("city", "n_offers")
        .agg(count("*").alias("members"))
        .withColumn(
            "share", expr(f"n_offers / sum(n_offers * members) OVER ({by_city})")
        )
        .selectExpr(
            "city",
            "n_offers",
            "share",
            f"int(sum(members) OVER ({by_city} ORDER BY n_offers DESC) - members + 1) AS city_rank",
            f"sum(members * share * share) OVER ({by_city}) AS concentration",
        )
    )
    return join_salted(
        advertisers, buckets, ["city", "n_offers"], spread_by="offer_source"
    ).select("city", "offer_source", "n_offers", "share", "city_rank", "concentration")


def price_outliers(history: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return versions whose price per square metre has a modified z-score beyond ``threshold``.

    The score (Iglewicz and Hoaglin, 1993) uses the median and the median absolute deviation
    per city and offer type, both of which are robust to outliers.
    """
    versions = history.filter(all_not_null(*MARKET_KEY, "price") & has_area()).select(
        "sk_offer", *MARKET_KEY, price_per_m2().alias("price_m2")
    )
    deviation = expr("abs(price_m2 - median_m2)")
    medians = materialize(
        exact_median(versions, MARKET_KEY, col("price_m2"), "median_m2")
    )
    mad_by_market = exact_median(
        join_lookup(versions, medians, MARKET_KEY),
        [*MARKET_KEY, "median_m2"],
        deviation,
        "mad_m2",
    )
    return (
        join_lookup(
            versions, materialize(mad_by_market.filter("mad_m2 > 0")), MARKET_KEY
        )
        .filter(_MAD_PER_SIGMA * deviation > threshold * col("mad_m2"))
        .selectExpr(
            *versions.columns,
            "median_m2",
            "mad_m2",
            "IF(price_m2 < median_m2, 'low', 'high') side",
        )
    )


def _n_offers() -> Column:
    return expr("count(*) AS n_offers")
