"""Measure how long offers stay on the market and how their prices change.

Windows partitioned by city and offer type run over daily counts, never over individual offers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    median,
    product,
)

from flatledger.functions.offers import days_on_market, all_not_null
from flatledger.operators.market import MARKET_KEY
from flatledger.operators.reports import with_area_band
from flatledger.operators.skew import top_n_per_group
from flatledger.operators.versions import (
    last_day,
    latest_versions,
    latest_with_first_price,
)
from flatledger.schemas import OFFER_ID

# The history never expires offers. An offer not seen for longer than this is treated as ended.
GRACE_DAYS = 7


def daily_inventory(history: DataFrame) -> DataFrame:
    """Count active, new and last-seen offers for each calendar day by city and type."""
    events = """inline(array(struct(offer_first_seen AS day, 1 AS arrives, 0 AS leaves),
                             struct(offer_last_seen AS day, 0 AS arrives, 1 AS leaves)))"""
    event_counts = (
        latest_versions(history)
        .filter(all_not_null(*MARKET_KEY) & expr("offer_first_seen <= offer_last_seen"))
        .selectExpr(*MARKET_KEY, events)
        .groupBy(*MARKET_KEY, "day")
        .agg(F.sum("arrives").alias("arrivals"), F.sum("leaves").alias("departures"))
    )
    date_window = Window.partitionBy(*MARKET_KEY).orderBy("day")
    return (
        event_counts.withColumns(
            {
                "remaining": expr("sum(arrivals - departures)").over(date_window),
                "next_day": lead("day").over(date_window),
            }
        )
        .withColumn("ds", expr("explode(sequence(day, coalesce(next_day - 1, day)))"))
        .selectExpr(
            *MARKET_KEY,
            "ds",
            "remaining + IF(ds = day, departures, 0) AS n_on_market",
            "IF(ds = day, arrivals, 0) AS n_new",
            "IF(ds = day, departures, 0) AS n_last_seen",
        )
    )


def time_on_market(history: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Aggregate days on market for ended offers, and count those ending below their first price."""
    columns = [*MARKET_KEY, "area", "price", "offer_first_seen", "offer_last_seen"]
    ended_offers = latest_with_first_price(history, columns).filter(
        all_not_null(*MARKET_KEY) & _has_ended(history, grace_days)
    )
    # The median buffers one count per distinct duration, so the date range bounds its memory use.
    return (
        with_area_band(ended_offers)
        .groupBy(*MARKET_KEY, "area_category")
        .agg(
            count("*").alias("n_offers"),
            avg(days_on_market()).alias("mean_days"),
            median(days_on_market()).alias("median_days"),
            expr("count_if(price < first_price) AS n_reduced"),
        )
    )


def offer_survival(history: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of offers still listed, by days on market.

    Active offers are right-censored at their observed duration, which avoids underestimating
    time on market where the history is short.
    """
    duration_window = Window.partitionBy(*MARKET_KEY).orderBy("days")
    return (
        latest_versions(history)
        .filter(all_not_null(*MARKET_KEY))
        .withColumns(
            {"days": days_on_market(), "has_ended": _has_ended(history, grace_days)}
        )
        .groupBy(*MARKET_KEY, "days")
        .agg(count("*").alias("n"), count_if("has_ended").alias("n_ended"))
        .withColumn("n_at_risk", F.sum("n").over(duration_window.orderBy(desc("days"))))
        .filter("n_ended > 0")
        .withColumn(
            "survival", product(expr("1 - n_ended / n_at_risk")).over(duration_window)
        )
        .select(*MARKET_KEY, "days", "n_at_risk", "n_ended", "survival")
    )


def top_price_drops(
    history: DataFrame, limit: int = 10, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return the top active offers per city and type by relative drop from their first price."""
    reduced_offers = latest_with_first_price(
        history, [*MARKET_KEY, "price", "offer_last_seen"]
    ).filter(
        all_not_null(*MARKET_KEY)
        & expr("price > 0 AND price < first_price")
        & ~_has_ended(history, grace_days)
    )
    # Distinct price ratios can round to the same double, but differ within 20 decimal places.
    price_ratio = expr("CAST(price AS DECIMAL(22, 14)) / first_price")
    return top_n_per_group(
        reduced_offers, MARKET_KEY, [price_ratio, OFFER_ID], limit
    ).selectExpr(
        *MARKET_KEY,
        "position",
        OFFER_ID,
        "first_price",
        "price",
        "double(first_price - price) / double(first_price) AS drop_share",
    )


def _has_ended(history: DataFrame, grace_days: int) -> Column:
    return datediff(last_day(history), "offer_last_seen") > grace_days
