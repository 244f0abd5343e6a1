"""Monthly price report: offer counts and latest-price statistics by city and floor-area band."""

import calendar
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from flatledger.functions.numbers import rounded_mean
from flatledger.functions.offers import AREA_EDGES, area_band
from flatledger.operators.history import build_history
from flatledger.operators.sightings import filter_with_id
from flatledger.operators.skew import first_rows
from flatledger.schemas import OFFER_ID


@dataclass(frozen=True)
class Segment:
    """The market segment that a report covers, and its floor-area band boundaries."""

    cities: Sequence[str]
    offer_type: str = "rent"
    area_edges: Sequence[float] = AREA_EDGES


# The ten cities of the legacy report. It misspells Łódź as "lódź", which excludes that city.
CLASSIC_RENTS = Segment(
    "bydgoszcz gdańsk katowice kraków lublin lódź poznań szczecin warszawa wrocław".split()
)
# The same cities, spelled to match the extracted data.
BIG_CITY_RENTS = Segment(
    "bydgoszcz gdańsk katowice kraków lublin łódź poznań szczecin warszawa wrocław".split()
)


def filter_segment(history: DataFrame, segment: Segment) -> DataFrame:
    """Return the versions that match the segment's cities and offer type."""
    return history.filter(
        col("city").isin(*segment.cities) & (col("offer_type") == segment.offer_type)
    )


def with_seen_months(history: DataFrame) -> DataFrame:
    """Add the month numbers of the first and the last sighting."""
    return history.withColumns(
        {
            f"month_{bound}_seen": F.month(f"offer_{bound}_seen")
            for bound in ("first", "last")
        }
    )


def filter_seen_in_month(
    history: DataFrame, month: int, year: int | None = None
) -> DataFrame:
    """Return the versions that started by the end of a month and were last seen in or after it.

    Without ``year``, only month numbers are compared, as in the legacy report: different years
    are combined, and a version seen from November to January matches no month.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"month must be between 1 and 12, not {month}")
    if year is None:
        return with_seen_months(history).filter(
            f"greatest(month_first_seen, month(price_start)) <= {month} "
            f"AND month_last_seen >= {month}"
        )
    start = dt.date(year, month, 1)
    end = dt.date(year, month, calendar.monthrange(year, month)[1])
    return history.filter(
        f"offer_first_seen <= DATE '{end}' AND price_start <= DATE '{end}' "
        f"AND offer_last_seen >= DATE '{start}'"
    )


def get_latest_prices(versions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the version with the latest ``price_end`` for each offer and ``keys`` group."""
    return first_rows(
        versions, [*keys, OFFER_ID], [desc("price_end"), desc("sk_offer")]
    )


def with_area_band(offers: DataFrame, edges: Sequence[float] = AREA_EDGES) -> DataFrame:
    """Add ``area_category`` and drop the offers that fall outside all bands."""
    return offers.withColumn("area_category", area_band(edges)).filter(
        "area_category IS NOT NULL"
    )


def price_stats(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the offer count (including null prices) and the max, min and mean price per group."""
    return offers.groupBy(*keys).agg(
        count("*").alias("no_offers"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        rounded_mean("price").alias("avg_price"),
    )


def select_report_offers(
    history: DataFrame,
    month: int,
    year: int | None = None,
    segment: Segment = CLASSIC_RENTS,
) -> DataFrame:
    """Return the segment's offers for a month, each with its latest price as of that month."""
    return get_latest_prices(
        filter_seen_in_month(filter_segment(history, segment), month, year)
    )


def monthly_price_report(
    history: DataFrame,
    month: int,
    year: int | None = None,
    segment: Segment = CLASSIC_RENTS,
) -> DataFrame:
    """Aggregate the latest offer prices for one month by city and area band."""
    offers = select_report_offers(history, month, year, segment)
    return price_stats(
        with_area_band(offers, segment.area_edges), ["city", "area_category"]
    )


def build_report_from_sightings(
    sightings: DataFrame,
    month: int,
    year: int | None = None,
    segment: Segment = CLASSIC_RENTS,
) -> DataFrame:
    """Build ``monthly_price_report`` directly from sightings, without persisting the history."""
    # Surrogate keys only break ties in price_end, and a newly built history has no such ties.
    # Replacing them with a constant lets the optimizer skip key generation.
    history = build_history(sightings).withColumn("sk_offer", lit(0))
    return monthly_price_report(history, month, year, segment)


def calendar_price_report(
    history: DataFrame, segment: Segment = BIG_CITY_RENTS
) -> DataFrame:
    """Build the price report for every calendar month in the history."""
    first_month = "trunc(greatest(offer_first_seen, price_start), 'month')"
    versions = (
        filter_segment(filter_with_id(history), segment)
        .filter(f"{first_month} <= offer_last_seen")
        .withColumn(
            "month_start",
            expr(
                f"explode(sequence({first_month}, offer_last_seen, INTERVAL 1 MONTH))"
            ),
        )
    )
    offers = with_area_band(
        get_latest_prices(versions, ["month_start"]), segment.area_edges
    )
    return price_stats(offers, ["month_start", "city", "area_category"])
