"""Metrics and predicates on offer columns."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr

from flatledger.functions.evaluation import first_matching_case

# Upper bounds, in square metres, of the floor-area bands used in reports.
AREA_EDGES = (38, 60, 90)


def area_band(edges: Sequence[float] = AREA_EDGES) -> Column:
    """Return the area band, e.g. ``38-60``. Upper bounds are inclusive; null above the last one."""
    area = col("area")
    return first_matching_case(
        (f"{low:g}-{high:g}", area <= high) for low, high in pairwise((0, *edges))
    )


def days_on_market(last_seen: Column | str = "offer_last_seen") -> Column:
    """Count calendar days from ``offer_first_seen`` to ``last_seen``, inclusive."""
    return datediff(last_seen, "offer_first_seen") + 1


def price_per_m2() -> Column:
    """Return the asking price per square metre."""
    return expr("try_divide(CAST(price AS DOUBLE), CAST(area AS DOUBLE))")


def area_hundredths() -> Column:
    """Return the area in whole hundredths of a square metre, so differences compare exactly."""
    return expr("round(CAST(area AS DOUBLE) * 100)")


def has_area() -> Column:
    """Check whether the area is positive and finite. Spark sorts NaN above infinity."""
    return expr("area > 0 AND area < float('inf')")


def has_price_and_area() -> Column:
    """Check whether the price and area are valid for computing a price per square metre."""
    return expr("price > 0") & has_area()


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_open() -> Column:
    """Check whether a version can still be extended or closed. A null flag counts as active."""
    return expr("row_actv_flg IS NULL OR row_actv_flg")
