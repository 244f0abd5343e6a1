"""Query the price history for current versions, point-in-time state and price changes.

These functions do not assume a consistent history. An offer may have zero or multiple active
versions, and a single ID may have any number of rows.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from flatledger.functions.offers import days_on_market, is_open
from flatledger.operators.sightings import filter_with_id
from flatledger.operators.skew import (
    split_hot_groups,
    first_rows,
    with_previous_row,
    with_running_total,
)
from flatledger.schemas import OFFER_ID

# Sort order of the versions within an offer.
VERSION_ORDER = ("price_start", "sk_offer")
# Surrogate keys are unique, so each key range contains at most this many versions.
_KEYS_PER_BLOCK = 2**16


def current_versions(history: DataFrame) -> DataFrame:
    """Return each offer's open version, choosing the highest surrogate key if there are several."""
    return first_rows(
        filter_with_id(history).filter(is_open()), [OFFER_ID], [desc("sk_offer")]
    )


def earliest_versions(history: DataFrame) -> DataFrame:
    """Return the earliest version of each offer."""
    return first_rows(filter_with_id(history), [OFFER_ID], VERSION_ORDER)


def latest_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each offer."""
    return first_rows(
        filter_with_id(history), [OFFER_ID], [desc(name) for name in VERSION_ORDER]
    )


def latest_with_first_price(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each offer's latest version and ``first_price`` from its earliest."""
    latest = max_by(struct(*columns), struct(*VERSION_ORDER))
    offers = (
        filter_with_id(history)
        .groupBy(OFFER_ID)
        .agg(latest.alias("latest"), _first_price())
    )
    return offers.selectExpr(OFFER_ID, "latest.*", "first_price")


def last_day(history: DataFrame) -> Column:
    """Return the latest ``offer_last_seen`` in the history as a scalar subquery."""
    return history.selectExpr("max(offer_last_seen)").scalar()


def with_previous_version(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop null offer IDs and add ``previous``, a struct of the preceding version's ``columns``."""
    block = expr(f"struct(price_start, sk_offer DIV {_KEYS_PER_BLOCK} AS key_range)")
    versions_with_block = split_hot_groups(filter_with_id(history), [OFFER_ID], block)
    return with_previous_row(versions_with_block, [OFFER_ID], VERSION_ORDER, columns)


def current_offers(history: DataFrame) -> DataFrame:
    """Return each offer's current version with its first price and days on market."""
    current = max_by(
        expr(
            "struct(sk_offer, city, offer_type, price, offer_first_seen, offer_last_seen)"
        ),
        when(is_open(), col("sk_offer")),
    )
    return (
        filter_with_id(history)
        .groupBy(OFFER_ID)
        .agg(current.alias("version"), _first_price(), count("*").alias("n_versions"))
        .filter("version IS NOT NULL")
        .selectExpr(OFFER_ID, "version.*", "first_price", "n_versions")
        .withColumns(
            {
                "days_on_market": days_on_market(),
                "days_unseen": datediff(last_day(history), "offer_last_seen"),
            }
        )
        .drop("offer_first_seen", "offer_last_seen")
    )


def market_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Return the offers on the market on ``day``, each with its latest price as of that date.

    ``in_gap`` flags offers that were between two price periods, whose price is carried forward.
    """
    as_of_date = f"DATE '{day.isoformat()}'"
    version = max_by(
        expr(f"""struct(sk_offer, city, offer_type, area, price, price_start,
                          offer_last_seen < {as_of_date} AS in_gap)"""),
        when(expr(f"price_start <= {as_of_date}"), struct(*VERSION_ORDER)),
    )
    return (
        filter_with_id(history)
        .groupBy(OFFER_ID)
        .agg(version.alias("version"), F.max("offer_last_seen").alias("seen_until"))
        .filter(f"version IS NOT NULL AND seen_until >= {as_of_date}")
        .selectExpr(OFFER_ID, "version.*")
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return each price change with its ratio, per-offer number and days at the old price."""
    versions = with_previous_version(
        history, ["price", "price_start", "offer_last_seen"]
    )
    changes = versions.filter("price != previous.price")
    return with_running_total(
        changes, [OFFER_ID], VERSION_ORDER, lit(1), "change_no"
    ).selectExpr(
        "sk_offer",
        OFFER_ID,
        "city",
        "offer_type",
        "int(change_no) AS change_no",
        "price_start AS changed_on",
        "previous.price AS old_price",
        "price AS new_price",
        "try_divide(double(price), double(previous.price)) AS change_ratio",
        "datediff(price_start, previous.price_start) AS days_held",
        "datediff(price_start, previous.offer_last_seen) - 1 AS days_unseen",
    )


def _first_price() -> Column:
    return min_by("price", struct(*VERSION_ORDER)).alias("first_price")
