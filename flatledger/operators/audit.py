"""Validate the price history's invariants and reconcile it with staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, isnotnull, least, lit

from flatledger.operators.sightings import (
    last_sightings,
    filter_with_id,
    filter_missing_id,
)
from flatledger.operators.skew import join_salted
from flatledger.operators.tracker import SOURCE_DAY_KEY, get_merged_days
from flatledger.operators.versions import latest_versions, with_previous_version
from flatledger.schemas import OFFER_ID, OPEN_END_DATE

# Maps each data quality rule to the condition under which a version violates it.
_VIOLATION_CONDITIONS = {
    "date_order": "price_start NOT BETWEEN offer_first_seen AND offer_last_seen",
    "days_total": "offer_days_total != datediff(offer_last_seen, offer_first_seen) + 1",
    "active_flag": "row_actv_flg IS DISTINCT FROM (sk_offer = last_key)",
    "price_end": f"price_end != IF(sk_offer = last_key, DATE '{OPEN_END_DATE}', offer_last_seen)",
    "overlap": "price_start <= previous.price_end",
    "same_price": "price = previous.price",
}

# Maps each immutable attribute that is checked for drift to its flag column.
_DRIFT_FLAGS = {
    "offer_type": "type_changed",
    "offer_title": "title_changed",
    "offer_location_raw": "location_changed",
    "no_rooms": "rooms_changed",
    "area": "area_changed",
    "offer_source": "advertiser_changed",
}


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per version and violated rule. A valid history returns no rows."""
    last_keys = latest_versions(history).selectExpr(OFFER_ID, "sk_offer AS last_key")
    versions = join_salted(
        filter_with_id(history), last_keys, [OFFER_ID], spread_by="sk_offer"
    )
    checks = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in _VIOLATION_CONDITIONS.items()
    )
    violations = with_previous_version(versions, ["price", "price_end"]).selectExpr(
        "sk_offer", f"explode(array({checks})) AS rule", OFFER_ID
    )
    missing_ids = filter_missing_id(history).selectExpr(
        "sk_offer", "'null_id' AS rule", OFFER_ID
    )
    return violations.filter("rule IS NOT NULL").unionByName(missing_ids)


def reconcile_history(
    staging: DataFrame, history: DataFrame, tracker: DataFrame
) -> DataFrame:
    """Compare each priced sighting up to its source's high-water mark with the history.

    Price periods are exploded into the days that staging still covers. This turns the range
    join into an equi-join with one row per offer and day, regardless of the number of versions.
    The planner underestimates the exploded row count, so a merge hint prevents a broadcast.
    """
    merged_days = get_merged_days(tracker)
    # Safe to broadcast: one row per source and one per source and day, regardless of offer count.
    high_water_marks = broadcast(
        merged_days.groupBy("source").agg(F.max("ds").alias("mark"))
    )
    merged_flags = broadcast(merged_days.withColumn("is_merged", lit(True)))
    last_day = merged_days.selectExpr("max(ds)").scalar()
    sightings = (
        filter_with_id(staging)
        .filter(isnotnull("price") & (col("ds") <= last_day))
        .groupBy(*SOURCE_DAY_KEY, OFFER_ID)
        .agg(F.min("price").alias("staged_price"))
        .join(high_water_marks, "source")
        .filter("ds <= mark")
        .join(merged_flags, SOURCE_DAY_KEY, "left")
    )
    daily_prices = (
        filter_with_id(history)
        .withColumns(
            {
                "first_day": greatest(
                    "price_start", staging.selectExpr("min(ds)").scalar()
                ),
                "last_day": least("offer_last_seen", last_day),
            }
        )
        .filter("first_day <= last_day")
        .withColumn("ds", expr("explode(sequence(first_day, last_day))"))
        .groupBy(OFFER_ID, "ds")
        .agg(
            F.max("sk_offer").alias("sk_offer"),
            expr("max_by(price, sk_offer) history_price"),
        )
    )
    known_offers = history.selectExpr(OFFER_ID, "true AS is_known").distinct()
    return (
        sightings.join(daily_prices.hint("merge"), [OFFER_ID, "ds"], "left")
        .join(known_offers, OFFER_ID, "left")
        .selectExpr(
            *SOURCE_DAY_KEY,
            OFFER_ID,
            "is_merged IS TRUE AS day_merged",
            "staged_price",
            "sk_offer",
            "history_price",
            """CASE WHEN is_known IS NULL THEN 'unknown_offer'
                    WHEN sk_offer IS NULL THEN 'no_period'
                    WHEN staged_price = history_price THEN 'match'
                    ELSE 'price_differs' END AS verdict""",
        )
    )


def attribute_drift(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Return offers whose latest sighting differs from the attributes stored in the history."""
    attributes = f"struct({', '.join(_DRIFT_FLAGS)})"
    stored = latest_versions(history).selectExpr(
        OFFER_ID, "sk_offer", f"{attributes} AS frozen"
    )
    staged = last_sightings(staging).selectExpr(
        OFFER_ID, "ds", f"{attributes} AS shown"
    )
    flags = [
        f"frozen.{name} IS DISTINCT FROM shown.{name} AS {flag}"
        for name, flag in _DRIFT_FLAGS.items()
    ]
    return (
        stored.join(staged, OFFER_ID)
        .selectExpr(OFFER_ID, "sk_offer", "ds", *flags)
        .filter(" OR ".join(_DRIFT_FLAGS.values()))
    )
