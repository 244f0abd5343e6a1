"""Roll back the price history to an earlier date, using the history itself.

The rolled-back days do not need to be in staging. Earlier days are read only to find when each
offer was last seen as of the target date.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit, when

from flatledger.functions.offers import days_on_market
from flatledger.operators.sightings import filter_with_id
from flatledger.operators.skew import join_lookup
from flatledger.operators.versions import current_versions, latest_versions
from flatledger.schemas import OFFER_ID, OPEN_END_DATE, PERIOD
from flatledger.sources.scratch import materialize


def get_versions_after(periods: DataFrame, target: dt.date) -> DataFrame:
    """Return the versions that start after ``target``, which a rollback removes."""
    return periods.filter(f"price_start > DATE '{target}'")


def revert_versions(
    periods: DataFrame, sightings: DataFrame, target: dt.date
) -> DataFrame:
    """Return the remaining versions affected by a rollback, with their reverted values.

    If an offer has a version removed, its latest remaining version is reopened. For a version seen
    after ``target``, ``offer_last_seen`` is reset to the offer's last priced sighting up to that
    date. If there is none since ``price_start``, it is reset to ``price_start`` and the version is
    flagged with ``lacks_sighting``.
    """
    remaining = periods.filter(f"price_start <= DATE '{target}'").select(PERIOD.names)
    reopen_ids = materialize(
        filter_with_id(get_versions_after(periods, target)).select(OFFER_ID).distinct()
    )
    reopen_candidates = materialize(
        join_lookup(remaining, reopen_ids, [OFFER_ID], "left_semi")
    )
    seen_after_target = expr(f"offer_last_seen > DATE '{target}'")
    # In a corrupted history, an older version that was left open may become the current one.
    other_affected = remaining.filter(seen_after_target).unionByName(
        current_versions(reopen_candidates)
    )
    affected = materialize(
        latest_versions(reopen_candidates)
        .withColumn("reopens", lit(True))
        .unionByName(other_affected, allowMissingColumns=True)
        .groupBy(*PERIOD.names)
        .agg(expr("any(reopens) AS reopens"))
    )

    priced = filter_with_id(sightings).filter(
        f"price IS NOT NULL AND ds <= DATE '{target}'"
    )
    last_seen_dates = materialize(
        priced.groupBy(OFFER_ID).agg(F.max("ds").alias("last_day"))
    )
    new_last_seen = when(seen_after_target, greatest("last_day", "price_start"))
    return (
        join_lookup(affected, last_seen_dates, [OFFER_ID], "left")
        .withColumns(
            {
                "lacks_sighting": seen_after_target
                & expr("(last_day >= price_start) IS NOT TRUE"),
                "offer_last_seen": coalesce(new_last_seen, "offer_last_seen"),
                "offer_days_total": coalesce(
                    days_on_market(new_last_seen), "offer_days_total"
                ),
                "row_actv_flg": expr("IF(reopens, true, row_actv_flg)"),
                "price_end": expr(f"IF(reopens, DATE '{OPEN_END_DATE}', price_end)"),
            }
        )
        .select(*PERIOD.names, "lacks_sighting")
    )
