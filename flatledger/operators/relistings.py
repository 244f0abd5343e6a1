"""Link withdrawn and relisted adverts back to the original offer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, sha2, struct, to_json, unhex, when

from flatledger.functions.offers import all_not_null
from flatledger.operators.graphs import find_roots
from flatledger.operators.skew import join_salted
from flatledger.operators.versions import latest_versions
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize

# A relisted advert matches its predecessor exactly on these columns.
_ADVERT_MATCH_KEY = (
    "offer_source",
    "offer_type",
    "offer_title",
    "offer_location_raw",
    "area",
)


def build_relisting_chains(history: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Return each offer with its predecessor, original offer and total days on the market.

    The predecessor is the matching advert that ended most recently within ``max_gap_days`` days
    before the offer was first seen. Ties are broken by the smallest id.
    """
    # Titles can be kilobytes long, so join on a hash. Adding zero normalizes -0.0 to 0.0.
    advert_hash = unhex(sha2(to_json(struct(*_ADVERT_MATCH_KEY)), 256))
    offers = materialize(
        latest_versions(history)
        .withColumn("area", expr("area + 0"))
        .select(
            expr(f"struct({OFFER_ID} AS id, offer_first_seen AS first_seen) AS node"),
            "offer_last_seen",
            when(all_not_null(*_ADVERT_MATCH_KEY), advert_hash).alias("advert"),
        )
    )
    parents = materialize(
        _find_predecessors(offers.filter("advert IS NOT NULL"), max_gap_days)
    )
    return (
        offers.join(parents, "node", "left")
        .join(find_roots(parents), "node", "left")
        .selectExpr(
            f"node.id AS {OFFER_ID}",
            "parent.id AS previous_id",
            "coalesce(root, node).id AS original_id",
            "coalesce(steps, 0) AS n_relistings",
            "datediff(offer_last_seen, coalesce(root, node).first_seen) + 1 AS true_days",
        )
    )


def _find_predecessors(offers: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the ``parent`` of each ``node`` that has a predecessor.

    End events are deduplicated per advert and day, then range-joined in ``max_gap_days``-day bins.
    Each offer is compared with only two bins of end events, however many duplicates the advert has.
    """

    def date_bin(date_col: str) -> str:
        return f"floor(unix_date({date_col}) / {max_gap_days:d})"

    end_events = (
        offers.withColumnRenamed("offer_last_seen", "ended")
        .withColumn("after", greatest("node.first_seen", "ended"))
        .groupBy("advert", "ended", "after")
        .agg(F.min("node").alias("parent"))
        .selectExpr(
            "*",
            f"explode(array({date_bin('ended')}, {date_bin('ended')} + 1)) AS stretch",
        )
    )
    start_events = offers.selectExpr(
        "advert", "node", f"{date_bin('node.first_seen')} AS stretch"
    )
    return (
        join_salted(start_events, end_events, ["advert", "stretch"], spread_by="node")
        .filter(
            f"node.first_seen > after AND datediff(node.first_seen, ended) <= {max_gap_days:d}"
        )
        .groupBy("node")
        .agg(expr("min_by(parent, struct(-unix_date(ended), parent)) AS parent"))
    )
