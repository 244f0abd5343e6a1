"""Find the most similar flats to each offer, to benchmark its price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, flatten, year

from flatledger.functions.offers import (
    area_hundredths,
    has_price_and_area,
    all_not_null,
)
from flatledger.operators.skew import join_salted, top_n_per_group
from flatledger.operators.versions import latest_versions
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize

_COMPARABLE_KEYS = ["offer_type", "city", "district", "no_rooms"]
_PEER_KEYS = [*_COMPARABLE_KEYS, "year"]


def comparable_offers(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest peers by area for each offer, breaking ties by the smaller id.

    Peers share type, district, room count and year. No pairwise self-join is needed: all offers
    of one size share the same top ``k + 1`` candidates, possibly including themselves, and these
    are among the lowest ids of that size and the ``k`` nearest sizes on either side. The window
    therefore runs over distinct sizes, of which there are at most 100 per square metre.
    """
    offers = materialize(
        latest_versions(history)
        .filter(all_not_null(*_COMPARABLE_KEYS) & has_price_and_area())
        .withColumns({"year": year("offer_last_seen"), "size": area_hundredths()})
        .select(OFFER_ID, *_PEER_KEYS, "size", "price")
    )
    size_keys = [*_PEER_KEYS, "size"]
    size_window = Window.partitionBy(*_PEER_KEYS).orderBy("size").rowsBetween(-k, k)
    gaps = "transform(nearby, peer -> struct(abs(peer.size - size) AS gap, peer.id, peer.price))"
    candidates = (
        top_n_per_group(offers, size_keys, [OFFER_ID], k + 1)
        .groupBy(*size_keys)
        .agg(expr(f"collect_list(struct(size, {OFFER_ID} AS id, price)) AS firsts"))
        .withColumn("nearby", flatten(collect_list("firsts").over(size_window)))
        .selectExpr(*size_keys, f"slice(sort_array({gaps}), 1, {k + 1:d}) AS shortlist")
    )
    nearest_peers = f"slice(filter(shortlist, peer -> peer.id != {OFFER_ID}), 1, {k:d})"
    return (
        join_salted(offers, candidates, size_keys, spread_by=OFFER_ID)
        .selectExpr(OFFER_ID, f"posexplode({nearest_peers}) AS (at, peer)")
        .selectExpr(
            OFFER_ID,
            "at + 1 AS position",
            "peer.id AS comparable_id",
            "peer.gap / 100 AS area_gap",
            "peer.price AS comparable_price",
        )
    )
