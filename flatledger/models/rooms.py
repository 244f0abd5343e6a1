"""Impute the room count for offers that do not list one."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from flatledger.functions.offers import has_area
from flatledger.models.features import EmptyTrainingSetError
from flatledger.operators.skew import join_lookup
from flatledger.operators.versions import earliest_versions
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize

# Segments from coarsest to finest: all flats, area buckets about 50% wide, buckets about 5% wide,
# and the 5% buckets split by offer type and city.
_SEGMENT_EXPRS = [
    "0",
    "floor(ln(area) * 2.5)",
    "floor(ln(area) * 20)",
    "struct(floor(ln(area) * 20) AS band, offer_type, city)",
]
# The weight of the parent segment's distribution, as a pseudo-count of offers.
_PRIOR_OFFERS = 10


def impute_rooms(history: DataFrame, train_before: dt.date) -> DataFrame:
    """Return ``predicted_rooms`` for offers with no room count or first seen from the cutoff on.

    The model is the room count distribution per segment among offers before ``train_before``,
    smoothed towards the parent segment. It is stored as tables, so every offer, city and room
    count is used. An offer gets the most likely count in its finest known segment. Later offers
    keep their stored ``no_rooms``, so the result can also be used to evaluate the model.
    """
    segments = {
        f"kind_{depth}": F.expr(expr) for depth, expr in enumerate(_SEGMENT_EXPRS)
    }
    is_training = isnotnull("no_rooms") & (col("offer_first_seen") < train_before)
    offers = materialize(
        earliest_versions(history)
        .filter(has_area())
        .withColumns(segments)
        .select(OFFER_ID, "no_rooms", *segments, is_training.alias("is_training"))
    )
    counts = offers.filter("is_training").groupBy(*segments, "no_rooms").count()
    counts = materialize(counts).withColumn("chance", lit(0.0))
    if counts.isEmpty():
        raise EmptyTrainingSetError("no offer in the training period states its rooms")

    scored = offers.filter("NOT is_training").withColumn(
        "best", F.expr("struct(0D AS chance, int(NULL) AS no_rooms)")
    )
    for segment in segments:
        probs = _estimate_probabilities(counts, segment)
        counts = join_lookup(
            counts.drop("chance"), probs.drop("total"), [segment, "no_rooms"]
        )
        modes = probs.groupBy(segment, "total").agg(
            F.expr("max(struct(chance, no_rooms)) own")
        )
        # The parent segment's prediction stays a candidate even if it never occurs in this segment.
        prior = (
            f"struct(best.chance * {_PRIOR_OFFERS} / total AS chance, best.no_rooms)"
        )
        best = F.expr(f"IF(own IS NULL, best, greatest(own, {prior}))")
        scored = join_lookup(scored, modes, [segment], "left").withColumn("best", best)
        scored = scored.drop("own", "total")
    return scored.selectExpr(OFFER_ID, "no_rooms", "best.no_rooms AS predicted_rooms")


def _estimate_probabilities(counts: DataFrame, segment: str) -> DataFrame:
    """Estimate each observed room count's probability per segment, with the parent as the prior."""
    return materialize(
        counts.groupBy(segment, "no_rooms")
        .agg(F.sum("count").alias("seen"), F.max("chance").alias("prior"))
        .withColumn(
            "total",
            F.expr(f"sum(seen) OVER (PARTITION BY {segment}) + {_PRIOR_OFFERS}"),
        )
        .selectExpr(
            segment,
            "no_rooms",
            "total",
            f"(seen + {_PRIOR_OFFERS} * prior) / total chance",
        )
    )
