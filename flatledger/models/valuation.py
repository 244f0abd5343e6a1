"""Estimate a flat's price from its location, size, title and listing date."""

import datetime as dt
import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    exp,
    expr,
    lit,
    ln,
    regexp_extract_all,
    when,
)

from flatledger.functions.offers import (
    has_area,
    has_price_and_area,
    all_not_null,
    price_per_m2,
)
from flatledger.models.features import clamp, fit_model, feature_crosses
from flatledger.operators.medians import exact_median
from flatledger.operators.skew import join_lookup
from flatledger.operators.versions import earliest_versions
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize

# A log price further than this from its offer type's median is a placeholder or a parsing error.
# Such outliers are clamped to this limit.
_MAX_LOG_DEVIATION = math.log(4)
# L2 penalty on the summed error; roughly halves a coefficient supported by only two offers.
_L2_PENALTY = 0.6
_NUMERIC_FEATURES = ("log_size", "years", "rent_years")


@dataclass(frozen=True)
class ValuationModel:
    """A hedonic model of the log price per square metre.

    The baseline level is the median per offer type. A ridge regression adds a premium for city,
    district, size, date and the words in the title.
    """

    levels: DataFrame
    regression: PipelineModel
    as_of: dt.date

    @classmethod
    def fit(cls, offers: DataFrame, as_of: dt.date) -> Self:
        """Train on ``offers`` with a type, price and area, measuring time relative to ``as_of``."""
        offers = offers.filter(all_not_null("offer_type") & has_price_and_area())
        levels = materialize(
            exact_median(offers, ["offer_type"], ln(price_per_m2()), "level")
        )
        premium = clamp(ln(price_per_m2()) - col("level"), _MAX_LOG_DEVIATION)
        labelled = join_lookup(offers, levels, ["offer_type"]).withColumn(
            "label", premium
        )
        return cls(
            levels,
            fit_model(
                _with_features(labelled, as_of),
                _NUMERIC_FEATURES,
                _build_ridge_regression,
            ),
            as_of,
        )

    def appraise(self, offers: DataFrame) -> DataFrame:
        """Add ``predicted_price`` without using ``price``; null if there is no valid area."""
        level = coalesce("level", self.levels.selectExpr("avg(level)").scalar())
        price = col("area") * exp(level + clamp(col("prediction"), _MAX_LOG_DEVIATION))
        features_df = _with_features(
            join_lookup(offers, self.levels, ["offer_type"], "left"), self.as_of
        )
        return self.regression.transform(features_df).select(
            *offers.columns, when(has_area(), price).alias("predicted_price")
        )


def value_new_offers(history: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on offers first seen before ``train_before`` and predict prices for the rest."""
    offers = materialize(
        earliest_versions(history).filter(
            all_not_null("city", "offer_type") & has_price_and_area()
        )
    )
    is_training = col("offer_first_seen") < train_before
    model = ValuationModel.fit(offers.filter(is_training), train_before)
    return model.appraise(offers.filter(~is_training)).select(
        OFFER_ID, "price", "predicted_price"
    )


def _build_ridge_regression(examples: int) -> LinearRegression:
    return LinearRegression(
        regParam=_L2_PENALTY / examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
        tol=1e-4,
    )


def _with_features(offers: DataFrame, as_of: dt.date) -> DataFrame:
    years = datediff("offer_first_seen", lit(as_of)) / 365
    numeric_features = {
        "log_size": clamp(expr("ln(area / 50)"), 2.0),
        "years": years,
        "rent_years": when(expr("offer_type = 'rent'"), years).otherwise(0.0),
    }
    words = regexp_extract_all(
        expr("lower(coalesce(offer_title, ''))"), lit(r"\p{L}+"), 0
    )
    crosses = feature_crosses(
        ["offer_type"], ["province"], ["city"], ["city", "district"], ["no_rooms"]
    )
    return offers.withColumns(numeric_features).withColumn(
        "tokens", concat(crosses, words)
    )
