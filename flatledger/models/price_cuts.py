"""Predict which new offers will have an early price cut."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from flatledger.models.features import (
    EmptyTrainingSetError,
    clamp,
    fit_model,
    feature_crosses,
)
from flatledger.models.valuation import ValuationModel
from flatledger.operators.versions import earliest_versions, last_day
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize, create_scratch_folder

# The cap on absolute overpricing, measured in units of 0.1 log price.
_MAX_OVERPRICING = 4.0
# L2 penalty on the summed log loss; shrinks advertisers with few offers towards the average.
_L2_PENALTY = 20
_NUMERIC_FEATURES = ("overpricing",)


def label_price_cuts(history: DataFrame, within_days: int = 30) -> DataFrame:
    """Label first versions with ``was_cut`` within ``within_days``, excluding too recent ones."""
    daily_prices = history.groupBy(OFFER_ID, expr("price_start AS day")).agg(
        F.min("price").alias("price")
    )
    prices = daily_prices.groupBy(OFFER_ID).agg(
        expr("collect_list(struct(day, price)) prices")
    )
    is_cut = (
        f"later.price < price AND datediff(later.day, price_start) <= {within_days:d}"
    )
    return (
        earliest_versions(history)
        .filter(
            expr("price > 0")
            & (datediff(last_day(history), "price_start") >= within_days)
        )
        .join(prices, OFFER_ID)
        .withColumn("was_cut", expr(f"exists(prices, later -> ({is_cut}) IS TRUE)"))
        .drop("prices")
    )


def predict_price_cuts(
    history: DataFrame, train_before: dt.date, within_days: int = 30
) -> DataFrame:
    """Train on offers starting before ``train_before``; predict ``cut_probability`` for the rest.

    The logistic regression uses the advertiser, the offer type, and how far the first price
    exceeds the ``ValuationModel`` estimate. All features are available on the offer's first day.

    If the valuation model cannot be trained, overpricing is set to zero. If there are no training
    offers at all, every probability is 0.5.
    """
    offers = materialize(label_price_cuts(history, within_days))
    is_training = col("price_start") < train_before
    if offers.filter(is_training).isEmpty():
        return offers.selectExpr(OFFER_ID, "was_cut", "0.5D AS cut_probability")
    try:
        appraised = ValuationModel.fit(
            offers.filter(is_training), train_before
        ).appraise(offers)
    except EmptyTrainingSetError:
        appraised = offers.withColumn("predicted_price", col("price"))
    features_df = appraised.withColumns(
        {
            "label": expr("double(was_cut)"),
            "overpricing": clamp(
                expr("10 * ln(price / predicted_price)"), _MAX_OVERPRICING
            ),
            "tokens": feature_crosses(["offer_source"], ["offer_type"]),
        }
    )
    model = fit_model(
        features_df.filter(is_training), _NUMERIC_FEATURES, _build_logistic_regression
    )
    model.stages[-1] = _strip_training_summary(history.sparkSession, model.stages[-1])
    scored = model.transform(features_df.filter(~is_training))
    return scored.select(
        OFFER_ID,
        "was_cut",
        vector_to_array(col("probability"))[1].alias("cut_probability"),
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which would be serialised with the tasks, and Spark 4.1
    cannot serialise a session that has observed a write.
    """
    path = f"{create_scratch_folder(spark, 'model')}/classifier"
    model.save(path)
    return LogisticRegressionModel.load(path)


def _build_logistic_regression(examples: int) -> LogisticRegression:
    return LogisticRegression(
        family="binomial",
        regParam=_L2_PENALTY / examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
