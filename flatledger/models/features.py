"""Feature engineering and training helpers shared by the models."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    greatest,
    least,
    lit,
    struct,
    to_json,
    zeroifnull,
)

from flatledger.sources.scratch import materialize

# Hash buckets per distinct token, to keep collisions rare, and a cap that bounds the model size.
_SLOTS_PER_TOKEN, _MOST_SLOTS = 16, 2**17


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable offers to train on."""


def feature_crosses(*combinations: Sequence[str]) -> Column:
    """Return an array with one token per column combination, treating null as its own category."""
    return array(
        *(
            to_json(struct(*columns), {"ignoreNullFields": "false"})
            for columns in combinations
        )
    )


def fit_model(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    build_estimator: Callable[[int], Estimator],
) -> PipelineModel:
    """Fit ``build_estimator(row count)`` to predict ``label`` from ``numeric_cols`` and ``tokens``.

    All rows and tokens are used. Feature hashing bounds the model size regardless of the number
    of distinct locations, advertisers and words.
    """
    tokens = train_df.selectExpr("posexplode_outer(tokens)")
    n_rows, vocab_size = tokens.selectExpr(
        "count_if(coalesce(pos, 0) = 0)", "approx_count_distinct(col)"
    ).first()
    if not n_rows:
        raise EmptyTrainingSetError(
            "the history has no usable offers in the training period"
        )
    n_buckets = min(2 ** (_SLOTS_PER_TOKEN * vocab_size).bit_length(), _MOST_SLOTS)
    encoder = PipelineModel(
        [
            HashingTF(
                inputCol="tokens", outputCol="slots", numFeatures=n_buckets, binary=True
            ),
            VectorAssembler(inputCols=[*numeric_cols, "slots"], outputCol="features"),
        ]
    )
    # Training makes many passes. Materialize the vectors without their ML attribute metadata to
    # avoid serialising thousands of attributes with every task.
    vectors = (
        encoder.transform(train_df)
        .select("label", "features")
        .withMetadata("features", {})
    )
    return PipelineModel(
        [*encoder.stages, build_estimator(n_rows).fit(materialize(vectors))]
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, replacing null with 0."""
    return least(greatest(zeroifnull(value), lit(-limit)), lit(limit))
