"""Cluster the rental market into segments, as an alternative to fixed area bands."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, expr, lit

from flatledger.functions.offers import has_price_and_area, price_per_m2
from flatledger.operators.versions import latest_versions
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize


def rent_segments(history: DataFrame, n_segments: int = 6, seed: int = 0) -> DataFrame:
    """Assign each rent offer a ``segment``, numbered from 1 by ascending mean area.

    Segments are k-means clusters on standardised log area and log price per square metre.
    There are fewer than ``n_segments`` only if there are fewer distinct offers.
    """
    offers = materialize(
        latest_versions(history)
        .filter(expr("offer_type = 'rent'") & has_price_and_area())
        .select(OFFER_ID, "area", price_per_m2().alias("price_m2"))
    )
    if offers.isEmpty():
        return offers.withColumn("segment", lit(1))
    points = offers.withColumn(
        "point", array_to_vector(expr("array(ln(area), ln(price_m2))"))
    )
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, maxIter=200, tol=5e-3),
    ]
    clustered = Pipeline(stages=stages).fit(points).transform(points)
    mean_areas = (
        clustered.groupBy("prediction").agg(avg("area").alias("mean_area")).collect()
    )
    clusters_by_area = [
        row.prediction for row in sorted(mean_areas, key=lambda row: row.mean_area)
    ]
    segment = array_position(lit(clusters_by_area), col("prediction")).cast("int")
    return clustered.select(*offers.columns, segment.alias("segment"))
