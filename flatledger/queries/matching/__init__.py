"""Queries that find comparable, duplicate and relisted offers."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import comparables, duplicates, relistings
from flatledger.queries import inputs


def comparable_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar flats in the same district and year for each offer."""
    return comparables.comparable_offers(inputs.history(spark, data_dir))


def duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of offers that probably list the same flat at the same time."""
    return duplicates.duplicate_offers(inputs.history(spark, data_dir))


def flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers by physical flat so supply can be counted without duplicates."""
    return duplicates.cluster_duplicate_offers(inputs.history(spark, data_dir))


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link relisted offers to their originals and compute the total time on market."""
    return relistings.build_relisting_chains(inputs.history(spark, data_dir))
