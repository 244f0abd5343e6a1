"""Monthly price index adjusted for changes in the mix of advertised flats."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, ln

from flatledger.functions.offers import has_price_and_area, all_not_null, price_per_m2
from flatledger.operators.versions import earliest_versions

_SEGMENT_KEY = ["offer_type", "city", "district", "neighbourhood", "no_rooms"]


def adjusted_price_index(history: DataFrame) -> DataFrame:
    """Compute a monthly price index of new offers per offer type, with its first month as 100.

    Log price per square metre is fitted by least squares with segment and month fixed effects.
    There are millions of segments, but demeaning within each one eliminates their effects
    exactly, leaving one equation per month. Spark aggregates the coefficients over segments, so
    only the months-by-months system is solved in a single task. Months not connected to the
    base month through shared segments have no index.
    """
    segments = (
        earliest_versions(history)
        .where(all_not_null("offer_type", "city") & has_price_and_area())
        .groupBy(
            *_SEGMENT_KEY, expr("unix_date(trunc(offer_first_seen, 'month')) AS month")
        )
        .agg(count("*").alias("n"), F.sum(ln(price_per_m2())).alias("total"))
        .groupBy(*_SEGMENT_KEY)
        .agg(
            expr("collect_list(struct(month, n, total)) AS months"),
            expr("sum(n) AS segment_n"),
            expr("sum(total) / sum(n) AS segment_mean"),
        )
    )
    coefficients = (
        segments.selectExpr("*", "inline(months)")
        .selectExpr("*", "explode(months) AS other")
        .groupBy("offer_type", "month", expr("other.month AS other_month"))
        .agg(
            expr("sum(n * (other.n / segment_n)) AS overlap"),
            expr("sum(IF(month = other.month, n, 0)) AS n"),
            expr("sum(IF(month = other.month, total - n * segment_mean, 0)) AS excess"),
        )
    )

    def solve_month_effects(pdf: pd.DataFrame) -> pd.DataFrame:
        months = pdf.groupby(["offer_type", "month"], as_index=False)[
            ["n", "excess"]
        ].sum()
        overlap = pdf.pivot(index="month", columns="other_month", values="overlap")
        overlap = overlap.fillna(0).to_numpy()
        is_connected = np.arange(len(months)) == 0
        for _ in range(len(months)):
            is_connected = overlap[is_connected].any(axis=0)
        free_indices = np.flatnonzero(is_connected)[1:]
        matrix = (np.diag(months["n"]) - overlap)[np.ix_(free_indices, free_indices)]
        effect = np.where(is_connected, 0.0, np.nan)
        effect[free_indices] = np.linalg.solve(
            matrix, months["excess"].to_numpy()[free_indices]
        )
        return months.drop(columns="excess").assign(effect=effect)

    return (
        coefficients.groupBy("offer_type")
        .applyInPandas(
            solve_month_effects, "offer_type string, month int, n bigint, effect double"
        )
        .selectExpr(
            "offer_type",
            "date_from_unix_date(month) AS month_start",
            "n AS n_offers",
            "100 * exp(effect) AS price_index",
        )
    )
