"""Forecast the mean prices in the monthly report."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from flatledger.operators.reports import BIG_CITY_RENTS, Segment, calendar_price_report
from flatledger.operators.versions import last_day

# The weight of a month relative to the following month.
_DECAY_FACTOR = 0.9
# The weighted offer count at which a series' own slope and its area band's have equal weight.
_CREDIBLE_OFFERS = 2000
# The prior on the residual variance: a 15% standard deviation until a series has enough data.
_PRIOR_VARIANCE = 0.15**2
_PRIOR_MONTHS = 0.5


def forecast_rents(
    history: DataFrame,
    months: int = 3,
    coverage: float = 0.9,
    segment: Segment = BIG_CITY_RENTS,
) -> DataFrame:
    """Forecast the mean price per city and area band for the months after the history ends.

    Fits a linear trend to each series' log prices, weighting months by offer count and recency.
    Slopes of sparse series are shrunk towards their band's slope across all cities.
    ``lower_price`` and ``upper_price`` bound the prediction interval at the given ``coverage``.
    """
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    log_forecast = "mean_y + slope * (horizon - mean_t)"
    leverage = "(1 + pow(horizon - mean_t, 2) / (var_t + 1)) / effective_months"
    margin = f"{z} * sqrt(variance * (1 + {leverage}))"
    return (
        _fit_trend_lines(history, segment)
        .withColumn("horizon", expr(f"explode(sequence(1, {months:d}))"))
        .selectExpr(
            "city",
            "area_category",
            "add_months(last_month, horizon) AS month_start",
            "horizon",
            f"round(exp({log_forecast}), 2) AS forecast_price",
            f"round(exp({log_forecast} - {margin}), 2) AS lower_price",
            f"round(exp({log_forecast} + {margin}), 2) AS upper_price",
            "n_months",
        )
    )


def _fit_trend_lines(history: DataFrame, segment: Segment) -> DataFrame:
    """Fit a weighted trend per series; ``t`` is the month offset from the history's last month."""

    def mean(term: str) -> str:
        return f"sum(weight * {term}) / sum(weight)"

    def band_total(moment: str) -> str:
        return f"sum(offers * {moment}) OVER (PARTITION BY area_category)"

    moments = (
        calendar_price_report(history, segment)
        .filter("avg_price > 0")
        .withColumn("last_month", trunc(last_day(history), "month"))
        .selectExpr(
            "*", "months_between(month_start, last_month) AS t", "ln(avg_price) AS y"
        )
        .withColumn(
            "weight", expr(f"no_offers * greatest(pow({_DECAY_FACTOR}, -t), 1e-9)")
        )
        .groupBy("city", "area_category", "last_month")
        .agg(
            expr("count(*) AS n_months"),
            expr("sum(weight) AS offers"),
            expr("pow(sum(weight), 2) / sum(weight * weight) AS effective_months"),
            expr(f"{mean('t')} AS mean_t"),
            expr(f"{mean('y')} AS mean_y"),
            expr(f"{mean('t * t')} - pow({mean('t')}, 2) AS var_t"),
            expr(f"{mean('y * y')} - pow({mean('y')}, 2) AS var_y"),
            expr(f"{mean('t * y')} - {mean('t')} * {mean('y')} AS cov"),
        )
    )
    # Adding 1 to the variance of t shrinks the slope towards zero for series with few months.
    series_slope = "cov / (var_t + 1)"
    band_slope = f"{band_total('cov')} / {band_total('(var_t + 1)')}"
    credibility = f"offers / (offers + {_CREDIBLE_OFFERS})"
    residual_ss = "effective_months * greatest(var_y - 2 * slope * cov + slope * slope * var_t, 0)"
    degrees_of_freedom = f"effective_months - 1 + {_PRIOR_MONTHS}"
    slope = f"{credibility} * {series_slope} + (1 - {credibility}) * {band_slope}"
    variance = (
        f"({residual_ss} + {_PRIOR_VARIANCE * _PRIOR_MONTHS}) / ({degrees_of_freedom})"
    )
    return moments.withColumn("slope", expr(slope)).withColumn(
        "variance", expr(variance)
    )
