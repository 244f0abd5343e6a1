"""Robust per-group location and scatter via minimum covariance determinant (MCD), in Spark SQL.

Each concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits a group to its closest
rows, which lowers the determinant until convergence. Two deterministic initial estimates are
refined in parallel and the one with the smaller determinant is selected (Hubert et al., 2012).
Ridge regularisation keeps the covariance non-singular when a feature is constant in most rows
(Boudt et al., 2020).

Groups are hierarchical, and every level is fitted. Each group's location and scatter are then
shrunk towards those of its parent, with stronger shrinkage for smaller groups.

A C-step is a single aggregation of all rows into moments per group and distance bin, so each group
shuffles at most a few thousand rows regardless of its size. Models are kept in DataFrames, so the
number of groups is not limited.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    floor,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from flatledger.operators.skew import first_rows, join_lookup
from flatledger.sources.scratch import materialize_narrow

# Distance bins per unit of ln(1 + squared distance). The bin at the cutoff gets a fractional weight.
_BANDS = 256
# A fit has converged once its log-determinant decreases by no more than this.
_CONVERGENCE_TOLERANCE = 0.01


def with_robust_distances(
    df: DataFrame,
    keys: Sequence[str],
    ridges: Mapping[str, float],
    support_fraction: float = 0.75,
    even_at: int = 0,
) -> DataFrame:
    """Add ``distance``, each row's Mahalanobis distance under the MCD estimate for its group.

    ``df`` must be materialised, and is grouped by ``keys`` from coarsest to finest. ``ridges`` maps
    each feature column, which must be non-null, to the regularising scale added to its fitted
    scale. ``support_fraction`` is the fraction of each group used for the estimate.

    A group of ``even_at`` rows weights its own fit and its parent's equally. Its own weight grows
    with the cube of the row count, since a very small group is not robust to even one outlier.
    """
    if not 0.5 <= support_fraction < 1 or min(ridges.values()) <= 0:
        raise ValueError(
            "the support must lie in [0.5, 1), and every ridge must be positive"
        )
    estimator = _McdEstimator("_scope", ridges, support_fraction)
    depths = range(len(keys) + 1)
    scopes = explode(array([_scope(keys, depth) for depth in depths]))
    fitted = estimator.settled(df.select(scopes.alias("_scope"), *ridges))

    scope_keys = [f"_scope.key_{i}" for i in range(len(keys))]
    shrinkage = f"{even_at**3:d} / (pow(n_rows, 3) + {even_at**3:d})"
    shrunk_params = [
        f"{name} + {shrinkage} * (wider.{name} - {name}) AS {name}"
        for name in estimator.parameters
    ]
    models = fitted.filter("_scope.depth = 0")
    for depth in depths[1:]:
        parents = models.select(
            col("_scope").alias("up"), struct(*estimator.parameters).alias("wider")
        )
        children = fitted.filter(f"_scope.depth = {depth}").withColumn(
            "up", _scope(scope_keys, depth - 1)
        )
        models = materialize_narrow(
            join_lookup(children, parents, ["up"]).selectExpr("_scope", *shrunk_params)
        )
    scored = estimator.with_distance(
        df.withColumn("_scope", _scope(keys, len(keys))), models
    )
    return scored.select(*df.columns, sqrt("squared").alias("distance"))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    shape, half_value = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        for n in range(600)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 500.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class _McdEstimator:
    """Fits per-group MCD models, each a row of means ``m_i`` and Cholesky factor ``l_i_j``."""

    def __init__(
        self, group_col: str, ridges: Mapping[str, float], support_fraction: float
    ):
        self.group = group_col
        self.support = support_fraction
        self.names = list(ridges)
        self.ridges = list(ridges.values())
        self.axes = range(len(ridges))
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.parameters = [f"m_{i}" for i in self.axes] + [
            f"l_{i}_{j}" for i, j in self.pairs
        ]
        # Consistency correction: trimming a normal sample scales its covariance by this factor.
        cutoff = chi_square_quantile(support_fraction, len(ridges))
        self.narrowing = chi_square_cdf(cutoff, len(ridges) + 2) / support_fraction

    def settled(self, features: DataFrame) -> DataFrame:
        """Run C-steps to convergence and return the best model for each group.

        A model is updated only while its determinant, which is bounded below, keeps decreasing.
        """
        is_improving = F.expr(
            f"coalesce(earlier - log_det > {_CONVERGENCE_TOLERANCE}, true)"
        )
        models = materialize_narrow(self.starts(features))
        while not (unconverged := models.filter(is_improving)).isEmpty():
            updated = self.concentrate(features, unconverged)
            models = materialize_narrow(
                updated.unionByName(models.filter(~is_improving))
            )
        return materialize_narrow(
            first_rows(models, [self.group], ["log_det", "start"])
        )

    def starts(self, features: DataFrame) -> DataFrame:
        """Build two initial estimates per group from medians and quartile-based scales.

        One assumes no correlation. The other uses robust pairwise correlations, which compare the
        scale of two features' sum with that of their difference (Gnanadesikan and Kettenring, 1972).
        """
        feature_quartiles = (
            _quartiles(self.names[i], self.ridges[i] / 8).alias(f"q_{i}")
            for i in self.axes
        )
        marginals = materialize_narrow(
            features.groupBy(self.group).agg(*feature_quartiles)
        )
        stddevs = [_robust_stddev(f"q_{i}") for i in self.axes]
        scaled = [
            f"({name} - q_{i}[1]) / hypot({stddevs[i]}, {self.ridges[i]})"
            for i, name in enumerate(self.names)
        ]
        pairwise_quartiles = (
            _quartiles(f"{scaled[i]} {sign} {scaled[j]}", 1 / 32).alias(
                f"{kind}_{i}_{j}"
            )
            for i, j in self.pairs
            for kind, sign in (("sum", "+"), ("gap", "-"))
            if i != j
        )
        moments = (
            join_lookup(features, marginals, [self.group])
            .groupBy(self.group)
            .agg(
                *(first(f"q_{i}").alias(f"q_{i}") for i in self.axes),
                *pairwise_quartiles,
            )
            .selectExpr(
                "*",
                "0L n_rows",
                "double(NULL) earlier",
                "explode(array(0, 1)) AS start",
            )
        )

        def build_covariance_expr(i: int, j: int) -> str:
            sum_var, diff_var = (
                f"pow({_robust_stddev(f'{kind}_{i}_{j}')}, 2)"
                for kind in ("sum", "gap")
            )
            correlation = f"start * zeroifnull(try_divide({sum_var} - {diff_var}, {sum_var} + {diff_var}))"
            return f"{stddevs[i]} * {stddevs[j]} * {1 if i == j else correlation}"

        medians = [f"q_{i}[1]" for i in self.axes]
        return self._models(
            moments, medians, [build_covariance_expr(i, j) for i, j in self.pairs]
        )

    def concentrate(self, features: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step, refitting each model to the closest rows in its group."""
        moment_exprs = {f"s_{i}": name for i, name in enumerate(self.names)}
        moment_exprs |= {
            f"s_{i}_{j}": f"{self.names[i]} * {self.names[j]}" for i, j in self.pairs
        }
        bins = (
            self.with_distance(features, models)
            .withColumn("band", floor(log1p("squared") * _BANDS))
            .groupBy(self.group, "start", "log_det", "band")
            .agg(
                F.expr("count(*) AS n"),
                *(
                    F.expr(f"sum({expr}) AS {alias}")
                    for alias, expr in moment_exprs.items()
                ),
            )
        )
        partition_clause = f"PARTITION BY {self.group}, start"
        remaining_support = f"ceil({self.support} * sum(n) OVER ({partition_clause}))"
        remaining_support += f" - (sum(n) OVER ({partition_clause} ORDER BY band) - n)"
        means = (
            F.expr(f"sum(share * {alias}) / sum(share * n) AS {alias}")
            for alias in moment_exprs
        )
        moments = (
            bins.selectExpr(
                "*", f"least(greatest(double({remaining_support}) / n, 0), 1) AS share"
            )
            .groupBy(self.group, "start")
            .agg(F.sum("n").alias("n_rows"), F.max("log_det").alias("earlier"), *means)
        )
        return self._models(
            moments,
            [f"s_{i}" for i in self.axes],
            [f"(s_{i}_{j} - s_{i} * s_{j}) / {self.narrowing}" for i, j in self.pairs],
        )

    def with_distance(self, df: DataFrame, models: DataFrame) -> DataFrame:
        """Join each group's model and add the ``squared`` distance, using forward substitution."""
        scored = join_lookup(df, models, [self.group])
        for i, name in enumerate(self.names):
            solved_terms = "".join(f" - l_{i}_{j} * z_{j}" for j in range(i))
            scored = scored.withColumn(
                f"z_{i}", F.expr(f"({name} - m_{i}{solved_terms}) / l_{i}_{i}")
            )
        return scored.withColumn(
            "squared", F.expr(" + ".join(f"z_{i} * z_{i}" for i in self.axes))
        )

    def _models(
        self, moments: DataFrame, means: list[str], covariances: list[str]
    ) -> DataFrame:
        models = moments.selectExpr(
            "*", *(f"{mean} AS m_{i}" for i, mean in enumerate(means))
        )
        for (i, j), covariance in zip(self.pairs, covariances):
            residual = covariance + "".join(
                f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)
            )
            diagonal = f"sqrt(greatest({residual}, 0) + {self.ridges[i] ** 2})"
            entry = diagonal if i == j else f"({residual}) / l_{j}_{j}"
            models = models.withColumn(f"l_{i}_{j}", F.expr(entry))
        log_det = " + ".join(f"2 * ln(l_{i}_{i})" for i in self.axes) + " AS log_det"
        output_cols = self.group, "start", "n_rows", "earlier", *self.parameters
        return models.selectExpr(*output_cols, log_det)


def _scope(keys: Sequence[str], depth: int) -> Column:
    """Build a struct grouping key from the first ``depth`` keys, with the rest set to null."""
    masked_keys = (when(lit(i < depth), col(key)) for i, key in enumerate(keys))
    fields = (value.alias(f"key_{i}") for i, value in enumerate(masked_keys))
    return struct(lit(depth).alias("depth"), *fields)


def _quartiles(value_expr: str, resolution: float) -> Column:
    """Aggregate the three quartiles. Rounding limits the distinct values ``percentile`` tracks."""
    return F.expr(
        f"percentile(rint(({value_expr}) / {resolution}) * {resolution}, array(0.25, 0.5, 0.75))"
    )


def _robust_stddev(quartiles: str) -> str:
    """Return SQL that estimates the standard deviation from the quartile nearer to the median."""
    q1, median, q3 = (f"{quartiles}[{i}]" for i in range(3))
    return f"(least({median} - {q1}, {q3} - {median}) / 0.6745)"
