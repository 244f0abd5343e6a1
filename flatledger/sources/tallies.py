"""Row counts and other metrics observed during a write, without an extra scan.

Observe the DataFrame after its last shuffle. Spark then counts each task's metrics exactly once,
even if the task or an upstream stage is retried.
"""

from collections import Counter
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

# Observations do not support grouping, but a frequent-items sketch is exact up to its capacity.
_MAX_KEYS = 1_000_000


class WriteMetrics:
    """Collects row counts by ``keys`` and overall aggregate ``measures`` for a single write.

    Both are SQL expressions. Keys are returned as strings, and only the last may contain spaces.
    """

    def __init__(self, *keys: str, **measures: str):
        self._keys, self._measures = keys, measures
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached and its rows unchanged."""
        group_key = concat_ws(
            " ", *(F.expr(f"coalesce(string({key}), '')") for key in self._keys)
        )
        metric_exprs = self._measures | {"_total": "count(*)"}
        if self._keys:
            metric_exprs["_by_key"] = f"approx_top_k(_key, {_MAX_KEYS}, {_MAX_KEYS})"
        metrics = (F.expr(expr).alias(name) for name, expr in metric_exprs.items())
        return (
            df.withColumn("_key", group_key)
            .observe(self._observation, *metrics)
            .drop("_key")
        )

    def counts(self) -> Counter[tuple[str, ...]]:
        """Return the row count per key. Available after the write completes."""
        key_counts = self._figures.get("_by_key") or []
        max_splits = len(self._keys) - 1
        counts = Counter(
            {tuple(key.split(" ", max_splits)): count for key, count in key_counts}
        )
        if counts.total() != self._figures.get("_total", 0):
            raise OverflowError(f"one write cannot count more than {_MAX_KEYS} keys")
        return counts

    def __getitem__(self, measure: str) -> Any:
        """Return the value of a measure. Available after the write completes."""
        return self._figures.get(measure)

    @cached_property
    def _figures(self) -> dict[str, Any]:
        return self._observation.get
