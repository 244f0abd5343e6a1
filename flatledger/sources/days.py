"""Helpers for lists of source-days, the unit in which data is loaded.

Jobs select the days to process and embed them as literals in their query plans to enable
partition pruning. These lists have one entry per source and calendar day, so their size is
independent of the number of offers.
"""

import datetime as dt
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from flatledger.functions.snapshots import NAME_PATTERN

_ARROW_SCHEMA = pa.schema({"source": pa.string(), "ds": pa.date32()})


class SourceDay(NamedTuple):
    """One business day of one source."""

    source: str
    ds: dt.date

    @property
    def file_name(self) -> str:
        """The snapshot file name for this source-day."""
        return f"{self.source}_{self.ds.isoformat().replace('-', '_')}.csv"

    @classmethod
    def of_file(cls, file_name: str) -> Self | None:
        """Parse a snapshot file name into a source-day, or return None if it is invalid."""
        match = re.fullmatch(NAME_PATTERN, file_name)
        try:
            return match and cls(
                match[1], dt.date.fromisoformat(match[2].replace("_", "-"))
            )
        except ValueError:
            return None


def collect_days(df: DataFrame, day: dt.date | None = None) -> list[SourceDay]:
    """Collect the sorted, distinct source-days in ``df``, optionally filtered to ``day``."""
    days_df = day_slice(df, day).select("source", "ds").distinct()
    return sorted(SourceDay(*row) for row in days_df.collect())


def days_to_dataframe(spark: SparkSession, days: Iterable[SourceDay]) -> DataFrame:
    """Convert source-days to a DataFrame with ``source`` and ``ds`` columns."""
    rows = [day._asdict() for day in days]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _ARROW_SCHEMA))


def counts_to_dataframe(
    spark: SparkSession,
    counts: Mapping[SourceDay, Counter[str]],
    columns: Sequence[str],
) -> DataFrame:
    """Convert per-day counts to a DataFrame of ``source``, ``ds`` and the given count columns."""
    schema = pa.schema([*_ARROW_SCHEMA, *((name, pa.int64()) for name in columns)])
    rows = [
        day._asdict() | {c: counter[c] for c in columns}
        for day, counter in counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def day_slice(df: DataFrame, day: dt.date | None) -> DataFrame:
    """Filter ``df`` to one business day, or return it unchanged if ``day`` is None."""
    return df if day is None else df.filter(f"ds = DATE '{day.isoformat()}'")


def source_day_filter(days: Iterable[SourceDay]) -> Column:
    """Build a predicate for the given source-days that can be pushed down to the Parquet scan."""
    conditions = []
    for source, source_days in groupby(sorted(days), lambda day: day.source):
        dates = ", ".join(f"DATE '{day.ds.isoformat()}'" for day in source_days)
        conditions.append((col("source") == source) & expr(f"ds IN ({dates})"))
    return reduce(or_, conditions, lit(False))


def snapshot_file_filter(days: Iterable[SourceDay]) -> Column:
    """Build a predicate matching ``file_name`` against the snapshots of the given source-days."""
    return col("file_name").isin([day.file_name for day in days])
