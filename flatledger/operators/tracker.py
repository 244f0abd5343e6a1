"""Derive the load status of each source and day from the load tracker.

The tracker has only a few rows per source and day, so windows partitioned by source stay small.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, every, expr, greatest, lit

from flatledger.schemas import TRACKER

SOURCE_DAY_KEY = ["source", "ds"]
# The tracker identifies a source by its staging table name.
TABLE_PREFIX = "stg_"
# The high-water mark of a source that has never been merged.
DEFAULT_HIGH_WATER_MARK = dt.date(1990, 1, 1)


def with_source(tracker: DataFrame) -> DataFrame:
    """Filter the tracker to staging tables and derive ``source`` from the table name."""
    return tracker.filter(f"startswith(table_name, '{TABLE_PREFIX}')").withColumn(
        "source", expr(f"substring(table_name, {len(TABLE_PREFIX) + 1})")
    )


def get_day_states(tracker: DataFrame) -> DataFrame:
    """Return the staged and merged flags, and their latest timestamps, per source and day."""
    return (
        with_source(tracker)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            expr("any(stg_loaded IS TRUE) AS staged"),
            expr("max(IF(stg_loaded, stg_load_ts, NULL)) AS staged_at"),
            expr("any(dwh_loaded IS TRUE) AS merged"),
            expr("max(IF(dwh_loaded, dwh_load_ts, NULL)) AS merged_at"),
        )
    )


def aggregate_tracker(tracker: DataFrame) -> DataFrame:
    """Aggregate the tracker to one row per source and day, preserving its schema."""
    states = get_day_states(tracker).withColumn(
        "source", expr(f"'{TABLE_PREFIX}' || source")
    )
    return states.toDF(*TRACKER.names)


def roll_up_tracker_rows(tracker: DataFrame) -> DataFrame:
    """Compact the tracker with ``aggregate_tracker``, keeping rows for non-staging tables as is."""
    non_staging_rows = tracker.filter(
        f"startswith(table_name, '{TABLE_PREFIX}') IS NOT TRUE"
    )
    return aggregate_tracker(tracker).unionByName(non_staging_rows)


def get_merged_days(tracker: DataFrame) -> DataFrame:
    """Return the days logged as merged."""
    return with_source(tracker).filter("dwh_loaded").select(*SOURCE_DAY_KEY).distinct()


def filter_unstaged_days(days: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the rows of ``days`` that are not logged as staged."""
    return days.join(
        with_source(tracker).filter("stg_loaded"), SOURCE_DAY_KEY, "left_anti"
    )


def get_pending_days(tracker: DataFrame) -> DataFrame:
    """Return staged days after their source's high-water mark, which are ready to merge."""
    return _get_days_in_state(tracker, "pending")


def late_days(tracker: DataFrame) -> DataFrame:
    """Return staged days that were never merged and are behind their source's high-water mark."""
    return _get_days_in_state(tracker, "late")


def get_expired_days(tracker: DataFrame, retention_days: int) -> DataFrame:
    """Return merged days at least ``retention_days`` before their source's high-water mark."""
    return (
        _with_high_water_mark(get_day_states(tracker))
        .filter(f"merged AND datediff(high_water_mark, ds) >= {retention_days:d}")
        .select(*SOURCE_DAY_KEY)
    )


def row_counts(rows: DataFrame, count_column: str = "n_rows") -> DataFrame:
    """Count the rows for each source and day."""
    return rows.groupBy(*SOURCE_DAY_KEY).agg(count("*").alias(count_column))


def load_status(tracker: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the load state and row count of every source and day in the tracker or staging."""
    days = (
        get_day_states(tracker)
        .join(row_counts(staging), SOURCE_DAY_KEY, "full")
        .fillna({"staged": False, "merged": False, "n_rows": 0})
    )
    return _with_state(days).selectExpr(
        *SOURCE_DAY_KEY,
        "staged",
        "staged_at",
        "merged",
        "merged_at",
        "high_water_mark",
        "n_rows",
        "state",
    )


def summarize_backlog(status: DataFrame) -> DataFrame:
    """Summarize ``load_status`` as each source's high-water mark and pending day and row counts."""
    return status.groupBy("source", "high_water_mark").agg(
        expr("count_if(state = 'pending') AS n_pending_days"),
        expr("sum(IF(state = 'pending', n_rows, 0)) AS n_pending_rows"),
    )


def classify_arrivals(tracker_rows: DataFrame, known_days: DataFrame) -> DataFrame:
    """Classify each newly staged day as on time or late.

    ``tracker_rows`` are ordered by staging time. Only a day's first arrival is considered, and
    ``known_days`` are treated as arriving before all of them. A day is flagged ``is_late`` unless
    it is after ``high_water_mark``, the latest day previously received from the same source.
    """
    first_arrivals = (
        with_source(tracker_rows)
        .filter("stg_loaded")
        .selectExpr(*SOURCE_DAY_KEY, "stg_load_ts", "true AS is_new")
        .unionByName(known_days.selectExpr(*SOURCE_DAY_KEY, "false AS is_new"), True)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(F.min("stg_load_ts").alias("arrived_at"), every("is_new").alias("is_new"))
    )
    window = (
        Window.partitionBy("source")
        .orderBy("is_new", asc_nulls_last("arrived_at"), "ds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_arrivals.withColumn(
            "high_water_mark",
            greatest(F.max("ds").over(window), lit(DEFAULT_HIGH_WATER_MARK)),
        )
        .filter("is_new")
        .selectExpr(
            *SOURCE_DAY_KEY,
            "arrived_at",
            "high_water_mark",
            "ds <= high_water_mark is_late",
        )
    )


def _with_high_water_mark(days: DataFrame) -> DataFrame:
    high_water_mark = f"coalesce(max(IF(merged, ds, NULL)) OVER (PARTITION BY source), DATE '{DEFAULT_HIGH_WATER_MARK}')"
    return days.withColumn("high_water_mark", expr(high_water_mark))


def _with_state(days: DataFrame) -> DataFrame:
    state = """CASE WHEN merged THEN 'merged' WHEN NOT staged THEN 'unstaged'
                    WHEN ds > high_water_mark THEN 'pending' ELSE 'late' END"""
    return _with_high_water_mark(days).withColumn("state", expr(state))


def _get_days_in_state(tracker: DataFrame, state: str) -> DataFrame:
    return (
        _with_state(get_day_states(tracker))
        .filter(f"state = '{state}'")
        .select(*SOURCE_DAY_KEY)
    )
