"""Skew-aware joins and window functions that stay parallel when one key dominates the data.

Promoted listings, the capital city and private sellers each produce a hot group. Skew is never
handled by dropping or sampling rows: a group is either split or small enough to process whole.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flatledger.sources.scratch import materialize_narrow

# Session config keys and their defaults.
HOT_GROUP_ROWS = "spark.flatledger.hotGroupRows"
BROADCAST_BYTES = "spark.flatledger.broadcastBytes"
TASK_ROWS = "spark.flatledger.taskRows"
_DEFAULTS = {HOT_GROUP_ROWS: 50_000, BROADCAST_BYTES: 64 * 2**20, TASK_ROWS: 250_000}

# Maximum number of hot groups to broadcast. Each remaining group holds less than 0.01% of the
# table, so a shuffle join can handle it.
MAX_BROADCAST_GROUPS = 10_000
# Hash table overhead per row, on top of the size of its values.
_ROW_OVERHEAD_BYTES = 64

BLOCK_COLUMN = "_block"


def get_setting(rows: DataFrame, name: str) -> int:
    """Read one of this module's settings from the Spark session of ``rows``, or use its default."""
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``position``.

    For a ``count`` of up to 1,000, Spark plans a window group limit that also runs before the
    shuffle, so each task emits at most ``count`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("position", row_number().over(window)).filter(
        f"position <= {count:d}"
    )


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1).drop("position")


class HotGroups:
    """A materialized table of hot groups: their ``keys``, ``_group_rows`` and any other columns."""

    def __init__(self, stored: DataFrame, keys: Sequence[str]):
        self._groups = stored.withColumn("_group", _group(keys)).drop(*keys)

    @cached_property
    def count(self) -> int:
        """The number of hot groups."""
        return self._groups.count()

    def mark(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Add the hot group columns to ``rows`` using a left or inner join."""
        keyed = rows.withColumn("_group", _group(keys))
        if self.count <= MAX_BROADCAST_GROUPS:
            # With no hot groups, the constant false filter lets the optimizer remove the join.
            groups = broadcast(self._groups.filter(lit(self.count > 0)))
            return keyed.join(groups, "_group", how).drop("_group")
        by_size = self._groups.orderBy(desc("_group_rows"), "_group")
        largest = broadcast(by_size.limit(MAX_BROADCAST_GROUPS))
        remaining = keyed.join(largest, "_group", "left_anti").join(
            self._groups, "_group", how
        )
        return keyed.join(largest, "_group").unionByName(remaining).drop("_group")


def get_hot_group_sizes(
    rows: DataFrame, keys: Sequence[str], above: int | None = None
) -> DataFrame:
    """Return the ``keys`` and ``_group_rows`` of groups with more than ``above`` rows."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_group_rows"))
    return sizes.filter(f"_group_rows > {above or get_setting(rows, HOT_GROUP_ROWS):d}")


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], above: int | None = None
) -> HotGroups:
    """Find groups with more than ``above`` rows in one pass, and materialize them for reuse."""
    return HotGroups(materialize_narrow(get_hot_group_sizes(rows, keys, above)), keys)


def repartition_by_key(
    rows: DataFrame,
    key: str,
    reducer: Callable[[DataFrame], DataFrame],
    total: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition about ``total`` rows by ``key`` into ``num_partitions`` partitions.

    By default, each partition gets about ``TASK_ROWS`` rows. Only rows with hot keys are buffered
    before the shuffle, where ``reducer`` reduces them to a few rows.
    """
    regular_rows, hot_rows = _split_by_hot_keys(
        rows, key, _find_hot_keys(rows, key, total)
    )
    return regular_rows.unionByName(reducer(hot_rows)).repartition(
        num_partitions or _task_count(rows, total), key
    )


def deduplicate_wide_rows(rows: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates from a wide table, processing about ``TASK_ROWS`` rows per task.

    A plain ``distinct`` first aggregates a whole input split in a hash table. That only helps for
    rows with too many duplicates to send to one task. All other rows are repartitioned first: by
    ``key`` and, for hot keys, also by a hash of the whole row.
    """
    total = rows.count()
    if total <= get_setting(rows, TASK_ROWS):
        return rows.distinct()
    digest = when(isnotnull("_group_rows"), xxhash64(*rows.columns)).alias("_digest")
    marked = rows.join(
        _find_hot_keys(rows, key, total), col(key).eqNullSafe(col("_hot")), "left"
    )
    marked = marked.select(*rows.columns, digest)
    hot_digests = _find_hot_keys(marked.filter("_digest IS NOT NULL"), "_digest", total)
    regular_rows, hot_rows = _split_by_hot_keys(marked, "_digest", hot_digests)
    repartitioned = regular_rows.union(hot_rows.distinct()).repartition(
        _task_count(rows, total), key, "_digest"
    )
    return repartitioned.distinct().drop("_digest")


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    slice_rows: int | None = None,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Equi-join, salting each hot group of ``rows`` into buckets of about ``slice_rows`` rows.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.
    ``other`` is replicated only for hot groups, once per bucket. Pass ``hot`` if those groups
    are already known.
    """
    slice_rows = slice_rows or get_setting(rows, HOT_GROUP_ROWS)
    hot = hot or find_hot_groups(rows, keys, slice_rows)
    if hot.count:
        num_buckets = f"coalesce(ceil(_group_rows / {slice_rows:d}), 1)"
        rows = hot.mark(rows, keys).selectExpr(
            *rows.columns,
            f"IF({num_buckets} = 1, 0, pmod(xxhash64({spread_by}), {num_buckets})) AS _slice",
        )
        other = hot.mark(other, keys).selectExpr(
            *other.columns, f"explode(sequence(0, {num_buckets} - 1)) AS _slice"
        )
        keys = [*keys, "_slice"]
    # Force a sort-merge join: the planner ignores rows added by explode and may broadcast too many.
    return rows.join(other.hint("merge"), list(keys), how).drop("_slice")


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast threshold."""
    return _estimate_size_bytes(stored) <= get_setting(stored, BROADCAST_BYTES)


@lru_cache(maxsize=8)
def _estimate_size_bytes(stored: DataFrame) -> int:
    size_expr = (
        f"coalesce(sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0)"
    )
    return stored.selectExpr(size_expr).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotGroups | None = None,
) -> DataFrame:
    """Join to a materialized lookup table with one row per join key.

    Uses a broadcast join if the table's estimated size is small enough, otherwise a salted join.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, spread_by="*", how=how, hot=hot)


def split_hot_groups(rows: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Add ``BLOCK_COLUMN``, set to ``block`` for hot groups and to null for all other groups."""
    marked = find_hot_groups(rows, keys).mark(rows, keys)
    return marked.withColumn(BLOCK_COLUMN, when(isnotnull("_group_rows"), block)).drop(
        "_group_rows"
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group.

    ``rows`` must have a ``BLOCK_COLUMN`` that is non-decreasing in ``order``. Blocks are sorted
    independently, and only the last row of each is carried over to the next.
    """
    value = struct(*columns)
    window = Window.partitionBy("_place").orderBy(*order)
    return (
        _with_block_carry(rows, keys, max_by(value, struct(*order)), last)
        .withColumn("previous", coalesce(lag(value).over(window), "_carry"))
        .drop("_carry", "_place")
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``, the cumulative sum of ``value`` within the group, including the current row.

    ``rows`` must have a ``BLOCK_COLUMN`` that is non-decreasing in ``order``. Blocks are sorted
    independently, and only the total of each is carried over to the next.
    """
    window = Window.partitionBy("_place").orderBy(*order)
    block_running_total = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_block_carry(rows, keys, F.sum(value), F.sum)
        .withColumn(name, block_running_total + zeroifnull("_carry"))
        .drop("_carry", "_place")
    )


def _task_count(rows: DataFrame, total: int) -> int:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total / get_setting(rows, TASK_ROWS)), parallelism)


def _find_hot_keys(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Return a broadcast-sized table of hot ``key`` values as ``_hot``, with ``_group_rows``."""
    threshold = max(get_setting(rows, HOT_GROUP_ROWS), total // MAX_BROADCAST_GROUPS)
    return broadcast(
        get_hot_group_sizes(rows, [key], threshold).withColumnRenamed(key, "_hot")
    )


def _split_by_hot_keys(
    rows: DataFrame, key: str, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular rows and hot-key rows, given the result of ``_find_hot_keys``."""
    is_hot = col(key).eqNullSafe(col("_hot"))
    return rows.join(hot, is_hot, "left_anti"), rows.join(hot, is_hot, "left_semi")


def _group(keys: Sequence[str]) -> Column:
    """Pack ``keys`` into a struct to form a null-safe join key, independent of column names."""
    return struct(*(col(key).alias(f"_{i}") for i, key in enumerate(keys)))


def _with_block_carry(
    rows: DataFrame,
    keys: Sequence[str],
    block_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add ``_place``, the group and block key, and ``_carry``, an aggregate of preceding blocks."""
    # Unlike plain columns, structs match in an equi-join even when their fields are null.
    keyed = rows.withColumn("_place", struct(*keys, BLOCK_COLUMN))
    window = Window.partitionBy(*(f"_place.{key}" for key in keys)).orderBy("_place")
    preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
    carry_values = (
        keyed.filter(isnotnull(BLOCK_COLUMN))
        .groupBy("_place")
        .agg(block_agg.alias("_summary"))
        .select("_place", combine("_summary").over(preceding_blocks).alias("_carry"))
    )
    return keyed.join(carry_values, "_place", "left")
