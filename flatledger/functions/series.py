"""Process sorted arrays, such as an offer's dates, without exploding them into rows.

Pass plain column references: these expressions evaluate their argument once per element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, sequence, size, zip_with

from flatledger.functions.evaluation import let


def map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine(previous, item)`` to each adjacent pair in a non-empty array."""
    pair_count = size(items) - 1
    return zip_with(
        F.slice(items, 1, pair_count), F.slice(items, 2, pair_count), combine
    )


def split_runs(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split a non-empty array into subarrays wherever ``is_boundary(previous, item)`` is true."""
    count = size(items)
    boundaries = F.filter(
        sequence(lit(0), count),
        lambda i: (i == 0)
        | (i == count)
        | is_boundary(get(items, i - 1), get(items, i)),
    )

    def slice_run(start: Column, end: Column) -> Column:
        return F.slice(items, start + 1, end - start)

    return let(boundaries, lambda offsets: map_adjacent_pairs(offsets, slice_run))
