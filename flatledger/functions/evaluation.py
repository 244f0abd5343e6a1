"""Helpers for evaluating expressions conditionally and avoiding repeated evaluation."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform, when


def first_matching_case(cases: Iterable[tuple[Column | str, Column]]) -> Column:
    """Build a CASE WHEN from ordered ``(value, condition)`` pairs; null if none matches."""
    (value, condition), *remaining_cases = cases
    case_expr = when(condition, value)
    for value, condition in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream expressions.

    The optimizer inlines a regular column's expression into every filter on it, which can parse
    a record a dozen times. Generator output is not inlined.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), body), 0)
