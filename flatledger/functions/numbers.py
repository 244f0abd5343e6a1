"""Strict numeric parsing. Strings that are not valid for the target type return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from flatledger.schemas import MONEY

# Unlike Spark's casts, these patterns reject padding, "NaN" and type suffixes such as "5d".
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_money(text: Column) -> Column:
    """Parse an amount below 100 million, rounding half away from zero to two decimal places."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY))


def to_float(text: Column) -> Column:
    """Parse a finite single-precision float."""
    number = text.try_cast("float")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def rounded_mean(column: str) -> Column:
    """Aggregate a money column to its exact mean, rounded half away from zero to whole units.

    ``round(avg(x))`` would round twice, because a decimal average keeps only six decimal places.
    """
    total = f"sum(CAST({column} AS DECIMAL(20, 2)))"
    count = f"nullif(count({column}), 0)"
    return expr(f"(2 * {total} + IF({total} < 0, -{count}, {count})) DIV (2 * {count})")
