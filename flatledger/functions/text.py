"""Helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since snapshot files cannot distinguish the two."""
    return nullif(text, lit(""))


def literal_pattern(text: str) -> str:
    """Build a Java regular expression that matches ``text`` literally."""
    return rf"\Q{text}\E"
