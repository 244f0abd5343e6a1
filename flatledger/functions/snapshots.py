"""The snapshot format: file names and CSV records.

A snapshot contains one source's observations for one day and is named ``<source>_YYYY_MM_DD.csv``.
It is UTF-8 without a header. Each record has the 16 staging columns and ends in CRLF. Null is
an empty field; fields with a comma, quote or line break are quoted, with embedded quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    translate,
    when,
)
from pyspark.sql.types import StructField

from flatledger.schemas import STAGING, STRING

RECORD_DELIMITER = "\r\n"
NAME_PATTERN = r"(?s)(.+)_([0-9]{4}_[0-9]{2}_[0-9]{2})\.csv"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},){{{len(STAGING) - 1}}}{_FIELD_PATTERN}\z"


def snapshot_name(source: Column | str = "source", day: Column | str = "ds") -> Column:
    """Build the snapshot file name for a source and day."""
    return format_string("%s_%s.csv", source, date_format(day, "yyyy_MM_dd"))


def snapshot_source(file_name: Column | str) -> Column:
    """Extract the source from a snapshot file name."""
    return regexp_extract(file_name, rf"\A{NAME_PATTERN}\z", 1)


def snapshot_day(file_name: Column | str) -> Column:
    """Parse the date from a snapshot file name; null for other files and invalid dates."""
    raw_date = regexp_extract(file_name, rf"\A{NAME_PATTERN}\z", 2)
    return translate(raw_date, "_", "-").try_cast("date")


def encode_record() -> Column:
    """Serialize a row's staging columns as one CSV record.

    Spark's CSV writer is not used because, with CRLF as the record delimiter, it also converts
    line feeds inside a title to CRLF.
    """
    return expr(f"concat_ws(',', {', '.join(map(_encode_field, STAGING))})")


def _encode_field(field: StructField) -> str:
    name = field.name
    if field.dataType != STRING:
        return f"coalesce(string({name}), '')"
    needs_quotes = " OR ".join(f"contains({name}, '{char}')" for char in ',"\r\n')
    return f"""IF({needs_quotes}, '"' || replace({name}, '"', '""') || '"', coalesce({name}, ''))"""


def is_properly_quoted(record: Column) -> Column:
    """Check whether a record has valid CSV quoting, regardless of its field count."""
    return record.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z")


def sanitize_record(line: Column) -> Column:
    """Escape a line if needed so it reads back as exactly one record, regardless of adjacent lines.

    An unescaped quote or line break would merge or split records, and a byte order mark could be
    stripped. Such a line is already malformed, and remains invalid as a single quoted field.
    """
    quoted = concat(lit('"'), replace(line, lit('"'), lit('""')), lit('"'))
    return when(is_properly_quoted(line) & ~line.startswith("\ufeff"), line).otherwise(
        quoted
    )


def split_record_fields(record: Column) -> Column:
    """Split a record into raw fields; null unless there are exactly 16 with valid quoting."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(record.contains('"'), raw_fields).otherwise(split(record, ","))
    return when(record.rlike(_RECORD_PATTERN), fields)


def decode_fields(fields: str) -> Column:
    """Decode a column of ``split_record_fields`` output into a struct of the staging columns.

    Values are unquoted strings; empty fields become null.
    """

    def unquote(field: str) -> str:
        unescaped = (
            f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        )
        return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                        WHEN startswith({field}, '"') THEN {unescaped} ELSE {field} END"""

    field_exprs = (
        f"{unquote(f'{fields}[{i}]')} AS {name}" for i, name in enumerate(STAGING.names)
    )
    return expr(f"IF({fields} IS NULL, NULL, struct({', '.join(field_exprs)}))")


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line opens or closes a multiline quoted field."""
    return ~line.rlike(r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z')
