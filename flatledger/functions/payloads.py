"""Parse JSON payloads from feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from flatledger.functions.evaluation import let

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Group 2 captures the next numeric field value; group 1 captures everything before it.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+-?[0-9]))*+:\s*+)({_NUMBER_PATTERN})'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload_fields(payload: Column) -> Column:
    """Parse the top-level fields of a JSON object into a map of strings, preserving field order.

    Returns null unless the payload is exactly one complete object. This works around two
    limitations of ``from_json``. It normalizes numbers (``1.50`` becomes ``1.5``), so they are
    quoted first. It also ignores content after the first value, so the payload is wrapped in an
    array whose only other element must be a sentinel containing the payload's checksum.
    """
    quoted = regexp_replace(payload, _NEXT_NUMBER_PATTERN, '$1"$2"')
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), quoted, lit(',{"seal":"'), checksum, lit('"}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def validate_and_unwrap(objects: Column) -> Column:
        is_valid = (size(objects) == 2) & (get(objects, 1)["seal"] == checksum)
        return when(is_valid, get(objects, 0))

    return let(parsed, validate_and_unwrap)
