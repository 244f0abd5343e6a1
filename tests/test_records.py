"""Tests for JSON and CSV record validation. The corrupt records are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, map_keys

from flatledger.functions.payloads import parse_payload_fields
from flatledger.operators import records
from flatledger.schemas import FEED_RECORDS, SNAPSHOT_LINES
from tests.support import day, create_df, values


def feed(spark, batches):
    rows = [
        (source, payload)
        for source, payloads in batches.items()
        for payload in payloads
    ]
    indexed_rows = [
        (i, source, day("11-02"), payload) for i, (source, payload) in enumerate(rows)
    ]
    return create_df(
        spark,
        (dict(zip(FEED_RECORDS.names, row)) for row in indexed_rows),
        FEED_RECORDS,
    )


def test_payloads_are_accepted_exactly_when_they_are_json_objects(spark):
    rng = random.Random(0)
    valid_json = r'{"a": "x: 1, \"y\":2\\", "b" : -1.50e+3, "c": [1, {"d": 0}], "é": null, "f": true}'
    payloads = [
        valid_json,
        "{}",
        " {} ",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "null",
        "7",
    ]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        payloads.append(
            valid_json[:pos]
            + rng.choice([*'{}[]",:\\0.e- \n', ""])
            + valid_json[pos + rng.randrange(2) :]
        )

    def parse_field_names(payload):
        try:
            parsed = json.loads(payload, parse_constant=int)
        except ValueError:
            return None
        return list(parsed) if isinstance(parsed, dict) else None

    names = map_keys(parse_payload_fields(col("payload")))
    parsed_df = feed(spark, {"demo": payloads}).withColumn("names", names)
    assert values(parsed_df, "record_id", "payload", "names") == [
        (i, payload, parse_field_names(payload)) for i, payload in enumerate(payloads)
    ]


def test_values_are_cast_strictly(spark):
    cases = {
        r'{"offer_title": 1.50, "no_rooms": "3"}': (None, "1.50", 3, None),
        r'{"price": 10.005, "area": null}': (None, None, None, Decimal("10.01")),
        r'{"offer_title": " ł\n", "no_rooms": "", "price": "1e3"}': (
            None,
            " ł\n",
            None,
            1000,
        ),
        r'{"Offer_Title": "x", "price": -0.005}': (None, None, None, Decimal("-0.01")),
        r'{"offer_title": "x", "no_rooms": 3.0}': ("no_rooms", None, None, None),
        r'{"no_rooms": 2147483648}': ("no_rooms", None, None, None),
        r'{"price": " 5"}': ("price", None, None, None),
        r'{"price": 99999999.995, "area": "x"}': ("price", None, None, None),
        r'{"area": 1e39}': ("area", None, None, None),
        r'{"area": true}': ("area", None, None, None),
        None: ("malformed", None, None, None),
    }
    parsed_df = records.parse_payloads(feed(spark, {"demo": cases}))
    actual = values(
        parsed_df, "record_id", "problem", "offer_title", "no_rooms", "price"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_batch_validation_reports_schema_errors_before_value_errors(spark):
    batches = {
        "all lack a field": ['{"city": "a"}', '{"city": null}'],
        "bad value": ['{"price": 1}', '{"price": "dużo"}'],
        "cut off": ['{"floor": 1}', '{"floor"'],
        "extra field": ['{"floor": 1, "price": "dużo"}'],
        "reordered": ['{"city": "a", "price": 1}', '{"price": 1, "city": "a"}'],
    }
    validated_df = records.check_batches(records.parse_payloads(feed(spark, batches)))
    assert values(validated_df, "source", "refusal") == [
        ("all lack a field", None),
        ("bad value", "bad_price"),
        ("cut off", "malformed"),
        ("extra field", "unknown_field"),
        ("reordered", "multiple_schemas"),
    ]


def test_unknown_field_error_includes_field_name():
    records.check_field_names(["ds", "source", "price"])
    with pytest.raises(records.UnknownFieldError, match="floor"):
        records.check_field_names(["price", "floor"])


def test_snapshot_fields_are_parsed_by_position(spark):
    def make_line(prefix="2020-11-02,my_site", title="", numbers=",,"):
        return f"{prefix},A1,rent,{title},,,,,,,,{numbers},"

    cases = {
        make_line(title='" a ""b"",\r\nc\\"', numbers="2,1,40"): (
            None,
            ' a "b",\r\nc\\',
            1,
        ),
        make_line(title="NULL", numbers='"","-1.005",'): (
            None,
            "NULL",
            Decimal("-1.01"),
        ),
        make_line(title='""'): (None, None, None),
        make_line(title='a"b'): ("shape", None, None),
        make_line(title='"a"b'): ("shape", None, None),
        make_line(title="a,b"): ("shape", None, None),
        make_line() + "\n": ("shape", None, None),
        make_line(prefix="2020-11-2,my_site"): ("ds", None, None),
        make_line(prefix="2020-11-02,"): ("source", None, None),
        make_line(numbers="2 ,x,"): ("no_rooms", None, None),
        make_line(numbers=',"1,5",'): ("price", None, None),
        make_line(numbers=",,Infinity"): ("area", None, None),
    }
    rows = [
        {"line_id": i, "file_name": name, "csv_line": line}
        for i, line in enumerate(cases)
        for name in (
            "my_site_2020_11_02.csv",
            "my_site_2020_11_31.csv",
            "my_site_2020_11_02.csv\n",
        )
    ]
    parsed_df = records.parse_snapshot_lines(create_df(spark, rows, SNAPSHOT_LINES))
    actual = values(parsed_df, "line_id", "problem", "offer_title", "price")
    assert [row[1:] for row in actual] == list(cases.values())
