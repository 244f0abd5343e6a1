"""Validate and cast records from source feeds and snapshot files."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, isnull, some

from flatledger.functions import snapshots
from flatledger.functions.evaluation import with_optimizer_barrier, first_matching_case
from flatledger.functions.numbers import to_float, to_int, to_money
from flatledger.functions.payloads import parse_payload_fields
from flatledger.operators.catalog import with_snapshot_day
from flatledger.operators.tracker import SOURCE_DAY_KEY
from flatledger.schemas import OFFER, STAGING

_NUMBER_PARSERS = {"no_rooms": to_int, "price": to_money, "area": to_float}


class UnknownFieldError(ValueError):
    """Raised when a source provides a column that is not an offer field."""


def check_field_names(names: Iterable[str]) -> None:
    """Reject columns outside the staging schema. Missing columns are allowed and become null."""
    unknown = sorted(set(names) - set(STAGING.names))
    if unknown:
        raise UnknownFieldError(f"not offer fields: {', '.join(unknown)}")


def parse_payloads(feed: DataFrame) -> DataFrame:
    """Parse JSON into typed staging rows; invalid records get a ``problem`` and null offer fields.

    ``layout`` lists the record's field names in their original order.
    """
    field_exprs = ", ".join(
        f"nullif(fields['{name}'], '') AS {name}" for name in OFFER.names
    )
    records = feed.withColumn(
        "fields", with_optimizer_barrier(parse_payload_fields(col("payload")))
    )
    records = records.withColumn("texts", F.expr(f"struct({field_exprs})"))
    typed = _with_offer_fields(records, [("malformed", isnull("fields"))])
    return typed.selectExpr(
        "record_id", "map_keys(fields) AS layout", "problem", *STAGING.names
    )


def check_batches(parsed: DataFrame) -> DataFrame:
    """Validate the field names in ``parse_payloads`` output per source and day.

    ``verdict`` is ``ok`` if all records have the same known fields in the same order. ``refusal``
    is the reason to reject the batch, if any; schema errors take precedence over invalid values.
    """
    known_fields = ", ".join(f"'{name}'" for name in OFFER.names)
    layouts = (
        parsed.groupBy(*SOURCE_DAY_KEY, "layout")
        .agg(
            count("*").alias("n"),
            *(
                F.expr(f"any(problem = '{name}') AS bad_{name}")
                for name in _NUMBER_PARSERS
            ),
        )
        .selectExpr(
            "*",
            f"posexplode_outer(array_except(layout, array({known_fields}))) AS (at, unknown)",
        )
    )
    # The explode yields one row per unknown field, so count only the first row of each layout.
    is_first = "coalesce(at, 0) = 0"
    bad_value = first_matching_case(
        (f"bad_{name}", some(f"bad_{name}")) for name in _NUMBER_PARSERS
    )
    verdict = """CASE WHEN n_malformed > 0 THEN 'malformed'
                      WHEN n_layouts > 1 THEN 'multiple_schemas'
                      WHEN size(unknown) > 0 THEN 'unknown_field' ELSE 'ok' END"""
    return (
        layouts.groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.expr(f"sum(IF({is_first}, n, 0)) AS n_records"),
            F.expr("sum(IF(layout IS NULL, n, 0)) AS n_malformed"),
            F.expr(f"count_if({is_first} AND layout IS NOT NULL) AS n_layouts"),
            F.expr("sort_array(collect_set(unknown)) AS unknown"),
            bad_value.alias("bad_value"),
        )
        .withColumns(
            {"unknown_fields": array_join("unknown", ","), "verdict": F.expr(verdict)}
        )
        .withColumn("refusal", F.expr("coalesce(nullif(verdict, 'ok'), bad_value)"))
        .drop("unknown", "bad_value")
    )


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``texts``, a struct of the raw fields in ``csv_line``, or null for a malformed line."""
    split = lines.withColumn(
        "fields", with_optimizer_barrier(snapshots.split_record_fields(col("csv_line")))
    )
    return split.withColumn(
        "texts", with_optimizer_barrier(snapshots.decode_fields("fields"))
    ).drop("fields")


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Add ``problem`` and the staging columns to rows of ``file_name`` and ``csv_line``.

    Invalid records have null staging columns. Lines from non-snapshot files are dropped.
    """
    records = with_raw_fields(with_snapshot_day(lines))
    checks = [
        ("shape", isnull("texts")),
        ("ds", F.expr("texts.ds IS DISTINCT FROM string(ds)")),
        ("source", F.expr("texts.source IS DISTINCT FROM source")),
    ]
    return _with_offer_fields(records, checks).selectExpr(
        *lines.columns,
        "problem",
        "IF(problem IS NULL, ds, NULL) AS ds",
        "IF(problem IS NULL, source, NULL) AS source",
        *OFFER.names,
    )


def _with_offer_fields(
    records: DataFrame, checks: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Cast ``texts`` to offer columns; ``problem`` is the first failed check or invalid number."""
    typed = records.withColumns(
        {name: parser(col(f"texts.{name}")) for name, parser in _NUMBER_PARSERS.items()}
    )
    number_checks = [
        (name, F.expr(f"texts.{name} IS NOT NULL AND {name} IS NULL"))
        for name in _NUMBER_PARSERS
    ]
    field_exprs = {
        name: name if name in _NUMBER_PARSERS else f"texts.{name}"
        for name in OFFER.names
    }
    return typed.withColumn(
        "problem", first_matching_case([*checks, *number_checks])
    ).withColumns(
        {
            name: F.expr(f"IF(problem IS NULL, {expr}, NULL)")
            for name, expr in field_exprs.items()
        }
    )
