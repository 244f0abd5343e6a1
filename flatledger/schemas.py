"""Schemas for all tables. Schemas are always explicit, never inferred."""

import datetime as dt
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Business key: the offer ID assigned by the source site.
OFFER_ID = "offer_source_id"
# Sentinel price_end for a price period that is still open.
OPEN_END_DATE = dt.date(9999, 12, 31)


class DefinitionError(ValueError):
    """Raised when a table does not match its definition."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_OFFER_BASE = build_schema(
    offer_source_id=STRING,
    offer_type=STRING,
    offer_title=STRING,
    offer_url=STRING,
    offer_location_raw=STRING,
    province=STRING,
    county=STRING,
    city=STRING,
    district=STRING,
    neighbourhood=STRING,
    no_rooms=INT,
    price=MONEY,
    area=FloatType(),
)

# One offer as provided by a source. offer_source is the advertiser, not the site.
OFFER = build_schema(_OFFER_BASE, offer_source=STRING)

# One row per sighting: an offer as observed on site `source` on business date `ds`.
STAGING = build_schema(build_schema(ds=DATE, source=STRING), OFFER)

# One row per SCD2 version: a period during which an offer's price was unchanged.
HISTORY = build_schema(
    build_schema(sk_offer=LONG, offer_source=STRING),
    _OFFER_BASE,
    offer_first_seen=DATE,
    offer_last_seen=DATE,
    offer_days_total=INT,
    row_actv_flg=BOOLEAN,
    price_start=DATE,
    price_end=DATE,
)

# Version attributes that keep their first-seen values (SCD Type 0).
FIXED_ATTRIBUTES = StructType(
    [
        field
        for field in HISTORY
        if field in OFFER.fields and field.name not in (OFFER_ID, "price")
    ]
)
# Fixed attributes as stored by the history revision in which the offer first appeared.
ATTRIBUTES = build_schema(
    build_schema(offer_source_id=STRING, attributes_revision=LONG), FIXED_ATTRIBUTES
)
# References to a version's fixed attributes: the base table row for base_key, otherwise ATTRIBUTES.
POINTERS = build_schema(base_key=LONG, attributes_revision=LONG)
# A version without its fixed attributes.
PERIOD = build_schema(
    StructType([field for field in HISTORY if field not in FIXED_ATTRIBUTES.fields]),
    POINTERS,
)

# Change records: a version's state after a day's merge, in stored and published form.
_CHANGE_METADATA = build_schema(revision=LONG, ds=DATE, change=STRING)
PERIOD_CHANGE = build_schema(_CHANGE_METADATA, PERIOD)
CHANGE_FEED = build_schema(_CHANGE_METADATA, HISTORY)

# One row per offer in the day being merged, with its matched version and merge action.
WORKING_SET = build_schema(
    build_schema(sk_offer=LONG, offer_source=STRING),
    _OFFER_BASE,
    etl_action=STRING,
    ds=DATE,
)

# ETL load tracker. A day may have several rows; a step is complete if any row marks it as loaded.
TRACKER = build_schema(
    table_name=STRING,
    ds=DATE,
    stg_loaded=BOOLEAN,
    stg_load_ts=TIMESTAMP_NTZ,
    dwh_loaded=BOOLEAN,
    dwh_load_ts=TIMESTAMP_NTZ,
)

START_URLS = build_schema(listing_url=STRING)
PLACES = build_schema(slug=STRING, is_selected=BOOLEAN, is_expandable=BOOLEAN)
_FETCH_METADATA = build_schema(
    page_id=LONG,
    ds=DATE,
    source=STRING,
    listing_url=STRING,
    page_idx=INT,
    fetched_at=TIMESTAMP_NTZ,
)
PAGES = build_schema(_FETCH_METADATA, html=STRING)
# Fetched pages stored as raw response bytes.
RAW_PAGES = build_schema(_FETCH_METADATA, body=BinaryType())
FEED_RECORDS = build_schema(record_id=LONG, source=STRING, ds=DATE, payload=STRING)
SNAPSHOT_LINES = build_schema(line_id=LONG, file_name=STRING, csv_line=STRING)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def check_columns(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``DefinitionError`` if column names, order or types differ from ``expected``."""
    column_specs = (
        [field.simpleString() for field in schema] for schema in (actual, expected)
    )
    for position, (actual_col, expected_col) in enumerate(
        zip_longest(*column_specs, fillvalue="absent"), 1
    ):
        if actual_col != expected_col:
            raise DefinitionError(
                f"column {position} of {table_name} is {actual_col}, not {expected_col}"
            )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer prunes from query plans."""
    return conform_to_schema(spark.range(0).limit(0), schema)
