"""Helpers for building test tables and comparing results. All adverts, sites and people are fictional."""

import datetime as dt
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from flatledger.schemas import OFFER
from flatledger.sources.tables import INPUT_SCHEMAS, table_path

RENT_LISTING = "https://flats.example/wynajem/mieszkanie/krakow/"


def day(text):
    """Parse a ``YYYY-MM-DD`` or ``MM-DD`` date. The year defaults to 2020."""
    return dt.date.fromisoformat(text if len(text) == 10 else f"2020-{text}")


def sighting(offer_id, ds, price, source="demo", **fields):
    defaults = dict.fromkeys(OFFER.names) | {
        "offer_type": "rent",
        "city": "warszawa",
        "area": 40.0,
    }
    overrides = {
        "offer_source_id": offer_id,
        "price": None if price is None else Decimal(str(price)),
    }
    return {"ds": day(ds), "source": source} | defaults | overrides | fields


def card_html(
    offer_id="A1",
    title="Jasne &amp; ciche",
    place="Mieszkanie na wynajem: Kraków, Podgórze",
    params=("2 pokoje", "2 500 zł /mc", "45,5 m²"),
    footer=("Oferta prywatna",),
):
    def render_list_items(texts):
        return "".join(f"<li>{text}</li>" for text in texts)

    return (
        f'<article id="offer-item-ad_id{offer_id}">'
        f'<a href="https://flats.example/oferta/{offer_id}">'
        f'<span class="offer-item-title">{title}</span></a><p>{place}</p>'
        f'<ul class="params">{render_list_items(params)}</ul>'
        f'<div class="offer-item-details-bottom"><ul>{render_list_items(footer)}</ul></div></article>'
    )


def page(
    page_id,
    *cards,
    url=RENT_LISTING,
    idx=1,
    count=1,
    links=(),
    ds="11-02",
    source="demo",
):
    anchors = "".join(f'<a href="{link}">okolica</a>' for link in links)
    head = (
        ""
        if count is None
        else f'<script>var meta = {{"page_count":"{count}"}};</script>'
    )
    return {
        "page_id": page_id,
        "ds": day(ds),
        "source": source,
        "listing_url": url,
        "page_idx": idx,
        "fetched_at": dt.datetime.combine(day(ds), dt.time(10)),
        "html": f'{head}<div id="locationLinks">{anchors}</div>{"".join(cards)}',
    }


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def load_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(result, *columns):
    """Return the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=sort_key,
    )


def without(result, *columns):
    return [
        {name: row[name] for name in row if name not in columns}
        for row in collect_rows(result)
    ]


def run_sql(data_dir, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


@contextmanager
def task_figures(spark):
    """Yield ``read``, ``shuffled`` and ``wrote`` row counts for the block's jobs, populated on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    status = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = set()
    for job in map(status.getJobInfo, status.getJobIdsForGroup(job_group)):
        # In a long session Spark evicts skipped stages first, even recent ones. They processed no rows.
        retained_ids = set(filter(status.getStageInfo, job.stageIds))
        assert (
            len(job.stageIds) - len(retained_ids)
            <= store.job(job.jobId).numSkippedStages()
        )
        stage_ids |= retained_ids
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), wrote=stage.outputRecords())
        metrics.update(shuffled=stage.shuffleWriteRecords())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_rows(rows),
            key=lambda row: sort_key([row[name] for name in sorted(row)]),
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def sort_key(row):
    """Return a sort key that orders regular values first, then NaN, then nulls."""
    return [
        (2,) if value is None else (0, value) if value == value else (1,)
        for value in row
    ]
