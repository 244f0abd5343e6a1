"""Jobs that follow a stream of tracker rows, each announcing one completely staged day.

Streaming the announcements and not the sightings keeps a day from being cut in two batches,
where its second half would count as late.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flatledger.operators.tracker import (
    SOURCE_DAY_KEY,
    classify_arrivals,
    get_merged_days,
    row_counts,
)
from flatledger.plans.merging import merge_out_of_order
from flatledger.schemas import DATE, BOOLEAN, LONG, TIMESTAMP_NTZ, STRING, build_schema
from flatledger.sources.days import collect_days
from flatledger.sources.store import Table
from flatledger.sources.warehouse import Warehouse
from flatledger.streaming.batches import start_stream

_ARRIVAL_SCHEMA = build_schema(
    source=STRING, ds=DATE, arrived_at=TIMESTAMP_NTZ, high_water_mark=DATE
)
ARRIVALS = Table("arrivals", build_schema(_ARRIVAL_SCHEMA, is_late=BOOLEAN))
LATE_DAYS = Table("late_days", build_schema(_ARRIVAL_SCHEMA, n_rows=LONG))


def merge_announced_days(
    announcements: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each announced day once, unless its source has already announced a later one.

    Sources keep their own pace, so one's day can follow another's later day; the history comes
    out as though all had been merged by date. Late days are only logged as staged, which is
    where ``repair_late_days`` finds them.
    """

    def apply(batch: DataFrame, warehouse: Warehouse) -> None:
        arrivals = classify_arrivals(batch, get_merged_days(warehouse.tracker()))
        in_time = collect_days(arrivals.filter("NOT is_late"))
        staged = batch.filter("stg_loaded").drop("dwh_loaded", "dwh_load_ts")
        warehouse.log(staged.selectExpr("*", "false AS dwh_loaded"))
        merge_out_of_order(warehouse, in_time)

    return start_stream("history", announcements, warehouse, apply, every)


def record_late_days(
    announcements: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add days that arrive behind their source's high-water mark to ``LATE_DAYS``.

    Their rows stay in staging. The mark is per source and exact, which rules out a watermark.
    """

    def apply(batch: DataFrame, warehouse: Warehouse) -> None:
        part = warehouse.append(
            ARRIVALS, classify_arrivals(batch, warehouse.read(ARRIVALS))
        )
        late = warehouse.read(ARRIVALS, [part]).filter("is_late")
        if days := collect_days(late):
            sizes = row_counts(warehouse.staging(days))
            warehouse.append(
                LATE_DAYS,
                late.join(sizes, SOURCE_DAY_KEY, "left").fillna({"n_rows": 0}),
            )

    return start_stream("late_days", announcements, warehouse, apply, every)
