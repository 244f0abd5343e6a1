"""Ingest snapshot files from a landing directory into staging."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from flatledger.functions.evaluation import first_matching_case
from flatledger.functions.snapshots import snapshot_day, snapshot_name
from flatledger.operators.catalog import with_snapshot_day
from flatledger.operators.tracker import SOURCE_DAY_KEY, filter_unstaged_days
from flatledger.plans.staging import stage_fragments
from flatledger.schemas import LONG, OFFER_ID, STRING, build_schema
from flatledger.sources.days import collect_days, snapshot_file_filter
from flatledger.sources.snapshots import count_records, stream_fragments
from flatledger.sources.store import Table
from flatledger.sources.warehouse import Warehouse
from flatledger.streaming.batches import start_stream

LANDED_FILES = Table(
    "landed_files", build_schema(file_name=STRING, outcome=STRING, n_lines=LONG)
)


def stage_landing_files(
    landing_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage each snapshot that arrives in ``landing_dir``, atomically and exactly once.

    Files must appear atomically, for example by being renamed into the directory. Each file's
    outcome is recorded in ``LANDED_FILES``: ``loaded``, ``failed`` (its bad lines are quarantined
    and the stream continues), ``skipped`` (day already staged) or ``ignored`` (not a snapshot).
    """

    def process_batch(fragments: DataFrame, txn: Warehouse) -> None:
        counts = count_records(fragments)
        columns = [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        files_df = txn.spark.createDataFrame(
            pa.table(columns, ["file_name", "n_lines"])
        )
        pending_days = collect_days(
            filter_unstaged_days(with_snapshot_day(files_df), txn.tracker())
        )
        loaded_days, failed_days = stage_fragments(
            txn, fragments.filter(snapshot_file_filter(pending_days))
        )
        outcome = first_matching_case(
            [
                ("ignored", snapshot_day("file_name").isNull()),
                ("failed", snapshot_file_filter(failed_days)),
                ("loaded", snapshot_file_filter(loaded_days)),
            ]
        )
        txn.append(
            LANDED_FILES, files_df.withColumn("outcome", outcome.otherwise("skipped"))
        )

    stream_df = stream_fragments(warehouse.spark, landing_dir)
    return start_stream("landing", stream_df, warehouse, process_batch, every)


def build_landing_report(warehouse: Warehouse) -> DataFrame:
    """Return each landed file with its outcome, staged row count and distinct offer count."""
    staged_counts = (
        warehouse.loaded_rows()
        .groupBy(*SOURCE_DAY_KEY)
        .agg(count("*").alias("n_staged"), count_distinct(OFFER_ID).alias("n_offers"))
        .withColumns({"file_name": snapshot_name(), "outcome": lit("loaded")})
        .drop(*SOURCE_DAY_KEY)
    )
    report_df = warehouse.read(LANDED_FILES).join(
        staged_counts, ["file_name", "outcome"], "left"
    )
    return report_df.fillna({"n_staged": 0, "n_offers": 0})
