"""Warehouse maintenance: schema enforcement, backups and ad hoc SQL."""

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatledger import schemas
from flatledger.plans.backup import create_backup, restore
from flatledger.plans.merging import merge_day, preview_merge
from flatledger.plans.sql import query_warehouse, quoted, find_staging_tables
from flatledger.queries import inputs
from flatledger.queries.history import MERGE_DAY
from flatledger.queries.loading.steps import snapshot_stamp
from flatledger.sources.ledger import BASE
from flatledger.sources.scratch import create_scratch_folder
from flatledger.sources.store import Table
from flatledger.sources.warehouse import STAGING, TRACKER

BACKUP_DAY = dt.date(2021, 1, 11)

# Aggregate versions to one per offer and start date to limit join skew from offers with many.
STAGED_DAY_COVERAGE_SQL = """
    WITH sighted AS (
        SELECT source, ds, offer_source_id, count(*) AS n_rows FROM ({staging}) GROUP BY ALL),
    periods AS (
        SELECT offer_source_id, price_start, max(offer_last_seen) AS last_seen
        FROM offers GROUP BY ALL),
    known AS (
        SELECT offer_source_id, collect_list(struct(price_start, last_seen)) AS periods
        FROM periods GROUP BY ALL),
    logged AS (
        SELECT table_name, ds AS day, any(dwh_loaded IS TRUE) AS merged
        FROM etl_tracker GROUP BY table_name, ds HAVING any(stg_loaded))
    SELECT source, ds, merged, sum(n_rows) AS n_rows, count(offer_source_id) AS n_offers,
           count(periods) AS n_known,
           count_if(exists(periods, p -> p.price_start <= ds AND ds <= p.last_seen)) AS n_covered
    FROM sighted
    LEFT JOIN known USING (offer_source_id)
    JOIN logged ON table_name = 'stg_' || source AND day = ds
    GROUP BY source, ds, merged"""
_EMPTY_SIGHTINGS_SQL = (
    "SELECT '' AS source, date(NULL) AS ds, '' AS offer_source_id WHERE false"
)


def conform_tables(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Write staging, working set, history and tracker with enforced schemas; return their rows.

    Staging is loaded from the loosely typed feed records, and the working set from one day's
    offers. The files are read back without an explicit schema, so the result shows the column
    names and types actually stored.
    """
    input_dfs = {
        STAGING: snapshot_stamp(spark, data_dir),
        Table("working_set", schemas.WORKING_SET): preview_merge(
            inputs.create_seeded_warehouse(spark, data_dir), day
        ),
        BASE: inputs.history(spark, data_dir),
        TRACKER: inputs.tracker(spark, data_dir),
    }
    stored_dfs = {}
    with inputs.create_scratch_warehouse(spark, data_dir).transaction() as txn:
        for table, df in input_dfs.items():
            part = txn.append(table, df)
            stored_dfs[table.name] = spark.read.parquet(txn.parts(table)[part])
            schemas.check_columns(
                table.name, stored_dfs[table.name].schema, table.schema
            )
    return _union_with_origin(stored_dfs)


def warehouse_backup(
    spark: SparkSession, data_dir: str, day: dt.date = BACKUP_DAY
) -> DataFrame:
    """Back up the warehouse, restore it to a new one, and return every row with its ``origin``."""
    folder = create_scratch_folder(spark, "backups")
    backup = create_backup(inputs.create_seeded_warehouse(spark, data_dir), folder, day)
    restored = restore(backup, inputs.create_scratch_warehouse(spark, data_dir))
    return _union_with_origin(
        {
            "staged_offers": restored.staging(),
            "offer_history": restored.history(),
            "etl_tracker": restored.tracker(),
        }
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY
) -> DataFrame:
    """Merge a day, then query the history's coverage of each staged day in SQL."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    warehouse.partition_staging()
    merge_day(warehouse, day)
    table_names = map(quoted, find_staging_tables(warehouse))
    subqueries = [
        _EMPTY_SIGHTINGS_SQL,
        *(f"SELECT source, ds, offer_source_id FROM {n}" for n in table_names),
    ]
    query = STAGED_DAY_COVERAGE_SQL.format(staging=" UNION ALL ".join(subqueries))
    return query_warehouse(warehouse, query)


def _union_with_origin(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding ``origin`` and filling missing columns with null."""
    tagged_dfs = (df.withColumn("origin", lit(origin)) for origin, df in tables.items())
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    leading_columns = ["origin", "ds", "source", "sk_offer"]
    return inputs.format_for_export(
        df.select(*leading_columns, *df.drop(*leading_columns).columns)
    )
