"""Test that jobs return no rows instead of failing on empty tables, as before the first load."""

import pytest

from flatledger.queries import all_queries
from flatledger.sources.tables import INPUT_SCHEMAS
from tests.support import write_parquet

# Jobs that inspect their input data before building the rest of their plan.
ADAPTIVE_JOBS = """
    daily_etl_resume pages_to_snapshot snapshot_write scd2_backfill late_day_repair
    staging_retention stream_stage_load stream_weekly_market stream_bargains price_outliers
    snapshot_catalog approx_heavy_hitters rent_segments history_change_feed merge_rollback
    run_row_counts warehouse_sql custom_source
""".split()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.mark.parametrize("name", ADAPTIVE_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).isEmpty()
