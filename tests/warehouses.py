"""Helpers for populating and inspecting small test warehouses."""

from flatledger.schemas import STAGING
from flatledger.sources.ledger import ATTRIBUTES, BASE, ENDED_PERIODS, PERIODS
from tests.brute_force import merge_day_by_day
from tests.support import assert_same_rows, create_df, without


def stage_rows(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.log_staged(txn.save_staging(create_df(warehouse.spark, rows, STAGING)))


def assert_history_matches(warehouse, rows, initial_history=()):
    expected = without(merge_day_by_day(list(initial_history), rows), "sk_offer")
    assert_same_rows(warehouse.history().drop("sk_offer"), expected)


def get_history_paths(warehouse):
    tables = (BASE, ATTRIBUTES, PERIODS, ENDED_PERIODS)
    return {path for table in tables for path in warehouse.parts(table).values()}
