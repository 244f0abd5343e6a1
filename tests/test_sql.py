"""Tests for ad hoc SQL queries against a persisted warehouse."""

import re

import pytest
from pyspark.errors import AnalysisException

from flatledger import schemas
from flatledger.cli import main
from flatledger.plans.merging import merge_pending
from flatledger.plans.sql import query_warehouse
from flatledger.sources.days import SourceDay
from flatledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    sighting,
    task_figures,
    values,
    write_parquet,
)
from tests.warehouses import stage_rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sql") / "my warehouse"))
    for days in (["11-01", "11-02"], ["11-03"]):
        sources = ("demo", "007", "my site/ż*")
        stage_rows(
            warehouse,
            [sighting(ds, ds, 5, source) for ds in days for source in sources],
        )
    merge_pending(warehouse)
    return warehouse


def test_supports_comments_semicolons_and_parameters(stored, capsys):
    query = "/* all */ SELECT count(*) n FROM offers WHERE month(price_start) = :MONTH; -- total"
    assert values(query_warehouse(stored, query, {"MONTH": 11}), "n") == [(3,)]
    query = "SELECT change FROM offer_changes WHERE ds = :day"
    main(["sql", stored.root, query, "--set", "day", "2020-11-02"])
    assert capsys.readouterr().out.count("|insert|") == 1


@pytest.mark.parametrize("source", ["007", "my site/ż*"])
def test_single_day_query_scans_one_partition(spark, stored, source):
    query = f"SELECT * FROM `stg_{source}` WHERE ds = DATE '2020-11-02'"
    plan = query_warehouse(stored, f"-- how?\nEXPLAIN {query}").first()[0]
    assert re.search(
        r"PartitionFilters: \[.*ds#\d+ = 2020-11-02\)\], PushedFilters: \[\]", plan
    )
    result_df = query_warehouse(stored, query)
    with task_figures(spark) as metrics:
        assert values(result_df, "source", "ds") == [(source, day("11-02"))]
    assert metrics["read"] == 1


def test_only_referenced_tables_are_loaded(stored, monkeypatch):
    loaded_sources = []
    original_staging_of = Warehouse.staging_of

    def spy_staging_of(warehouse, source):
        loaded_sources.append(source)
        return original_staging_of(warehouse, source)

    monkeypatch.setattr(Warehouse, "staging_of", spy_staging_of)
    monkeypatch.delattr(Warehouse, "ledger")
    assert query_warehouse(stored, "FROM STG_Demo").count() == 3
    assert not query_warehouse(stored, "FROM etl_tracker").isEmpty()
    assert loaded_sources == ["demo"]


def test_supports_show_tables_and_dynamic_identifiers(stored):
    assert query_warehouse(stored, "SHOW TABLES").filter("isTemporary").count() == 6
    query = "FROM IDENTIFIER('st' || 'g_' || :source)"
    assert query_warehouse(stored, query, {"source": "demo"}).count() == 3


def test_adopted_staging_table_is_pruned_once_partitioned(
    spark, warehouse, tmp_path, capsys
):
    days = ["11-01", "11-02", "11-03", "11-04", "11-04"]
    rows = [sighting("A", ds, 5, source) for source in ("demo", "other") for ds in days]
    warehouse.adopt(
        staging=write_parquet(tmp_path / "flat.parquet", rows, schemas.STAGING)
    )
    corrected_rows = [sighting("B", "11-02", 6)]
    stage_rows(warehouse, corrected_rows)
    with warehouse.transaction() as txn:
        txn.drop_staging([SourceDay("demo", day("11-01"))])

    main(["partition", warehouse.root])
    assert "source-days: 6, rows: 8" in capsys.readouterr().out
    assert_same_rows(warehouse.staging(), rows[2:] + corrected_rows)
    assert warehouse.partition_staging() == {} and (tmp_path / "flat.parquet").exists()
    single_day_df = query_warehouse(
        warehouse, "SELECT * FROM stg_other WHERE ds = '2020-11-04'"
    )
    with task_figures(spark) as metrics:
        assert len(single_day_df.collect()) == 2
    assert metrics["read"] == 2


@pytest.mark.parametrize("flaw", [{"source": None}, {"source": ""}, {"ds": None}])
def test_partitioning_fails_on_null_or_empty_partition_keys(warehouse, tmp_path, flaw):
    rows = [sighting("A", "11-01", 5), sighting("B", "11-01", 5) | flaw]
    warehouse.adopt(
        staging=write_parquet(tmp_path / "flat.parquet", rows, schemas.STAGING)
    )
    with pytest.raises(schemas.DefinitionError):
        warehouse.partition_staging()
    assert_same_rows(warehouse.staging(), rows)


@pytest.mark.parametrize(
    "text",
    [
        "INSERT INTO etl_tracker SELECT * FROM etl_tracker",
        "WITH copy AS (FROM etl_tracker) INSERT INTO etl_tracker FROM copy",
        "/* /* */ EXPLAIN */ CREATE TABLE smuggled AS FROM offers",
    ],
)
def test_write_statements_are_rejected(stored, text):
    with pytest.raises(AnalysisException, match="PARSE_SYNTAX_ERROR"):
        query_warehouse(stored, text)


def test_queries_are_isolated_from_caller_temp_views(spark, stored):
    spark.range(7).createTempView("offers")
    try:
        assert query_warehouse(stored, "DESCRIBE offers").first().col_name == "sk_offer"
        assert [table.name for table in spark.catalog.listTables()] == ["offers"]
        assert spark.table("offers").count() == 7
    finally:
        spark.catalog.dropTempView("offers")


def test_sources_differing_only_in_case_have_separate_tables(warehouse):
    stage_rows(
        warehouse,
        [sighting("A", "11-02", 1, "site"), sighting("B", "11-02", 2, "Site")],
    )
    query = "SELECT a.price AS small, b.price AS capital FROM stg_site a JOIN stg_Site b USING (ds)"
    assert values(query_warehouse(warehouse, query), "small", "capital") == [(1, 2)]


def test_name_resolution_scans_adopted_staging_only_for_unknown_sources(
    spark, warehouse, tmp_path
):
    rows = [
        sighting("A", "11-01", 1, source) for source in ("demo", "Demo", "demo 2", None)
    ]
    warehouse.adopt(
        staging=write_parquet(tmp_path / "flat.parquet", rows, schemas.STAGING)
    )
    stage_rows(warehouse, [sighting("B", "11-02", 2)])

    with task_figures(spark) as metrics:
        known_source_df = query_warehouse(warehouse, "FROM stg_demo")
    assert metrics["read"] == 0
    assert values(known_source_df, "source", "price") == [("demo", 1), ("demo", 2)]
    for source in ("Demo", "demo 2"):
        assert values(query_warehouse(warehouse, f"FROM `stg_{source}`"), "source") == [
            (source,)
        ]
