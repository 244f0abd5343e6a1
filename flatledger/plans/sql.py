"""Run ad hoc SQL against a warehouse using fixed table names."""

import re
from collections.abc import Iterable, Mapping, Set
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators.tracker import TABLE_PREFIX, with_source
from flatledger.sources.days import SourceDay
from flatledger.sources.warehouse import ADOPTED_STAGING, STAGING, Warehouse

# Read-only statements other than queries. Leading comments are allowed unless they are nested.
_METADATA_STATEMENT = re.compile(
    r"(?:\s|--(?:\\\n|[^\r\n])*+|/\*(?:(?!/\*|\*/).)*+\*/)*+(?:DESC|DESCRIBE|EXPLAIN|SHOW)\b",
    re.IGNORECASE | re.DOTALL,
)
# Keywords that let a statement reference a table without naming it literally.
_DYNAMIC_TABLE_REFERENCE = re.compile(r"\b(?:IDENTIFIER|SHOW)\b", re.IGNORECASE)
_STAGING_NAME = re.compile(
    rf"`({TABLE_PREFIX}(?:[^`]|``)*)`|({TABLE_PREFIX}\w*)", re.IGNORECASE
)


def find_staging_tables(
    warehouse: Warehouse, required_names: Set[str] | None = None
) -> dict[str, str]:
    """Map each ``stg_<source>`` table name to its source, for all staged or tracked sources.

    Stops early once all ``required_names`` are found (case-sensitive), which usually avoids
    scanning the adopted staging table. Adopted rows with a null source belong to no table.
    """

    def index_by_table_name(sources: Iterable[str | None]) -> dict[str, str]:
        return {
            TABLE_PREFIX + source: source for source in sources if source is not None
        }

    def collect_tables(df: DataFrame) -> dict[str, str]:
        return index_by_table_name(
            row.source for row in df.select("source").distinct().collect()
        )

    tables = index_by_table_name(
        SourceDay.of_file(part).source for part in warehouse.parts(STAGING)
    )
    for df in (with_source(warehouse.tracker()), warehouse.read(ADOPTED_STAGING)):
        if required_names is None or not required_names <= tables.keys():
            tables |= collect_tables(df)
    return dict(sorted(tables.items()))


def resolve_sql_tables(warehouse: Warehouse, statement: str) -> dict[str, DataFrame]:
    """Return the tables that a statement may reference, all pinned to the same commit.

    The candidates are ``offers``, ``offer_changes``, ``etl_tracker`` and the tables from
    ``find_staging_tables``. Directory listing is skipped for unreferenced tables.
    """
    pinned = warehouse.pinned()
    normalized_sql = statement.replace("``", "`").casefold()

    def may_reference(name: str) -> bool:
        return name.casefold() in normalized_sql or bool(
            _DYNAMIC_TABLE_REFERENCE.search(statement)
        )

    readers = {
        "offers": pinned.history,
        "offer_changes": lambda: pinned.ledger().changes(),
        "etl_tracker": pinned.tracker,
    }
    if may_reference(TABLE_PREFIX):
        sources = find_staging_tables(pinned, _extract_staging_names(statement)).items()
        readers |= {
            name: partial(pinned.staging_of, source) for name, source in sources
        }
    return {name: read() for name, read in readers.items() if may_reference(name)}


def query_warehouse(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Query the current tables from ``resolve_sql_tables``, binding ``:name`` parameters.

    ``DESCRIBE``, ``EXPLAIN`` and ``SHOW`` are also supported; other statements are rejected. The
    query runs in an isolated session, so it cannot see or modify the caller's views. If it
    references one of two sources that differ only in case, all identifiers become case-sensitive.
    """
    pinned = warehouse.pinned()
    pinned.spark = session = _create_isolated_session(warehouse.spark)
    tables = resolve_sql_tables(pinned, statement)
    if len({name.lower() for name in tables}) < len(tables):
        session.conf.set("spark.sql.caseSensitive", True)
    for name, df in tables.items():
        df.createTempView(quoted(name))
    arguments = dict(parameters or {})
    if not _METADATA_STATEMENT.match(statement):
        # DESCRIBE QUERY rejects anything that is not a query, without executing it.
        session.sql(f"DESCRIBE QUERY\n{statement}", arguments)
    return session.sql(statement, arguments)


def quoted(name: str) -> str:
    """Quote a table name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def _extract_staging_names(statement: str) -> set[str] | None:
    """Return a statement's candidate staging table names, or None if it may reference any table."""
    if _DYNAMIC_TABLE_REFERENCE.search(statement):
        return None
    return {
        unquoted or escaped.replace("``", "`")
        for escaped, unquoted in _STAGING_NAME.findall(statement)
    }


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
