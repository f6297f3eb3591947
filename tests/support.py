"""Helpers for comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from forecourt.plans.warehouse import Warehouse
from forecourt.queries.equivalent_sql import equivalent_sql
from forecourt.settings import Settings
from forecourt.sources.tables import SCHEMAS

SETTINGS = Settings(as_of=date(2025, 7, 30))


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in frame.select(*columns or frame.columns).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_multiset(records: Iterable[tuple]) -> Counter:
    """Count occurrences of each row, rounding floats to 12 significant digits."""
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in records
    )


def final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after AQE."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def busiest_share(frame: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_ids = (
        frame.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def reports(warehouse: Warehouse, report_type: str) -> list[dict]:
    """Load the warehouse's JSON reports of the given type, oldest first."""
    files = sorted((Path(warehouse.root) / "reports").glob(f"{report_type}-*.json"))
    return [json.loads(file.read_text()) for file in files]


def connect_duckdb(
    data_dir: str | Path, *extra_tables: str
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with views over the input tables and ``extra_tables``."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, *extra_tables):
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def sql_result(
    data_dir: str | Path, name: str, query: str = "FROM result"
) -> list[tuple]:
    """Run ``query`` in DuckDB with the equivalent SQL for ``name`` as the ``result`` CTE."""
    statement = f"WITH result AS ({equivalent_sql(name)}) {query}"
    return connect_duckdb(data_dir).execute(statement).fetchall()


def assert_matches_sql(frame: DataFrame, data_dir: str | Path, sql: str) -> None:
    cursor = connect_duckdb(data_dir).execute(sql)
    assert frame.columns == [column[0] for column in cursor.description]
    actual = to_multiset(frame.collect())
    expected = to_multiset(cursor.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"
