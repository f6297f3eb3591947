"""Summaries of the warehouse outputs visible to downstream consumers across two refreshes."""

from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forecourt.functions.money import TOTAL_TYPE, total
from forecourt.periods import shift_months
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.refresh import refresh
from forecourt.plans.warehouse import Warehouse
from forecourt.queries.inputs import DEFAULT_SETTINGS, open_deliveries, output_folder
from forecourt.session import run_concurrently
from forecourt.settings import Settings
from forecourt.sources.csv_format import read_csv
from forecourt.sources.files import FileSystem
from forecourt.sources.packed import unpack_scripts
from forecourt.sources.tables import create_local_df

SCRIPTS = {
    "paid_orders.sql": (
        "SELECT order_id, total_cost FROM analytics.fct_orders WHERE order_status = 'paid'"
    ),
}

# Columns that consumers sum as a control total to verify that a table or view is complete.
_CONTROL_COLUMNS = {
    "total_cost",
    "total_spend",
    "order_count",
    "rolling_sum_over_orders",
    "weekly_orders",
    "weekly_revenue",
}


def _refresh_twice(
    warehouse: Warehouse, data_dir: str, settings: Settings
) -> Iterator[Settings]:
    """Refresh as of a month earlier, then as of ``as_of``, yielding the settings after each run."""
    runs = [replace(settings, as_of=shift_months(settings.as_of, -1)), settings]
    deliveries = open_deliveries(
        warehouse.spark, data_dir, [run.period for run in runs]
    )
    for run in runs:
        refresh(warehouse, deliveries, run)
        yield run


def _compute_control_totals(df: DataFrame) -> tuple:
    """Return the comma-separated column names, row count and control total."""
    sum_exprs = [
        total(col(name).cast(TOTAL_TYPE)) for name in _CONTROL_COLUMNS & set(df.columns)
    ]
    return ",".join(df.columns), *df.agg(count("*"), *sum_exprs or [lit(None)]).first()


def analytics_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    scripts: Mapping[str, str] = SCRIPTS,
) -> DataFrame:
    """Summarize the ``analytics`` tables and views visible to a new session after each refresh.

    The ``scripts`` are published after the first refresh only; their views must reflect the
    second refresh without being published again.
    """
    warehouse = Warehouse(spark, output_folder(spark, out_dir), "analytics")
    rows = []

    def summarize_table(name: str) -> tuple:
        return _compute_control_totals(
            spark.newSession().sql(f"SELECT * FROM analytics.`{name}`")
        )

    for run in _refresh_twice(warehouse, data_dir, settings):
        if not rows:
            scripts_df = create_local_df(
                spark, scripts.items(), "file_name string, sql_text string"
            )
            ViewCatalog(warehouse, run).publish_folder(unpack_scripts(scripts_df))
        tables = spark.newSession().sql("SHOW TABLES IN analytics").collect()
        summaries = run_concurrently(
            spark, summarize_table, [row["tableName"] for row in tables]
        )
        rows += [(run.as_of, name, *summary) for name, summary in summaries.items()]
    schema = "as_of date, object_name string, column_names string, row_count bigint"
    return create_local_df(spark, rows, f"{schema}, control_total {TOTAL_TYPE}")


def fixed_path_handover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the extract and archive CSV tables of a new warehouse after each refresh."""
    warehouse = Warehouse(spark, output_folder(spark, None))
    fs = FileSystem(spark)
    rows = []
    folders = {"extract": warehouse.extracts, "archive": warehouse.archive.folder}

    def list_tables(layer: str, prefix: str = "") -> Iterator[tuple[str, str]]:
        for entry in fs.children(folders[layer].fixed_path(prefix)):
            path = prefix + entry.name
            yield from (
                [(layer, path)]
                if path.endswith(".csv")
                else list_tables(layer, f"{path}/")
            )

    def summarize_table(table: tuple[str, str]) -> tuple:
        path = folders[table[0]].fixed_path(table[1])
        header = fs.first_line(fs.any_data_file(path)).split(",")
        return _compute_control_totals(
            read_csv(spark, [path], ", ".join(f"{name} string" for name in header))
        )

    for run in _refresh_twice(warehouse, data_dir, settings):
        summaries = run_concurrently(
            spark, summarize_table, [t for layer in folders for t in list_tables(layer)]
        )
        rows += [(run.as_of, *table, *summary) for table, summary in summaries.items()]
    schema = (
        "as_of date, layer string, path string, header_line string, row_count bigint"
    )
    return create_local_df(spark, rows, f"{schema}, control_total {TOTAL_TYPE}")
