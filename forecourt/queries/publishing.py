"""Publishing and exporting views."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import export
from forecourt.plans.catalog import ViewCatalog
from forecourt.queries.inputs import DEFAULT_SETTINGS, open_warehouse
from forecourt.queries.star import store_star
from forecourt.queries.views import rolling_orders_sum
from forecourt.settings import Settings
from forecourt.sources.packed import unpack_scripts
from forecourt.sources.tables import read_table, create_local_df


def publish_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish analysts' SQL files as views over the star schema and return each file's status."""
    catalog = ViewCatalog(store_star(spark, data_dir, settings, out_dir), settings)
    results = catalog.publish_folder(
        unpack_scripts(read_table(spark, data_dir, "view_scripts"))
    )
    return create_local_df(
        spark,
        map(astuple, results),
        "view_name string, status string, row_count bigint, error string",
    )


def export_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a CSV extract of each published view, and return the manifest."""
    warehouse = store_star(spark, data_dir, settings, out_dir)
    ViewCatalog(warehouse, settings).publish_standard_views()
    return export.export_views(warehouse, settings).manifest(spark)


def export_spend_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the CSV extract of cumulative spend (the largest view) and read it back."""
    warehouse = open_warehouse(spark, out_dir)
    view_name = "rolling_orders_sum"
    export.replace_extract(
        warehouse, view_name, rolling_orders_sum(spark, data_dir, settings)
    )
    return export.read_extract(warehouse, view_name)
