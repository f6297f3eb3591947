"""Write the monthly archive and query it across periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, to_date

from forecourt.entities import ENTITIES, FUEL, ORDERS, PERIOD, Entity, Tables
from forecourt.operators import history, identity, promotion
from forecourt.operators.joins import union_all
from forecourt.operators.star import resolve_keys
from forecourt.plans.backfill import backfill
from forecourt.plans.restore import restore
from forecourt.queries.inputs import (
    DEFAULT_SETTINGS,
    StagedWarehouse,
    open_deliveries,
    open_warehouse,
)
from forecourt.settings import Settings
from forecourt.sources.archive import Archive
from forecourt.sources.tables import create_local_df


def _summarize_archived_table(
    archive: Archive, entity: Entity, period: str
) -> DataFrame:
    table = archive.contents(entity)[period]
    nulls_per_row = sum(
        isnull(column).cast("int") for column in entity.production_columns
    )
    return (
        archive.read(entity)
        .filter(col(PERIOD) == period)
        .agg(
            lit(entity.name).alias("entity"),
            lit(period).alias(PERIOD),
            coalesce(F.max("load_date"), lit(table.load_date).cast("date")).alias(
                "load_date"
            ),
            lit(archive.header_line(table)).alias("header_line"),
            count("*").alias("row_count"),
            coalesce(F.sum(nulls_per_row), lit(0)).alias("empty_fields"),
        )
    )


def archive_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive the five production tables for last month, then read back and summarize each one."""
    staged = StagedWarehouse(spark, data_dir, settings)
    archive = open_warehouse(spark, out_dir).archive
    parents = staged.store_parents()
    orders = promotion.promote_orders(staged.raw(ORDERS), parents)
    archive.save({**parents, ORDERS: orders}, {settings.period: settings.as_of})
    return union_all(
        _summarize_archived_table(archive, entity, settings.period)
        for entity in ENTITIES
    )


def _count_rows_per_period(tables: Tables, count_col: str) -> DataFrame:
    rows = union_all(
        df.select(PERIOD, lit(e.name).alias("entity")) for e, df in tables.items()
    )
    return rows.groupBy(PERIOD, "entity").agg(count("*").alias(count_col))


def backfill_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the archive and count staged, cleaned and archived rows per period and entity."""
    warehouse = open_warehouse(spark, out_dir)
    result = backfill(warehouse, open_deliveries(spark, data_dir), settings)
    archived_counts = create_local_df(
        spark,
        [
            (table.period, table.entity, table.rows, table.load_date)
            for entity in ENTITIES
            for table in warehouse.archive.contents(entity).values()
        ],
        "period string, entity string, archived_rows bigint, load_date string",
    )
    join_keys = [PERIOD, "entity"]
    return (
        archived_counts.join(
            _count_rows_per_period(result.staging.tables(), "staged_rows"),
            join_keys,
            "left",
        )
        .join(
            _count_rows_per_period(result.cleaned.tables(), "cleaned_rows"),
            join_keys,
            "left",
        )
        .fillna(0)
        .withColumn("load_date", to_date("load_date"))
        .select(*join_keys, "staged_rows", "cleaned_rows", "archived_rows", "load_date")
    )


def restore_from_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    period: str = "2025_04",
) -> DataFrame:
    """Archive every period, restore one from the archive, and resolve its facts' dimension keys."""
    warehouse = open_warehouse(spark, out_dir)
    backfill(warehouse, open_deliveries(spark, data_dir), settings)
    restore(warehouse, period, settings)
    return resolve_keys(warehouse.read_star())


def _archive_all_periods(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    out_dir: str | None,
    entities: Sequence[Entity] = ENTITIES,
) -> Tables:
    warehouse = open_warehouse(spark, out_dir)
    deliveries = open_deliveries(spark, data_dir, entities=entities)
    backfill(warehouse, deliveries, settings, entities=entities)
    return warehouse.archive.tables(entities)


def archive_price_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive every period's fuel sales and return the volume and price history per fuel type."""
    archived = _archive_all_periods(spark, data_dir, settings, out_dir, [FUEL])
    return history.fuel_price_history(archived[FUEL])


def archive_revenue_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive every period and return period-over-period fuel, shop and trailer revenue."""
    archived = _archive_all_periods(spark, data_dir, settings, out_dir)
    return history.revenue_history(archived, settings)


def match_customers_across_periods(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive every period, match customers by name, and return spend and match confidence."""
    archived = _archive_all_periods(spark, data_dir, settings, out_dir)
    return identity.spend_across_periods(archived, settings)
