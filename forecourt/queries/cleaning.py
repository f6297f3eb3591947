"""Clean the staged tables and promote them to production."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from forecourt.entities import CUSTOMERS, ENTITIES, FUEL, ORDERS, PRODUCTS, TRAILERS
from forecourt.functions.rules import REASON
from forecourt.operators import cleaning, promotion
from forecourt.operators.joins import union_all
from forecourt.plans import steps
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse, open_warehouse
from forecourt.settings import Settings
from forecourt.sources.layers import Layer
from forecourt.sources.tables import read_staging, create_local_df


def _quarantine_counts(layer: Layer) -> DataFrame:
    """Count the rows quarantined by a layer's last run, per entity and reason."""
    quarantined = union_all(
        layer.quarantine(entity).select(lit(entity.name).alias("entity"), REASON)
        for entity in ENTITIES
    )
    return quarantined.groupBy("entity", REASON).agg(count("*").alias("row_count"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged customers that have both a first and a last name."""
    return StagedWarehouse(spark, data_dir).cleaned(CUSTOMERS)


def clean_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged fuel sales that have a type, an amount and a price."""
    return StagedWarehouse(spark, data_dir).cleaned(FUEL)


def clean_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trailers that have a status and, if rented or reserved, a valid date range."""
    return StagedWarehouse(spark, data_dir).cleaned(TRAILERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products, excluding those with negative stock or a non-positive price."""
    return StagedWarehouse(spark, data_dir).cleaned(PRODUCTS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders, excluding those known to be orphaned after the parents are cleaned."""
    return cleaning.clean(read_staging(spark, data_dir))[ORDERS]


def clean_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five cleaned tables and count each entity's valid rows and rejections per rule."""
    warehouse = open_warehouse(spark, out_dir)
    row_counts = steps.clean(warehouse, read_staging(spark, data_dir))
    valid_counts = create_local_df(
        spark,
        [(e.name, "kept", row_counts[e.name]) for e in ENTITIES if row_counts[e.name]],
        "entity string, outcome string, row_count bigint",
    )
    return valid_counts.union(_quarantine_counts(warehouse.cleaned))


def promote_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production customers, deduplicated by id and excluding ids with conflicting rows."""
    return StagedWarehouse(spark, data_dir).production(CUSTOMERS)


def promote_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production fuel sales, deduplicated by id and without the transaction date."""
    return StagedWarehouse(spark, data_dir).production(FUEL)


def promote_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production products, deduplicated by id and excluding ids with conflicting rows."""
    return StagedWarehouse(spark, data_dir).production(PRODUCTS)


def promote_trailers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return production trailers, deduplicated by id, with an integer or null registry number."""
    warehouse = open_warehouse(spark, out_dir)
    steps.promote(
        warehouse, {TRAILERS: StagedWarehouse(spark, data_dir).raw(TRAILERS)}, settings
    )
    return warehouse.production.tables()[TRAILERS]


def promote_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return production orders: those whose customer, fuel sale, trailer and product all exist."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return promotion.promote_orders(staged.raw(ORDERS), staged.parents)


def promote_production(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replace the five production tables and count input, promoted and dropped rows per entity."""
    warehouse = open_warehouse(spark, out_dir)
    return create_local_df(
        spark,
        map(astuple, steps.promote(warehouse, read_staging(spark, data_dir), settings)),
        "entity string, cleaned_rows bigint, production_rows bigint, dropped_rows bigint",
    )


def promotion_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replace the five production tables and count quarantined rows per entity and reason."""
    warehouse = open_warehouse(spark, out_dir)
    steps.promote(warehouse, read_staging(spark, data_dir), settings)
    return _quarantine_counts(warehouse.production)
