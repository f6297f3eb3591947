"""A container for the star schema's tables, either materialized or lazily evaluated."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.entities import (
    CUSTOMERS,
    FUEL,
    PARENTS,
    PRODUCTS,
    TRAILERS,
    Entity,
    Tables,
)
from forecourt.functions.keys import surrogate_key
from forecourt.operators import dimensions
from forecourt.operators.facts import FCT_ORDERS_COLUMNS
from forecourt.operators.joins import HotIds, join_parent_tables, union_all
from forecourt.operators.ranking import with_row_number
from forecourt.settings import Settings
from forecourt.sources.tables import create_local_df


@dataclass(frozen=True)
class Star:
    """Five dimension tables and the fact table, which has all columns from ``build_facts``."""

    dim_customer: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_trailer: DataFrame
    dim_fuel: DataFrame
    fct_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def sql_tables(self) -> dict[str, DataFrame]:
        """Return the analyst-facing tables, with the fact table limited to keys and measures."""
        return self.tables() | {
            "fct_orders": self.fct_orders.select(*FCT_ORDERS_COLUMNS)
        }


def build_star(parent_tables: Tables, facts: DataFrame, settings: Settings) -> Star:
    """Build all six tables lazily. They are independent, so they can be written concurrently."""
    return Star(
        dim_customer=dimensions.dim_customer(parent_tables[CUSTOMERS]),
        dim_date=dimensions.dim_date(facts.sparkSession, settings),
        dim_product=dimensions.dim_product(parent_tables[PRODUCTS], settings),
        dim_trailer=dimensions.dim_trailer(parent_tables[TRAILERS]),
        dim_fuel=dimensions.dim_fuel(parent_tables[FUEL]),
        fct_orders=facts,
    )


def numbered_keys(star: Star) -> DataFrame:
    """Return the natural id, surrogate key and row number for the four entity dimensions.

    Rows are numbered from 1 within each dimension, ordered by natural id.
    """
    tables = star.tables()
    keys_df = union_all(
        tables[f"dim_{parent.role}"].select(
            lit(f"dim_{parent.role}").alias("dimension"),
            col(parent.id).alias("natural_id"),
            col(f"{parent.role}_key").alias("surrogate_key"),
        )
        for parent in PARENTS
    )
    return with_row_number(keys_df, "natural_id", "key_number", by=["dimension"])


def _hot_keys(spark: SparkSession, parent: Entity, hot_ids: set) -> set:
    """Map a parent entity's hot ids to the surrogate keys used in the fact table."""
    ids_df = create_local_df(spark, [(value,) for value in hot_ids], "id bigint")
    keys = {key for (key,) in ids_df.select(surrogate_key("id")).collect()}
    if parent is TRAILERS:
        # All trailers without a registry number share the null key, even if their ids are not hot.
        return keys | {None}
    return keys - {None} if parent.required else keys


def resolve_keys(star: Star, hot_ids: HotIds | None = None) -> DataFrame:
    """Join the fact table to its five dimensions. A null key yields null attributes.

    Pass the source orders' ``hot_ids`` to avoid scanning the fact table for hot keys.
    """
    dims_by_key = {
        "date_key": star.dim_date.select("date_key", "full_date", "is_weekend"),
        "customer_key": star.dim_customer.select(
            "customer_key", "customer_id", "full_name"
        ),
        "product_key": star.dim_product.select("product_key", "product_id", "category"),
        "trailer_key": star.dim_trailer.select(
            "trailer_key", "trailer_id", "registry_number"
        ),
        "fuel_key": star.dim_fuel.select("fuel_key", "fuel_id", "fuel_type"),
    }
    # Join large dimensions first, with customer names last among them, to keep shuffled rows narrow.
    join_order = ("trailer_key", "fuel_key", "customer_key", "product_key", "date_key")
    hot_keys = {
        f"{parent.role}_key": _hot_keys(
            star.fct_orders.sparkSession, parent, hot_ids[parent.id]
        )
        for parent in PARENTS
        if hot_ids and parent.id in hot_ids
    }
    facts = star.fct_orders.select(*FCT_ORDERS_COLUMNS)
    joined_df = join_parent_tables(
        facts, {key: dims_by_key[key] for key in join_order}, hot_keys
    )
    dim_columns = [
        column for dim_df in dims_by_key.values() for column in dim_df.columns[1:]
    ]
    return joined_df.select("order_id", "order_status", "total_cost", *dim_columns)
