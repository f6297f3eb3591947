"""Shared inputs and setup helpers for the query entry points."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from forecourt.entities import CUSTOMERS, ORDERS, PARENTS, Entity, Tables
from forecourt.operators import dimensions
from forecourt.operators.cleaning import clean_parent
from forecourt.operators.facts import build_facts, completed
from forecourt.operators.promotion import promote_parent
from forecourt.plans.warehouse import Warehouse
from forecourt.session import run_concurrently
from forecourt.settings import Settings
from forecourt.sources.deliveries import Deliveries
from forecourt.sources.packed import unpack_deliveries
from forecourt.sources.scratch import materialize, scratch_folder
from forecourt.sources.tables import read_staged, read_table

DEFAULT_SETTINGS = Settings(as_of=date(2025, 7, 30))


class StagedWarehouse:
    """Warehouse tables exposed as lazy DataFrames over the staging tables.

    Nothing is materialized by default, so Spark can apply column pruning and predicate pushdown.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings

    def raw(self, entity: Entity) -> DataFrame:
        return read_staged(self._spark, self._data_dir, entity)

    def cleaned(self, parent: Entity) -> DataFrame:
        return clean_parent(parent, self.raw(parent))

    def production(self, parent: Entity) -> DataFrame:
        return promote_parent(parent, self.cleaned(parent), self._settings)

    @cached_property
    def parents(self) -> Tables:
        return {parent: self.production(parent) for parent in PARENTS}

    @cached_property
    def facts(self) -> DataFrame:
        return build_facts(self.raw(ORDERS), self.parents, self._settings)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.parents[CUSTOMERS])

    def store_parents(self) -> Tables:
        """Materialize the production parent tables for jobs that read them multiple times."""
        return run_concurrently(
            self._spark,
            lambda parent: materialize(self.production(parent), parent.name),
            PARENTS,
        )

    def store_completed_spend(self) -> DataFrame:
        """Materialize each completed order's customer and cost, which rankings read twice."""
        spend_df = completed(self.facts).select(
            "customer_id", "order_status", "total_cost"
        )
        return materialize(spend_df, "spend")


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or scratch_folder(spark, "output")


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_folder(spark, out_dir))


def open_deliveries(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = (),
    entities: Sequence[Entity] = (),
) -> Deliveries:
    """Unpack the delivered files, optionally filtered by ``periods`` and ``entities``."""
    predicate = lit(True)
    if periods:
        predicate &= substring_index("file_path", "/", 1).isin(*periods)
    if entities:
        predicate &= substring_index("file_path", "/", -1).isin(
            [e.file_name for e in entities]
        )
    files_df = read_table(spark, data_dir, "delivery_files").filter(predicate)
    lines_df = read_table(spark, data_dir, "delivery_lines").filter(predicate)
    return Deliveries(spark, unpack_deliveries(files_df, lines_df))
