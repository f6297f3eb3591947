"""Running totals, updated incrementally as orders arrive.

Each micro-batch is priced, aggregated and merged into a stored table, which is the only state. A
streaming aggregation would duplicate every total in the state store, and its joins could neither
filter the parent tables to the batch's keys nor split the batch's hot keys.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from forecourt.entities import ORDERS, Tables
from forecourt.functions.money import TOTAL_TYPE, total
from forecourt.operators.facts import build_facts, completed, is_completed
from forecourt.operators.joins import StaticParents
from forecourt.operators.views import daily_sales, weekly_revenue
from forecourt.plans.export import read_extract, replace_extract
from forecourt.plans.upserts import daily_sales_table
from forecourt.plans.warehouse import Warehouse
from forecourt.settings import Settings
from forecourt.sources.accumulating import AccumulatingTable
from forecourt.sources.merged import MergedTable
from forecourt.streaming.job import StreamJob, held


class RunningTotals(StreamJob):
    """Maintains an aggregate table under ``root`` from an order stream and static parent tables."""

    def __init__(
        self, orders: DataFrame, parents: Tables, settings: Settings, root: str
    ):
        super().__init__(orders.select(ORDERS.columns), root)
        self._parents = StaticParents(parents)
        self._settings = settings
        self.table = self._open_table(orders.sparkSession, f"{root}/totals")

    @abstractmethod
    def _open_table(
        self, spark: SparkSession, root: str
    ) -> MergedTable | AccumulatingTable:
        """Open the table that stores the totals."""

    @abstractmethod
    def _summarise(self, facts: DataFrame) -> DataFrame:
        """Aggregate one batch of facts into the rows to merge into the table."""

    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        with held(batch_df):
            facts = build_facts(
                batch_df, self._parents.needed_by(batch_df), self._settings
            )
            self.table.merge(self._summarise(facts), batch)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyFuelRevenue(RunningTotals):
    """Completed order count, litres and fuel revenue by order date and fuel type."""

    def _open_table(self, spark: SparkSession, root: str) -> MergedTable:
        return MergedTable(
            spark,
            root,
            "order_date date, fuel_type string,"
            f" order_count bigint, litres bigint, revenue {TOTAL_TYPE}",
            keys=["order_date", "fuel_type"],
            combine=[
                F.sum("order_count").alias("order_count"),
                F.sum("litres").alias("litres"),
                total("revenue").alias("revenue"),
            ],
            partition=year("order_date"),
        )

    def _summarise(self, facts: DataFrame) -> DataFrame:
        return (
            completed(facts)
            .groupBy("order_date", "fuel_type")
            .agg(
                count("*").alias("order_count"),
                F.sum("fuel_amount").alias("litres"),
                total("fuel_cost").alias("revenue"),
            )
        )


class CustomerSpend(RunningTotals):
    """First and last order date, total spend and loyalty-eligible order count per customer."""

    def _open_table(self, spark: SparkSession, root: str) -> AccumulatingTable:
        return AccumulatingTable(
            spark,
            root,
            "customer_id bigint, first_order_date date, last_order_date date,"
            f" total_spend {TOTAL_TYPE}, loyalty_orders bigint",
            keys=["customer_id"],
            combine=[
                F.min("first_order_date").alias("first_order_date"),
                F.max("last_order_date").alias("last_order_date"),
                total("total_spend").alias("total_spend"),
                F.sum("loyalty_orders").alias("loyalty_orders"),
            ],
        )

    def _summarise(self, facts: DataFrame) -> DataFrame:
        is_eligible = is_completed() & (
            col("order_date") >= self._settings.loyalty_start
        )
        return facts.groupBy("customer_id").agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            total("total_cost").alias("total_spend"),
            count(when(is_eligible, col("order_id"))).alias("loyalty_orders"),
        )


class WeeklyRevenueExtract(RunningTotals):
    """The dashboard's weekly revenue as a CSV extract, replaced after every batch."""

    VIEW = "top_weeks_revenue"

    def __init__(
        self, orders: DataFrame, parents: Tables, settings: Settings, root: str
    ):
        super().__init__(orders, parents, settings, root)
        self._warehouse = Warehouse(orders.sparkSession, root)

    def _open_table(self, spark: SparkSession, root: str) -> MergedTable:
        return daily_sales_table(spark, root)

    def _summarise(self, facts: DataFrame) -> DataFrame:
        return daily_sales(facts)

    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        super().add_batch(batch_df, batch)
        replace_extract(self._warehouse, self.VIEW, weekly_revenue(self.table.read()))

    def read(self) -> DataFrame:
        """Read the latest extract as a dashboard would see it."""
        return read_extract(self._warehouse, self.VIEW)
