"""Upserts of newly received orders into stored tables.

The target tables are seeded with the state of the previous monthly run: the rows received before
the month being loaded. All rows received since then form the batch to merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.entities import ORDERS
from forecourt.operators.facts import build_facts
from forecourt.operators.joins import StaticParents
from forecourt.operators.views import daily_sales
from forecourt.periods import month_before
from forecourt.plans.upserts import LatestOrders, daily_sales_table
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse, output_folder
from forecourt.settings import Settings
from forecourt.sources.tables import read_staged


def _split_orders_at_cutoff(
    orders_df: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    before_cutoff = col("received_at") < lit(month_before(settings.as_of)).cast(
        "timestamp_ntz"
    )
    return orders_df.filter(before_cutoff), orders_df.filter(~before_cutoff)


def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert orders and return the latest version of each, with its merge action."""
    table = LatestOrders(spark, output_folder(spark, out_dir))
    initial_df, updates_df = _split_orders_at_cutoff(
        read_staged(spark, data_dir, ORDERS), settings
    )
    table.merge(initial_df, batch=0)
    table.merge(updates_df, batch=1)
    return table.orders.read_with_actions(since_batch=1)


def restate_daily_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge new and late orders into daily sales and return the restated and previous revenue."""
    staged = StagedWarehouse(spark, data_dir, settings)
    table = daily_sales_table(spark, output_folder(spark, out_dir))
    parents = StaticParents(staged.store_parents())
    for batch, orders_df in enumerate(
        _split_orders_at_cutoff(staged.raw(ORDERS), settings)
    ):
        table.merge(
            daily_sales(build_facts(orders_df, parents.needed_by(orders_df), settings)),
            batch,
        )
    previous_df = table.read_previous().select(
        "order_date", col("daily_revenue").alias("previous_revenue")
    )
    return (
        table.read_with_actions(since_batch=1)
        .join(previous_df, "order_date", "left")
        .select(
            "order_date",
            "order_count",
            "daily_revenue",
            "previous_revenue",
            "merge_action",
        )
    )
