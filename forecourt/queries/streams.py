"""Streaming jobs, each run until it has processed all available staging data.

The four static tables are promoted once rather than in every micro-batch. When rerun with the same
``out_dir``, a job processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.entities import FUEL, ORDERS
from forecourt.operators.facts import COSTS
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse, output_folder
from forecourt.settings import Settings
from forecourt.sources.tables import stream_staged
from forecourt.streaming import totals
from forecourt.streaming.dedup import OrderVersions
from forecourt.streaming.facts import FactLoad
from forecourt.streaming.matching import OrderSaleMatch


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate and cost incoming orders, quarantine invalid ones, and return the stored facts."""
    job = FactLoad(
        stream_staged(spark, data_dir, ORDERS),
        StagedWarehouse(spark, data_dir, settings).store_parents(),
        settings,
        output_folder(spark, out_dir),
    )
    return job.catch_up().facts().select(*ORDERS.columns, "received_at", *COSTS)


def _run_stream_job(
    job_class: type[totals.RunningTotals],
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    out_dir: str | None,
) -> DataFrame:
    job = job_class(
        stream_staged(spark, data_dir, ORDERS),
        StagedWarehouse(spark, data_dir, settings).store_parents(),
        settings,
        output_folder(spark, out_dir),
    )
    return job.catch_up().read()


def stream_fuel_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily litres and revenue per fuel type, including late orders."""
    return _run_stream_job(totals.DailyFuelRevenue, spark, data_dir, settings, out_dir)


def stream_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard's weekly revenue extract as orders arrive, and return it."""
    return _run_stream_job(
        totals.WeeklyRevenueExtract, spark, data_dir, settings, out_dir
    )


def stream_customer_spend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate each customer's running spend and loyalty order count."""
    return _run_stream_job(totals.CustomerSpend, spark, data_dir, settings, out_dir)


def stream_order_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order stream. An order is emitted again if its values have changed."""
    job = OrderVersions(
        stream_staged(spark, data_dir, ORDERS), output_folder(spark, out_dir)
    )
    return job.catch_up().read()


def stream_order_fuel_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each order to its fuel sale from up to a week earlier, regardless of arrival order."""
    job = OrderSaleMatch(
        stream_staged(spark, data_dir, ORDERS),
        stream_staged(spark, data_dir, FUEL),
        output_folder(spark, out_dir),
    )
    return job.catch_up().read()
