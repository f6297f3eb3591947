"""Inventory metrics for shop stock and the trailer fleet."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from forecourt.functions.money import TOTAL_TYPE, percentage, ratio, total, line_amount
from forecourt.operators.facts import completed, filter_date_range
from forecourt.periods import month_before
from forecourt.settings import Settings


def product_stock_cover(
    facts: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Compute stock value and days of cover per production product at last month's sales rate."""
    prev_month_end = settings.as_of.replace(day=1) - timedelta(days=1)
    product_sales = (
        filter_date_range(
            completed(facts), month_before(settings.as_of), prev_month_end
        )
        .groupBy("product_id")
        .agg(count("*").alias("units_sold"))
    )
    stock_days = col("quantity").cast("bigint") * prev_month_end.day
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        "product_type",
        "quantity",
        line_amount("quantity", "price", TOTAL_TYPE).alias("stock_value"),
        coalesce("units_sold", lit(0)).alias("units_sold"),
        ratio(stock_days, col("units_sold")).alias("days_of_cover"),
    )


def trailer_occupancy(
    trailers: DataFrame, dim_date: DataFrame, settings: Settings
) -> DataFrame:
    """Compute daily counts of rented and reserved production trailers, and the occupancy rate.

    Each trailer emits at most three events regardless of rental length: added to the fleet,
    booking start and booking end. Running sums over the calendar turn these into daily counts.
    """
    status = col("trailer_status")
    start_date = greatest("start_date", lit(settings.calendar_start))
    end_date = least("end_date", lit(settings.calendar_end))
    is_booked = status.isin("rented", "reserved") & (start_date <= end_date)

    def build_event(counter: Column, event_date: Column, delta: int) -> Column:
        return struct(
            counter.alias("counter"),
            event_date.alias("full_date"),
            lit(delta).alias("change"),
        )

    events = array(
        build_event(lit("fleet_size"), lit(settings.calendar_start), 1),
        build_event(when(is_booked, status), start_date, 1),
        build_event(when(is_booked, status), date_add(end_date, 1), -1),
    )
    counters = ["rented", "reserved", "fleet_size"]
    daily_deltas = (
        trailers.select(inline(events))
        .filter(isnotnull("counter"))
        .groupBy("full_date")
        .agg(
            *[
                F.sum(when(col("counter") == c, col("change"))).alias(c)
                for c in counters
            ]
        )
    )
    cumulative_window = Window.orderBy("full_date")
    occupied_count = col("rented") + col("reserved")
    return (
        dim_date.select("full_date")
        .join(daily_deltas, "full_date", "left")
        .fillna(0)
        .select(
            "full_date",
            *[F.sum(name).over(cumulative_window).alias(name) for name in counters]
        )
        .withColumn(
            "occupancy_percentage", percentage(occupied_count, col("fleet_size"))
        )
    )


def trailer_rental_income(
    facts: DataFrame, trailers: DataFrame, settings: Settings
) -> DataFrame:
    """Compute completed rentals, income and idle days per production trailer up to ``as_of``.

    ``last_rental_date`` and ``idle_days`` are null for a trailer that was never rented.
    """
    rentals = (
        filter_date_range(completed(facts), last=settings.as_of)
        .filter(isnotnull("trailer_id"))
        .groupBy("trailer_id")
        .agg(
            count("*").alias("rental_count"),
            total("trailer_cost").alias("rental_income"),
            F.max("order_date").alias("last_rental_date"),
        )
    )
    return (
        trailers.select("trailer_id", "trailer_status")
        .join(rentals, "trailer_id", "left")
        .fillna(0, ["rental_count", "rental_income"])
        .withColumn("idle_days", datediff(lit(settings.as_of), "last_rental_date"))
    )
