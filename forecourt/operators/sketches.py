"""Approximate aggregations using fixed-size sketches, built per task and merged losslessly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from forecourt.entities import Entity, Tables
from forecourt.functions.dates import month_label
from forecourt.operators.facts import completed
from forecourt.operators.joins import union_all
from forecourt.operators.skew import merge_group, most_frequent

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LOG_REGISTERS = 14


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column of any type, ignoring nulls but not empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LOG_REGISTERS)


def monthly_buyers(facts: DataFrame, months: int = 6) -> DataFrame:
    """Estimate distinct buyers per month and fuel type, and over the trailing ``months`` months.

    Scans the facts once and computes the rolling windows by merging the monthly sketches.
    """
    sketches_df = (
        completed(facts)
        .groupBy("order_month", "fuel_type")
        .agg(
            count("*").alias("orders"), _distinct_sketch("customer_id").alias("sketch")
        )
    )
    is_current_month = col("age") == 0
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(
            month_label(add_months("order_month", "age")).alias("month"), "fuel_type"
        )
        .agg(
            F.max(when(is_current_month, col("orders"))).alias("order_count"),
            F.max(when(is_current_month, hll_sketch_estimate("sketch"))).alias(
                "buyers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"buyers_{months}_months"
            ),
        )
        .filter(isnotnull("order_count"))
    )


def order_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed order value per year and fuel type.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("total_cost", list(quantiles.values()), accuracy)
    return (
        completed(facts)
        .groupBy(year("order_date").alias("year"), "fuel_type")
        .agg(
            count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def frequent_customers(orders: DataFrame, k: int = 200) -> DataFrame:
    """Find heavy hitters: customers with at least ``1 / k`` of the orders that have a customer id.

    Uses a frequent-items sketch, which needs one scan and avoids shuffling the other customers.
    The sketch never underestimates, so there are no false negatives. With ``50 * k`` counters, it
    overestimates by less than 10% of the threshold.
    """
    non_null_df = orders.filter(isnotnull("customer_id"))
    return (
        most_frequent(non_null_df, ["customer_id"], places=2 * k, counters=50 * k)
        .select(inline("customer_id"), "total")
        .toDF("customer_id", "estimated_orders", "total_orders")
        .filter(col("estimated_orders") * k >= col("total_orders"))
    )


def _profile_table(entity: Entity, df: DataFrame) -> DataFrame:
    partial_stats_df = df.groupBy(merge_group()).agg(
        count("*").alias("rows"),
        *[
            count_if(isnull(column)).alias(f"{column}_nulls")
            for column in entity.columns
        ],
        *[
            _distinct_sketch(column).alias(f"{column}_sketch")
            for column in entity.columns
        ],
    )
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            zeroifnull(F.sum("rows")).alias("row_count"),
            zeroifnull(F.sum(f"{column}_nulls")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"{column}_sketch")).alias(
                "distinct_values"
            ),
        )
        for column in entity.columns
    ]
    return partial_stats_df.agg(array(*column_stats).alias("columns")).select(
        lit(entity.name).alias("entity"), inline("columns")
    )


def staging_profile(staging_tables: Tables) -> DataFrame:
    """Return row, null and approximate distinct counts per business column (one scan per table)."""
    return union_all(
        _profile_table(entity, df) for entity, df in staging_tables.items()
    )
