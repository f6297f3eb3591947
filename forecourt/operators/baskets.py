"""Market basket analysis: product affinity and frequent itemsets."""

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    isnotnull,
    size,
)

from forecourt.operators.facts import completed
from forecourt.sources.scratch import materialize


def _shop_sales(facts: DataFrame) -> DataFrame:
    return completed(facts).filter(isnotnull("product_type"))


def fuel_product_affinity(facts: DataFrame) -> DataFrame:
    """Compute co-occurrence of fuel and product types; lift above 1 is a positive association."""
    pair_counts = (
        _shop_sales(facts)
        .groupBy("fuel_type", "product_type")
        .agg(count("*").alias("order_count"))
    )
    total_orders = F.sum("order_count")
    share_of_fuel = col("order_count") / total_orders.over(
        Window.partitionBy("fuel_type")
    )
    overall_share = total_orders.over(
        Window.partitionBy("product_type")
    ) / total_orders.over(Window.partitionBy())
    # Only one row per fuel and product type remains, so coalesce to avoid shuffles for the windows.
    return pair_counts.coalesce(1).withColumns(
        {"share_of_fuel": share_of_fuel, "lift": share_of_fuel / overall_share}
    )


def frequent_product_sets(
    facts: DataFrame, min_support: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Find product type itemsets of any size bought by at least ``min_support`` of shop customers.

    A basket holds the distinct product types a customer ever bought, so the catalogue bounds
    its size.
    """
    baskets = materialize(
        _shop_sales(facts)
        .select("customer_id", "product_type")
        .distinct()
        .groupBy("customer_id")
        .agg(collect_list("product_type").alias("items"))
        .select("items"),
        "baskets",
    )
    basket_count = baskets.count()
    # FP-growth computes its threshold in floating point, so lower it slightly, then filter exactly.
    itemsets = (
        FPGrowth(minSupport=float(min_support) * (1 - 1e-9)).fit(baskets).freqItemsets
    )
    customer_count = col("freq")
    return itemsets.filter(
        customer_count * min_support.denominator >= basket_count * min_support.numerator
    ).select(
        array_join(array_sort("items"), "|").alias("product_types"),
        size("items").alias("set_size"),
        customer_count.alias("customer_count"),
        (customer_count / basket_count).alias("support"),
    )
