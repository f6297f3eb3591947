"""Shop product recommendations based on item-to-item co-purchase counts.

Every array in this module has one entry per distinct item, so the catalogue bounds its size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from forecourt.operators.facts import completed, filter_date_range
from forecourt.operators.joins import join_parent_tables
from forecourt.sources.scratch import materialize

# Smoothing term added to each ranking's purchase count to down-weight items with few buyers.
PRIOR_PURCHASES = 100

# Weights are scaled to integers so that their sums do not depend on row order.
WEIGHT_UNIT = 1e6


def _sorted_product_counts() -> Column:
    """Collect a group's ``product_id`` and ``count`` pairs, sorted by count descending, then id."""
    return sort_array(collect_list(struct(-col("count"), "product_id", "count")))


def _build_baskets(facts: DataFrame, train_before: date) -> DataFrame:
    """Return each shop customer's purchased ``items`` and their purchase counts (``times``)."""
    return (
        filter_date_range(completed(facts), last=train_before - timedelta(days=1))
        .filter(isnotnull("product_id"))
        .groupBy("customer_id", "product_id")
        .count()
        .groupBy("customer_id")
        .agg(_sorted_product_counts().alias("bought"))
        .selectExpr(
            "customer_id", "bought.product_id AS items", "bought.count AS times"
        )
    )


def _rank_items_by_audience(purchases: DataFrame, *group_cols: str) -> DataFrame:
    """Rank each group's items by buyer count, as a ``chart`` of ``items`` and ``weights``."""
    smoothed_total = col("purchases") + PRIOR_PURCHASES
    weights = transform(
        "entries.count", lambda buyers: ceil(WEIGHT_UNIT * buyers / smoothed_total)
    )
    ranking = struct(col("entries.product_id").alias("items"), weights.alias("weights"))
    return (
        purchases.groupBy(*group_cols, "product_id")
        .count()
        .groupBy(*group_cols)
        .agg(
            _sorted_product_counts().alias("entries"), F.sum("count").alias("purchases")
        )
        .select(*group_cols, ranking.alias("chart"))
    )


def _score_candidates(customer_rankings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` unpurchased items in each row's ``chart``, weighted by ``times``."""
    # In the worst case, every item the customer already bought ranks above the candidates.
    top_items = F.slice("chart.items", 1, size("items") + top_n)
    candidate = explode(F.slice(array_except(top_items, "items"), 1, top_n))
    weight = expr(
        "times * chart.weights[array_position(chart.items, product_id) - 1] AS weight"
    )
    return customer_rankings.withColumn("product_id", candidate).select(
        "customer_id", "product_id", weight
    )


def recommend_products(
    facts: DataFrame, train_before: date, top_n: int = 5
) -> DataFrame:
    """Recommend up to ``top_n`` unpurchased items to each shop customer, ranked by score.

    Each purchased item contributes its ``top_n`` most co-purchased items that the customer has
    not bought, weighted by the customer's purchase count. The global popularity ranking also
    contributes. It covers every item, so a customer gets fewer than ``top_n`` only when no
    unpurchased items remain. Cost scales with purchases rather than customers times items.
    """
    baskets = materialize(_build_baskets(facts, train_before), "baskets")
    exploded_items = inline(arrays_zip("items", "times")).alias("bought", "times")
    purchases = baskets.select("customer_id", "items", exploded_items)
    item_pairs = purchases.select("bought", explode("items").alias("product_id"))
    item_rankings = materialize(
        _rank_items_by_audience(item_pairs.filter("bought != product_id"), "bought"),
        "charts",
    )
    global_ranking = _rank_items_by_audience(
        baskets.select(explode("items").alias("product_id"))
    ).scalar()

    baseline = baskets.withColumns({"chart": global_ranking, "times": lit(1)})
    candidates = _score_candidates(
        join_parent_tables(purchases, {"bought": item_rankings}), top_n
    ).union(_score_candidates(baseline, top_n))
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.sum("weight").alias("score"))
        .select(
            "customer_id", row_number().over(rank_window).alias("rnk"), "product_id"
        )
        .filter(col("rnk") <= top_n)
    )
