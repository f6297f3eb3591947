"""Deduplicate and report on orders that are resent, either unchanged or with a newer status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_diff,
    when,
)

from forecourt.entities import DOMAINS, ORDERS, Tables
from forecourt.functions.dates import month_label
from forecourt.functions.money import TOTAL_TYPE, ratio, total
from forecourt.operators.facts import build_facts, completed
from forecourt.operators.joins import union_all
from forecourt.settings import Settings
from forecourt.sources.scratch import materialize

SECONDS_PER_HOUR = 3600


def latest_version_aggregates() -> list[Column]:
    """Return aggregate expressions that select an order's most recently received version.

    The business columns break ties, so the result is deterministic regardless of row order.
    """
    sort_columns = ["received_at", *ORDERS.columns[1:]]
    latest = F.max(struct(sort_columns))
    return [latest[column].alias(column) for column in sort_columns]


def deduplicate_orders(received: DataFrame) -> DataFrame:
    """Return the latest version of each order. Null ids cannot be deduplicated and are all kept."""
    has_id = isnotnull(ORDERS.id)
    latest = (
        received.filter(has_id).groupBy(ORDERS.id).agg(*latest_version_aggregates())
    )
    return latest.unionByName(received.filter(~has_id).select(latest.columns))


def resent_order_revenue(
    received: DataFrame, parents: Tables, settings: Settings
) -> DataFrame:
    """Compare monthly completed revenue as reported by the views with deduplicated revenue.

    The fact table keeps every received row, so an order that is sent twice is billed twice, and
    one that is canceled after completion still counts.
    """
    deduped = materialize(
        completed(deduplicate_orders(received)).select(ORDERS.columns), "settled"
    )
    orders_by_basis = {
        "reported": completed(received).select(ORDERS.columns),
        "settled": deduped,
    }
    orders = union_all(
        df.withColumn("basis", lit(basis)) for basis, df in orders_by_basis.items()
    )
    measures = []
    for basis in orders_by_basis:
        matches_basis = col("basis") == basis
        measures += [
            count_if(matches_basis).alias(f"{basis}_orders"),
            total(when(matches_basis, col("total_cost"))).alias(f"{basis}_revenue"),
        ]
    overstated_revenue = col("reported_revenue") - col("settled_revenue")
    return (
        build_facts(orders, parents, settings)
        .groupBy("order_month")
        .agg(*measures)
        .select(
            month_label("order_month").alias("month"),
            "*",
            overstated_revenue.cast(TOTAL_TYPE).alias("overstated_revenue"),
        )
        .drop("order_month")
    )


def status_transitions(received: DataFrame) -> DataFrame:
    """Compute the order count and mean hours for each transition between valid statuses.

    An order enters a status at the earliest ``received_at`` for that status. Ties are broken by
    the statuses' order in ``DOMAINS``. Map-side aggregation reduces each order to five timestamps
    before the shuffle, however often it was resent.
    """
    status = col("order_status")
    valid_statuses = DOMAINS["order_status"]
    first_seen_aggs = [
        F.min(when(status == name, col("received_at"))).alias(name)
        for name in valid_statuses
    ]
    status_events = [
        struct(col(name).alias("reached_at"), lit(position), lit(name).alias("status"))
        for position, name in enumerate(valid_statuses)
    ]
    observed_events = F.filter(
        array(*status_events), lambda event: event.reached_at.isNotNull()
    )
    transitions = (
        received.filter(isnotnull(ORDERS.id) & status.isin(*valid_statuses))
        .groupBy(ORDERS.id)
        .agg(*first_seen_aggs)
        .dropna(thresh=2, subset=valid_statuses)
        .select(sort_array(observed_events).alias("path"))
        .select("path", posexplode("path").alias("index", "after"))
        .filter(col("index") > 0)
        .withColumn("before", get("path", col("index") - 1))
    )
    duration_seconds = timestamp_diff("SECOND", "before.reached_at", "after.reached_at")
    return transitions.groupBy(
        col("before.status").alias("from_status"),
        col("after.status").alias("to_status"),
    ).agg(
        count("*").alias("order_count"),
        ratio(F.sum(duration_seconds), count("*") * SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
    )
