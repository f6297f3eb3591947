"""The order fact table: every valid order with its costs and dimension keys."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from forecourt.entities import ORDERS, PARENTS, Tables, get_scope_columns
from forecourt.functions.dates import month_start
from forecourt.functions.keys import date_key, surrogate_key
from forecourt.functions.money import AMOUNT_TYPE, to_major_units, line_amount
from forecourt.functions.rules import REASON, first_failed_rule, passes_all
from forecourt.operators.joins import HotIds, join_order_parents
from forecourt.operators.promotion import orphan_rules
from forecourt.settings import Settings

COSTS = ("fuel_cost", "product_cost", "trailer_cost", "total_cost")

FCT_ORDERS_COLUMNS = (
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "trailer_key",
    "fuel_key",
    "order_status",
    "order_date",
    "fuel_amount",
    *COSTS,
)

# Low-cardinality attributes denormalized onto the fact. Parquet encodes them in a few bits each,
# and reports avoid joining to dimensions that grow with the fact table.
CARRIED_ATTRIBUTES = ("fuel_type", "product_type", "customer_status")

# The parent table columns required to build a fact row.
PARENT_COLUMNS = (
    "amount",
    "fuel_price",
    "price",
    "registry_number",
    *CARRIED_ATTRIBUTES,
)


def prune_parent_columns(tables: Tables) -> Tables:
    """Select only the key columns and ``PARENT_COLUMNS`` from each parent table.

    ``join_parent_tables`` estimates a parent's size from all its columns. Unused columns can make
    it plan for a shuffle and scan the orders twice, even though Spark then prunes the parent and
    broadcasts it.
    """
    return {
        entity: df.select(
            *get_scope_columns(df),
            entity.id,
            *[c for c in df.columns if c in PARENT_COLUMNS]
        )
        for entity, df in tables.items()
        if entity in PARENTS
    }


def in_calendar(settings: Settings) -> Column:
    """Return a predicate for order dates within the calendar range, as facts require."""
    return col("order_date").between(settings.calendar_start, settings.calendar_end)


def outside_calendar(settings: Settings) -> Column:
    """Return a predicate for order dates that are null or outside the calendar range."""
    return isnull("order_date") | ~in_calendar(settings)


def with_costs(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``COSTS`` columns to orders already joined to their fuel sale and product.

    A fuel sale is charged in full to every order that references it. A product is charged as one
    unit, and a trailer at the flat fee.
    """
    cost_components = {
        "fuel_cost": line_amount("amount", "fuel_price"),
        "product_cost": to_major_units(coalesce("price", lit(0))),
        "trailer_cost": (
            when(isnotnull("trailer_id"), settings.trailer_fee)
            .otherwise(0)
            .cast(AMOUNT_TYPE)
        ),
    }
    total_cost = expr("fuel_cost + product_cost + trailer_cost").cast(AMOUNT_TYPE)
    return orders.withColumns(cost_components).withColumn("total_cost", total_cost)


def _fact_columns() -> list[Column | str]:
    return [
        date_key("order_date").alias("date_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("product_id").alias("product_key"),
        when(isnotnull("registry_number"), surrogate_key("trailer_id")).alias(
            "trailer_key"
        ),
        surrogate_key("fuel_id").alias("fuel_key"),
        col("amount").alias("fuel_amount"),
        *COSTS,
        *CARRIED_ATTRIBUTES,
        month_start("order_date").alias("order_month"),
    ]


def cost_production_orders(
    orders: DataFrame,
    production_parents: Tables,
    settings: Settings,
    hot_ids: HotIds | None = None,
) -> DataFrame:
    """Join orders to their parent tables, drop orphans and add the cost columns."""
    joined = join_order_parents(orders, production_parents, hot_ids)
    return with_costs(joined.filter(passes_all(orphan_rules())), settings)


def build_facts(
    orders: DataFrame,
    production_parents: Tables,
    settings: Settings,
    hot_ids: HotIds | None = None,
) -> DataFrame:
    """Build one fact row per non-orphan order in the calendar range, regardless of status.

    Each row has the order columns, dimension keys, costs, ``CARRIED_ATTRIBUTES`` and
    ``order_month``. The same joins validate and price an order, so ``orders`` may contain staged,
    cleaned or production rows.
    """
    orders_in_range = orders.filter(in_calendar(settings))
    costed = cost_production_orders(
        orders_in_range, production_parents, settings, hot_ids
    )
    return costed.select(*orders.columns, *_fact_columns())


def build_facts_from_joined(orders: DataFrame, settings: Settings) -> DataFrame:
    """Like ``build_facts``, for production orders that already include ``PARENT_COLUMNS``."""
    costed = with_costs(orders.filter(in_calendar(settings)), settings)
    return costed.select(*ORDERS.production_columns, *_fact_columns())


def build_facts_with_rejects(
    orders: DataFrame, production_parents: Tables, settings: Settings
) -> DataFrame:
    """Like ``build_facts``, but keep rejected orders and tag them with a ``reason``."""
    rules = {**orphan_rules(), "outside_calendar": outside_calendar(settings)}
    return with_costs(join_order_parents(orders, production_parents), settings).select(
        *orders.columns, *_fact_columns(), first_failed_rule(rules).alias(REASON)
    )


def is_completed() -> Column:
    return col("order_status") == "completed"


def completed(facts: DataFrame) -> DataFrame:
    """Filter to completed orders, which count as revenue. The status must match exactly."""
    return facts.filter(is_completed())


def filter_date_range(
    facts: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter facts to dates from ``first`` to ``last`` inclusive, pruning month partitions."""
    day = col("order_date")
    month = col("order_month")
    if first is not None:
        facts = facts.filter((day >= first) & (month >= first.replace(day=1)))
    if last is not None:
        facts = facts.filter((day <= last) & (month <= last))
    return facts
