"""Cleaning: drop invalid staged rows and orphaned orders."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, every, isnotnull, isnull, lit

from forecourt.entities import (
    CUSTOMERS,
    FUEL,
    ORDERS,
    PARENTS,
    PERIOD,
    PRODUCTS,
    TRAILERS,
    Entity,
    Tables,
    get_scope_columns,
)
from forecourt.functions.rules import REASON, Rules, first_failed_rule, passes_all
from forecourt.operators.joins import join_order_parents, matched, union_all

# Rejection conditions for each parent table, keyed by rule name. The first match is reported.
PARENT_RULES: dict[Entity, Rules] = {
    CUSTOMERS: {"missing_name": "first_name IS NULL OR last_name IS NULL"},
    FUEL: {
        "missing_value": "fuel_type IS NULL OR amount IS NULL OR fuel_price IS NULL"
    },
    TRAILERS: {
        "missing_status": "trailer_status IS NULL",
        "bad_rental_dates": (
            "trailer_status IN ('rented', 'reserved') AND (start_date <= end_date) IS NOT TRUE"
        ),
    },
    PRODUCTS: {"bad_stock_or_price": "quantity < 0 OR price <= 0"},
}


def validate_parent(entity: Entity, staged: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to the staged rows, null for valid rows."""
    return staged.withColumn(REASON, first_failed_rule(PARENT_RULES[entity]))


def clean_parent(entity: Entity, staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass all validation rules."""
    return staged.filter(passes_all(PARENT_RULES[entity]))


def clean_parents(staged: Tables) -> Tables:
    return {e: clean_parent(e, df) for e, df in staged.items() if e is not ORDERS}


def _delivery_key(df: DataFrame) -> Column:
    """Return each row's delivery key: its period, or a constant if ``df`` has no scope columns."""
    return col(PERIOD) if get_scope_columns(df) else lit("only")


@dataclass
class OrphanCheck:
    """Referential integrity check of orders against a cleaned parent table.

    The check follows SQL's three-valued ``NOT IN`` semantics. A null parent id could match any
    order, so it disables the check for its delivery. An order with a null customer or fuel id
    fails only if the parent is empty. Promotion later drops any orphans that pass this check.

    Attributes:
        rows: Row count of the parent table.
        has_rows: Deliveries in which the parent is non-empty.
        fully_identified: The subset of those deliveries with no null parent ids.
    """

    parent: Entity
    rows: int = 0
    has_rows: list[str] = field(default_factory=list)
    fully_identified: list[str] = field(default_factory=list)

    def fails(self, orders: DataFrame) -> Column:
        """Return the orphan predicate.

        The parent must be joined to ``orders`` only if ``fully_identified`` is non-empty.
        """
        delivery = _delivery_key(orders)
        has_id = isnotnull(self.parent.id)
        references_empty_parent = ~delivery.isin(self.has_rows) & (
            has_id | self.parent.required
        )
        if not self.fully_identified:
            return references_empty_parent
        is_unmatched = has_id & isnull(matched(self.parent.id))
        return references_empty_parent | (
            delivery.isin(self.fully_identified) & is_unmatched
        )


def orphan_checks(cleaned_parents: Tables) -> dict[Entity, OrphanCheck]:
    """Build each parent's ``OrphanCheck`` from a single scan of the ids, aggregated by delivery."""
    id_flags = union_all(
        cleaned_parents[entity].select(
            lit(entity.name).alias("entity"),
            _delivery_key(cleaned_parents[entity]).alias("delivery"),
            isnotnull(entity.id).alias("identified"),
        )
        for entity in cleaned_parents
    )
    checks = {
        entity.name: OrphanCheck(entity)
        for entity in PARENTS
        if entity in cleaned_parents
    }
    summary = id_flags.groupBy("entity", "delivery").agg(
        every("identified"), count("*")
    )
    for name, delivery, all_ids_present, row_count in summary.collect():
        checks[name].rows += row_count
        checks[name].has_rows.append(delivery)
        if all_ids_present:
            checks[name].fully_identified.append(delivery)
    return {check.parent: check for check in checks.values()}


def removal_reason(orders: DataFrame, checks: Mapping[Entity, OrphanCheck]) -> Column:
    """Return the rejection reason for orders joined to their cleaned parents, or null if valid."""
    return first_failed_rule(
        {f"unknown_{e.role}": check.fails(orders) for e, check in checks.items()}
    )


def validate_orders(orders: DataFrame, cleaned_parents: Tables) -> DataFrame:
    """Add a rejection ``reason`` to the orders, null for those that pass every ``OrphanCheck``."""
    checks = orphan_checks(cleaned_parents)
    parent_ids = {
        entity: cleaned_parents[entity]
        .select(*get_scope_columns(orders), entity.id)
        .distinct()
        for entity, check in checks.items()
        if check.fully_identified
    }
    return join_order_parents(orders, parent_ids).select(
        *orders.columns, removal_reason(orders, checks).alias(REASON)
    )


def clean(staged: Tables) -> Tables:
    """Clean all five tables, parents first so that dropping a parent row cascades to its orders."""
    parents = clean_parents(staged)
    orders = (
        validate_orders(staged[ORDERS], parents).filter(isnull(REASON)).drop(REASON)
    )
    return {**parents, ORDERS: orders}
