"""Promotion: turn cleaned tables into production tables with unique ids and no orphans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from forecourt.entities import (
    ORDERS,
    PARENTS,
    TRAILERS,
    Entity,
    Tables,
    get_scope_columns,
)
from forecourt.functions.rules import REASON, Rules, first_failed_rule, passes_all
from forecourt.functions.text import digits_as_int
from forecourt.operators.cleaning import OrphanCheck, removal_reason
from forecourt.operators.joins import join_order_parents, join_parent_tables, matched
from forecourt.settings import Settings

CLEANING_REASON = "cleaning_reason"


def _type_conversions(entity: Entity, settings: Settings) -> dict[str, Column]:
    """Return casts for columns whose production type differs. Invalid values become null."""
    if entity is TRAILERS and settings.numeric_registry:
        return {"registry_number": digits_as_int("registry_number")}
    return {}


def _conversion_rules(conversions: dict[str, Column]) -> Rules:
    return {
        f"unusable_{name}": isnotnull(name) & isnull(converted)
        for name, converted in conversions.items()
    }


def deduplicate_by_id(
    entity: Entity, cleaned: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate a cleaned parent table to one row per id, with a ``reason`` for rejected ids.

    Exact duplicates collapse to one row. An id's rows are identical if their min equals their
    max. Both are aggregated map-side, so even an id on a third of all rows shuffles only one row
    per task.
    """
    keys = [*get_scope_columns(cleaned), entity.id]
    conversions = _type_conversions(entity, settings)
    value_columns = entity.production_columns[1:]
    payload = struct(
        [conversions[c].alias(c) if c in conversions else c for c in value_columns]
    )
    if conversions:
        payload = when(passes_all(_conversion_rules(conversions)), payload)
    id_rules = {"no_usable_row": "least IS NULL", "conflicting_id": "least != greatest"}
    return (
        cleaned.filter(isnotnull(entity.id))
        .select(*keys, payload.alias("content"))
        .groupBy(keys)
        .agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
        .select(*keys, "least.*", first_failed_rule(id_rules).alias(REASON))
    )


def promote_parent(entity: Entity, cleaned: DataFrame, settings: Settings) -> DataFrame:
    """Build a parent entity's production table, with one row per id."""
    return (
        deduplicate_by_id(entity, cleaned, settings).filter(isnull(REASON)).drop(REASON)
    )


def promote_parents(cleaned: Tables, settings: Settings) -> Tables:
    return {
        e: promote_parent(e, df, settings)
        for e, df in cleaned.items()
        if e is not ORDERS
    }


def get_rejected_parent_rows(
    entity: Entity, cleaned: DataFrame, conflicts: DataFrame, settings: Settings
) -> DataFrame:
    """Return the cleaned parent rows rejected from production, unchanged and with a ``reason``.

    ``conflicts`` contains the ids that ``deduplicate_by_id`` rejected.
    """
    conflicts = conflicts.select(*get_scope_columns(conflicts), entity.id)
    rules = {
        **_conversion_rules(_type_conversions(entity, settings)),
        "missing_id": isnull(entity.id),
        "conflicting_id": isnotnull(matched(entity.id)),
    }
    return (
        join_parent_tables(cleaned, {entity.id: conflicts})
        .select(*cleaned.columns, first_failed_rule(rules).alias(REASON))
        .filter(isnotnull(REASON))
    )


def orphan_rules() -> Rules:
    """Return the referential integrity rules for orders joined to their production parents."""
    rules = {}
    for entity in PARENTS:
        is_orphan = isnull(matched(entity.id))
        if not entity.required:
            is_orphan &= isnotnull(entity.id)
        rules[f"missing_{entity.role}"] = is_orphan
    return rules


def validate_orders(
    staged: DataFrame, deduped_parents: Tables, checks: Mapping[Entity, OrphanCheck]
) -> DataFrame:
    """Join staged orders to their parents and add the cleaning and promotion rejection reasons.

    The output of ``deduplicate_by_id`` contains every id that passed cleaning and flags those
    rejected from production, so one join per parent determines ``cleaning_reason`` and ``reason``.
    """
    reason_columns = {entity: f"{entity.role}_refused" for entity in deduped_parents}
    parents = {
        e: df.withColumnRenamed(REASON, reason_columns[e])
        for e, df in deduped_parents.items()
    }
    production_ids = {
        matched(e.id): when(isnull(reason_columns[e]), col(matched(e.id)))
        for e in parents
    }
    return (
        join_order_parents(staged, parents)
        .withColumn(CLEANING_REASON, removal_reason(staged, checks))
        .withColumns(production_ids)
        .withColumn(REASON, first_failed_rule(orphan_rules()))
    )


def promote_orders(orders: DataFrame, production_parents: Tables) -> DataFrame:
    """Return the orders whose parents all exist in production.

    These checks are stricter than cleaning, so staged and cleaned orders give the same result.
    """
    return (
        join_order_parents(orders, production_parents)
        .filter(passes_all(orphan_rules()))
        .select(*get_scope_columns(orders), *ORDERS.production_columns)
    )
