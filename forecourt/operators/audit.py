"""Audits that explain where rows and revenue are lost between staging and the reports."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    when,
)

from forecourt.entities import FUEL, ORDERS, PARENTS, TRAILERS, Entity, Tables
from forecourt.functions.dates import month_label
from forecourt.functions.money import TOTAL_TYPE, total, line_amount
from forecourt.functions.rules import REASON, first_failed_rule
from forecourt.operators import cleaning, promotion
from forecourt.operators.facts import (
    completed,
    cost_production_orders,
    in_calendar,
    outside_calendar,
)
from forecourt.operators.joins import join_order_parents, union_all
from forecourt.settings import Settings


def _missing_production_parent(parent: Entity) -> Column:
    requires_parent = isnotnull(parent.id) | parent.required
    return requires_parent & ~coalesce(f"{parent.role}_promoted", lit(False))


def trace_orders(staged: Tables, settings: Settings) -> DataFrame:
    """Tag each staged order with its rejection ``stage`` and ``reason``, both null if accepted.

    One join per parent covers both cleaning and promotion: it looks up the cleaned id along with
    a flag for whether that id reaches production.
    """
    cleaned = cleaning.clean_parents(staged)
    parent_ids = {
        parent: promotion.deduplicate_by_id(parent, df, settings).select(
            parent.id, isnull(REASON).alias(f"{parent.role}_promoted")
        )
        for parent, df in cleaned.items()
    }
    orders = join_order_parents(staged[ORDERS], parent_ids)
    checks = cleaning.orphan_checks(cleaned)
    reasons = {
        "cleaning": first_failed_rule(
            {parent.role: checks[parent].fails(orders) for parent in PARENTS}
        ),
        "promotion": first_failed_rule(
            {p.role: _missing_production_parent(p) for p in PARENTS}
        ),
        "calendar": first_failed_rule({"date": outside_calendar(settings)}),
    }
    stage = first_failed_rule(
        {name: reason.isNotNull() for name, reason in reasons.items()}
    )
    return orders.select(
        *ORDERS.columns, stage.alias("stage"), coalesce(*reasons.values()).alias(REASON)
    )


def rejected_orders(staged: Tables, settings: Settings) -> DataFrame:
    """Return staged orders excluded from the fact table, with their ``stage`` and ``reason``."""
    return trace_orders(staged, settings).filter(isnotnull("stage"))


def _parent_counts(
    entity: Entity, staged: DataFrame, settings: Settings
) -> list[DataFrame]:
    production = promotion.promote_parent(
        entity, cleaning.clean_parent(entity, staged), settings
    )
    required_dim_col = "registry_number" if entity is TRAILERS else entity.id
    name = lit(entity.name).alias("entity")
    return [
        cleaning.validate_parent(entity, staged).agg(
            name, count("*").alias("staged"), count_if(isnull(REASON)).alias("cleaned")
        ),
        production.agg(
            name, count("*").alias("production"), count(required_dim_col).alias("star")
        ),
    ]


def load_audit(staged: Tables, settings: Settings) -> DataFrame:
    """Report each entity's row count and rows dropped at each of the four stages."""
    rejection_stage = coalesce("stage", lit("none"))
    counts = [
        trace_orders(staged, settings).agg(
            lit(ORDERS.name).alias("entity"),
            count("*").alias("staged"),
            count_if(rejection_stage != "cleaning").alias("cleaned"),
            count_if(rejection_stage.isin("calendar", "none")).alias("production"),
            count_if(rejection_stage == "none").alias("star"),
        )
    ]
    for entity in PARENTS:
        counts += _parent_counts(entity, staged[entity], settings)

    stages = ("staged", "cleaned", "production", "star")
    stage_metrics = [
        struct(
            lit(stage).alias("stage"),
            col(stage).alias("row_count"),
            (col(prev_stage) - col(stage) if prev_stage else lit(None)).alias(
                "rows_lost"
            ),
        )
        for prev_stage, stage in zip((None, *stages), stages)
    ]
    return (
        union_all(counts)
        .groupBy("entity")
        .agg(*[F.sum(stage).alias(stage) for stage in stages])
        .select("entity", inline(array(*stage_metrics)))
    )


def text_plate_revenue(staged: Tables, settings: Settings) -> DataFrame:
    """Compare monthly completed revenue with and without the digits-only registry number rule.

    Orders are joined once, to the trailers that are valid in either scenario. Neither set contains
    the other: ``007`` and ``7`` for the same id are equal as numbers but conflict as strings.
    """
    cleaned = cleaning.clean_parents(staged)
    scenarios = {"standard": True, "text_plate": False}
    scenario_trailers = union_all(
        promotion.promote_parent(
            TRAILERS, cleaned[TRAILERS], replace(settings, numeric_registry=numeric)
        ).select("trailer_id", lit(scenario).alias("kind"))
        for scenario, numeric in scenarios.items()
    )
    trailers = scenario_trailers.groupBy("trailer_id").agg(
        *[some(col("kind") == scenario).alias(scenario) for scenario in scenarios]
    )
    parents = {**promotion.promote_parents(cleaned, settings), TRAILERS: trailers}
    orders_in_calendar = completed(staged[ORDERS]).filter(in_calendar(settings))
    orders = cost_production_orders(orders_in_calendar, parents, settings)

    measures = []
    for scenario in scenarios:
        is_included = isnull("trailer_id") | col(scenario)
        measures += [
            count_if(is_included).alias(f"{scenario}_orders"),
            total(when(is_included, col("total_cost"))).alias(f"{scenario}_revenue"),
        ]
    lost_revenue = col("text_plate_revenue") - col("standard_revenue")
    return (
        orders.groupBy(month_label("order_date").alias("month"))
        .agg(*measures)
        .withColumn("lost_revenue", lost_revenue.cast(TOTAL_TYPE))
    )


def fuel_sale_reconciliation(facts: DataFrame, production_fuel: DataFrame) -> DataFrame:
    """Reconcile fuel sales with completed orders: pumped, unbilled and overbilled per fuel type.

    Every sale referenced by a fact exists in production, so unbilled sales are derived by
    subtraction and both large tables can be aggregated by fuel type before the join.
    """
    pumped = production_fuel.groupBy("fuel_type").agg(
        count("*").alias("sale_count"),
        total(line_amount("amount", "fuel_price", TOTAL_TYPE)).alias("pumped_value"),
    )
    charges = completed(facts).groupBy(FUEL.id, "fuel_type", "fuel_cost").count()
    billed = charges.groupBy("fuel_type").agg(
        count("*").alias("charged_sales"),
        total("fuel_cost").alias("charged_value"),
        count_if(col("count") > 1).alias("shared_sales"),
        total(col("fuel_cost") * col("count")).alias("billed_value"),
    )
    return (
        pumped.join(billed, "fuel_type", "left")
        .fillna(0)
        .select(
            *pumped.columns,
            (col("sale_count") - col("charged_sales")).alias("unbilled_sales"),
            (col("pumped_value") - col("charged_value"))
            .cast(TOTAL_TYPE)
            .alias("unbilled_value"),
            "shared_sales",
            (col("billed_value") - col("charged_value"))
            .cast(TOTAL_TYPE)
            .alias("overbilled_value"),
            "billed_value",
        )
    )
