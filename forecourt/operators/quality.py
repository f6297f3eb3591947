"""Data quality checks for issues in staged data that cleaning does not catch."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    to_date,
    translate,
    trim,
    when,
)

from forecourt.entities import (
    DOMAINS,
    ENTITIES,
    ORDERS,
    PARENTS,
    Entity,
    Tables,
    get_scope_columns,
)
from forecourt.errors import DuplicateKeyError
from forecourt.functions.dates import month_label, month_start
from forecourt.operators.joins import join_parent_tables, union_all
from forecourt.operators.ranking import with_cumulative_count
from forecourt.operators.skew import split_for_grouping
from forecourt.session import fits_broadcast, run_concurrently
from forecourt.sources.scratch import materialize

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _union_id_references(entity: Entity, staged: Tables) -> DataFrame:
    """Union the entity's rows (flagged ``own``) with the orders' foreign keys, dropping null ids."""
    references = [staged[entity].select(*entity.columns, lit(True).alias("own"))]
    if entity is not ORDERS:
        references.append(staged[ORDERS].select(entity.id, lit(False).alias("own")))
    return union_all(references).filter(isnotnull(entity.id))


def _find_duplicate_ids(entity: Entity, references: DataFrame) -> DataFrame:
    is_entity_row = col("own")
    count = col("count")
    is_order = is_entity_row if entity is ORDERS else ~is_entity_row
    return (
        references.groupBy(references.columns)
        .count()
        .groupBy(col(entity.id).alias("entity_id"))
        .agg(
            F.sum(when(is_entity_row, count)).alias("row_count"),
            count_if(is_entity_row).alias("versions"),
            F.sum(when(is_order, count).otherwise(0)).alias("orders_affected"),
        )
        .filter(col("row_count") > 1)
        .select(lit(entity.name).alias("entity"), "*")
    )


def duplicate_keys(staged: Tables) -> DataFrame:
    """Report duplicate ids with their counts of distinct versions and affected orders.

    The ids of large tables are scanned eagerly, so that no task has to aggregate too many.
    """

    def check_entity(entity: Entity) -> DataFrame:
        references = _union_id_references(entity, staged)
        splits = (
            [references]
            if fits_broadcast(references)
            else split_for_grouping(references, entity.id)
        )
        return union_all(_find_duplicate_ids(entity, split) for split in splits)

    return union_all(
        run_concurrently(staged[ORDERS].sparkSession, check_entity, ENTITIES).values()
    )


def require_unique_ids(tables: Tables) -> None:
    """Raise ``DuplicateKeyError`` if any parent table contains a duplicate id."""
    ids = union_all(
        df.select(
            lit(e.name).alias("entity"), col(e.id).alias("id"), *get_scope_columns(df)
        )
        for e, df in tables.items()
        if e in PARENTS
    )
    duplicates = (
        ids.filter(isnotnull("id")).groupBy(ids.columns).count().filter("count > 1")
    )
    if example := duplicates.first():
        raise DuplicateKeyError(
            f"{example['entity']} holds id {example['id']} on {example['count']} rows"
        )


def domain_violations(staged: Tables) -> DataFrame:
    """Report categorical values outside their allowed domain, with the likely intended value."""
    violations = []
    for column, allowed in DOMAINS.items():
        source_entity = next(entity for entity in staged if column in entity.types)
        normalized = translate(trim(column), _ASCII_UPPER, _ASCII_UPPER.lower())
        likely_value = coalesce(
            *[when(normalized == value.lower(), value) for value in allowed]
        )
        violations.append(
            staged[source_entity]
            .filter(~col(column).isin(*allowed))
            .select(
                lit(column).alias("column_name"),
                col(column).alias("bad_value"),
                likely_value.alias("likely_value"),
            )
        )
    return (
        union_all(violations)
        .groupBy("column_name", "bad_value", "likely_value")
        .agg(F.count("*").alias("row_count"))
        .select("column_name", "bad_value", "row_count", "likely_value")
    )


def fuel_price_outliers(
    cleaned_fuel: DataFrame, tolerance: Decimal = Decimal("0.2")
) -> DataFrame:
    """Return sales whose relative deviation from the median price exceeds ``tolerance``.

    The exact median per fuel type and month is computed from a price histogram, so no task has
    to hold all of a group's sales.
    """
    group_columns = ["fuel_type", "month"]
    sales = cleaned_fuel.filter(isnotnull("transaction_date")).withColumn(
        "month", month_start("transaction_date")
    )
    price_histogram = with_cumulative_count(
        sales.groupBy(*group_columns, "fuel_price").count(),
        "fuel_price",
        "count",
        by=group_columns,
    )
    # A price is a median candidate if at most half the sales are below it and at most half above.
    count_below = col("count_before")
    count_above = col("count_all") - count_below - col("count")
    median_candidates = price_histogram.filter(
        2 * greatest(count_below, count_above) <= col("count_all")
    )
    median = avg(col("fuel_price").cast("decimal(10,0)")).cast("decimal(18,1)")
    # Materialize the medians so their size is known and the join avoids shuffling the sales.
    join_key = concat_ws("/", "month", "fuel_type").alias("group")
    medians = materialize(
        median_candidates.groupBy(join_key).agg(median.alias("median_price")), "medians"
    )
    deviation = F.abs(col("fuel_price") - col("median_price"))
    return (
        join_parent_tables(sales.select("*", join_key), {"group": medians})
        .filter(deviation > F.abs("median_price") * tolerance)
        .select(
            "fuel_id", "fuel_type", "transaction_date", "fuel_price", "median_price"
        )
    )


def late_order_report(orders: DataFrame) -> DataFrame:
    """Summarize order delays by arrival month, including counts of rows dated in closed months."""
    arrival_date = to_date("received_at")
    delay = col("delay")
    row_count = col("rows")
    delay_histogram = orders.groupBy(
        month_start(arrival_date).alias("month"),
        datediff(arrival_date, "order_date").alias("delay"),
    ).agg(
        F.count("*").alias("rows"),
        count_if(col("order_date") < month_start(arrival_date)).alias("closed"),
    )

    month_window = Window.partitionBy("month")
    late_count = F.sum(when(delay > 0, row_count))
    reaches_p95 = 100 * late_count.over(
        month_window.orderBy("delay")
    ) >= 95 * late_count.over(month_window)
    delay_buckets = {
        "undated_rows": delay.isNull(),
        "early_rows": delay < 0,
        "same_day_rows": delay == 0,
        "late_rows": delay > 0,
    }
    return (
        delay_histogram.withColumn("covers_most", reaches_p95)
        .groupBy("month")
        .agg(
            F.sum(row_count).alias("row_count"),
            *[
                F.sum(when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in delay_buckets.items()
            ],
            F.sum("closed").alias("closed_month_rows"),
            F.min(when(col("covers_most"), delay)).alias("p95_delay_days"),
        )
        .select(month_label("month").alias("arrival_month"), "*")
        .drop("month")
    )
