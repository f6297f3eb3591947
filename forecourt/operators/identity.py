"""Customer identity resolution across deliveries, since ids restart in each delivery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat_ws,
    greatest,
    isnotnull,
    min_by,
    when,
)

from forecourt.entities import CUSTOMERS, PERIOD, Tables
from forecourt.functions.money import TOTAL_TYPE, total
from forecourt.functions.text import normalize_name, full_name
from forecourt.operators.history import archived_sales
from forecourt.operators.joins import join_parent_tables
from forecourt.settings import Settings
from forecourt.sources.scratch import materialize

# Favor precision: merging different people's spend is worse than splitting one person's.
MIN_CONFIDENCE = 0.9


def _estimate_recurrence(name_counts: DataFrame) -> tuple[int, int, float]:
    """Return the record count, period count and probability a customer recurs in another period.

    Customers who share a name within a period are different people, which gives the baseline name
    collision rate. Cross-period matches above that baseline are attributed to returning customers.
    """
    count = col("bearers").cast("double")
    per_period = (
        name_counts.groupBy(PERIOD)
        .agg(F.sum("bearers"), F.sum(count * count))
        .collect()
    )
    period_sizes = [row[1] for row in per_period]
    sum_squares = sum(row[2] for row in per_period)
    num_records = sum(period_sizes)
    num_periods = len(period_sizes)
    if num_periods < 2:
        return num_records, num_periods, 0.0
    per_name = name_counts.groupBy("name").agg(F.pow(F.sum(count), 2).alias("pairs"))
    cross_period_matches = per_name.agg(F.sum("pairs")).first()[0] - sum_squares
    same_period_pairs = sum(size**2 for size in period_sizes)
    chance_matches = (
        (sum_squares - num_records)
        / max(same_period_pairs - num_records, 1)
        * (num_records**2 - same_period_pairs)
    )
    num_returning = (cross_period_matches - chance_matches) / (num_periods - 1)
    # Smooth with two non-returning pseudo-records to avoid overconfidence on a tiny archive.
    return (
        num_records,
        num_periods,
        min(max(num_returning, 0.0), num_records) / (num_records + 2),
    )


def _compute_name_matches(records: DataFrame) -> DataFrame:
    """For each ``name``, return the periods in which it is unique and its match confidence."""
    name_counts = materialize(
        records.filter(isnotnull("name"))
        .groupBy("name", "first", "last", PERIOD)
        .agg(F.count("*").alias("bearers"), F.min("customer_id").alias("customer_id")),
        "bearers",
    )
    num_records, num_periods, recurrence = _estimate_recurrence(name_counts)
    period_if_unique = when(col("bearers") == 1, col(PERIOD))
    name_stats = name_counts.groupBy("name", "first", "last").agg(
        F.sum("bearers").alias("records"),
        F.sum(col("bearers") - 1).alias("namesakes"),
        collect_list(period_if_unique).alias("alone_in"),
        min_by(_record_id(), period_if_unique).alias("earliest"),
    )
    name_parts = ("first", "last")
    part_counts = {
        p: name_counts.groupBy(p).agg(F.sum("bearers").alias(f"{p}_uses"))
        for p in name_parts
    }
    # Estimate collisions per period from the frequency of the first and last name in other full
    # names, or from the observed collisions if that is higher.
    first_freq, last_freq = (
        col(f"{part}_uses") - col("records") + 0.5 for part in name_parts
    )
    expected_collisions = greatest(
        first_freq * last_freq / max(num_records, 1), "namesakes"
    ) / max(num_periods, 1)
    confidence = recurrence / (recurrence + (1 - recurrence) * expected_collisions)
    scored = join_parent_tables(name_stats, part_counts).withColumn(
        "confidence", confidence
    )
    return scored.select("name", "alone_in", "earliest", "confidence")


def match_customers(
    customers: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Assign archived customers a ``person_id`` that is stable across periods.

    Names are the only identifier shared across deliveries, so records are matched on name,
    ignoring case, accents, spacing and punctuation. ``confidence`` is the probability that two
    records with the same name are the same person, given name frequency and the recurrence rate.

    ``match_status`` is ``matched`` at or above ``min_confidence`` and ``uncertain`` below it. It
    is ``single_period`` if there is no other record to compare with, and ``ambiguous`` if the first
    or last name is empty or the name is not unique in that period; other periods are unaffected.
    ``person_id`` is the period and id of the earliest matched record, or else of the record itself.
    """
    first_name = col("first")
    last_name = col("last")
    records = customers.select(
        PERIOD,
        "customer_id",
        full_name().alias("full_name"),
        normalize_name("first_name").alias("first"),
        normalize_name("last_name").alias("last"),
    ).withColumn(
        "name",
        when(
            (first_name != "") & (last_name != ""),
            concat_ws(" ", first_name, last_name),
        ),
    )
    is_ambiguous = ~array_contains("alone_in", col(PERIOD)).eqNullSafe(True)
    confidence = when(~is_ambiguous & (F.size("alone_in") > 1), col("confidence"))
    is_matched = confidence >= min_confidence
    return join_parent_tables(
        records, {"name": materialize(_compute_name_matches(records), "names")}
    ).select(
        PERIOD,
        "customer_id",
        "full_name",
        when(is_matched, col("earliest")).otherwise(_record_id()).alias("person_id"),
        when(is_ambiguous, "ambiguous")
        .when(is_matched, "matched")
        .when(isnotnull(confidence), "uncertain")
        .otherwise("single_period")
        .alias("match_status"),
        confidence.alias("confidence"),
    )


def _record_id() -> Column:
    return concat_ws("/", PERIOD, "customer_id")


def spend_across_periods(archived: Tables, settings: Settings) -> DataFrame:
    """Extend ``match_customers`` with completed spend per record and a running total per person."""
    spend = (
        archived_sales(archived, settings)
        .groupBy(PERIOD, "customer_id")
        .agg(
            F.count("*").alias("order_count"), total("total_cost").alias("period_spend")
        )
    )
    cumulative_window = Window.partitionBy("person_id").orderBy(PERIOD)
    return (
        match_customers(archived[CUSTOMERS])
        .join(spend, [PERIOD, "customer_id"], "left")
        .fillna(0, ["order_count", "period_spend"])
        .withColumn(
            "cumulative_spend",
            F.sum("period_spend").over(cumulative_window).cast(TOTAL_TYPE),
        )
    )
