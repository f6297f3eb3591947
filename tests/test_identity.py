"""Tests for customer identity resolution across deliveries. All names are synthetic."""

import random
from collections import Counter

import pytest

from forecourt.operators.identity import MIN_CONFIDENCE, match_customers
from forecourt.queries.archive import match_customers_across_periods
from forecourt.sources.tables import create_local_df
from tests.samples import write_tables
from tests.support import rows, sql_result


def test_spend_accumulates_per_person_without_merging_ambiguous_names(spark, tmp_path):
    customers = {
        "2025_04": ["1,Zoë,O'Hara", "2,Ada,Lis", "3,Ben,Kowal", "4,?,?"],
        "2025_05": ["1,Ada,Lis", "2,Ada,Lis", "7, ZOE,OHara ", "4,?,?"],
        "2025_06": ["2,zoe,o-hara", "3,Be,Nkowal", "5,Ada,Lis"],
    }
    returning_customers = [f"{n},Regular{n},Guest{n}" for n in range(100, 160)]
    files = {}
    header = "customer_id,first_name,last_name"
    for period, lines in customers.items():
        orders = [f"completed,{line.partition(',')[0]},1" for line in lines[:3]] + [
            "canceled,2,1"
        ]
        files[f"{period}/customers.csv"] = "\n".join(
            [header, *lines, *returning_customers]
        )
        files[f"{period}/orders.csv"] = "\n".join(
            ["order_status,customer_id,fuel_id", *orders]
        )
        files[f"{period}/fuel.csv"] = (
            f"fuel_id,fuel_type,amount,fuel_price\n1,LPG,{period[-1]},100"
        )

    matches_df = match_customers_across_periods(
        spark, write_tables(tmp_path, {}, files)
    )
    columns = ["person_id", "period", "customer_id", "match_status", "cumulative_spend"]
    assert rows(matches_df.filter("customer_id < 100"), *columns) == [
        ("2025_04/1", "2025_04", 1, "matched", 4),
        ("2025_04/1", "2025_05", 7, "matched", 9),
        ("2025_04/1", "2025_06", 2, "matched", 15),
        ("2025_04/2", "2025_04", 2, "matched", 4),
        ("2025_04/2", "2025_06", 5, "matched", 10),
        ("2025_04/3", "2025_04", 3, "single_period", 4),
        ("2025_04/4", "2025_04", 4, "ambiguous", 0),
        ("2025_05/1", "2025_05", 1, "ambiguous", 5),
        ("2025_05/2", "2025_05", 2, "ambiguous", 5),
        ("2025_05/4", "2025_05", 4, "ambiguous", 0),
        ("2025_06/3", "2025_06", 3, "single_period", 6),
    ]


def test_customers_and_spend_reconcile_with_archive(spark, awkward_dir):
    matches = match_customers_across_periods(spark, awkward_dir).collect()
    customers_sql = (
        "SELECT period, id FROM result WHERE entity = 'customers' ORDER BY ALL"
    )
    spend_sql = "SELECT sum(total_cost) FROM result WHERE order_status = 'completed'"
    assert sorted(row[:2] for row in matches) == sql_result(
        awkward_dir, "archived_parents", customers_sql
    )
    total_spend = sum(row.period_spend for row in matches)
    assert sql_result(awkward_dir, "delivered_costs", spend_sql) == [(total_spend,)]


def link_generated_people(
    spark, population: int, min_confidence: float
) -> tuple[int, int, int]:
    """Match synthetic customers and return the predicted, true and true-positive pair counts.

    Names follow a Zipf distribution, so name collisions are common.
    """
    rng = random.Random(population)
    ranks = range(1, 3000)
    first_names = rng.choices(ranks[:300], [1 / n for n in ranks[:300]], k=population)
    last_names = rng.choices(ranks, [1 / n for n in ranks], k=population)
    name_transforms = [
        str,
        str.upper,
        " {} ".format,
        lambda name: name.replace("o", "ó-"),
    ]
    records, ground_truth = [], {}
    for period in ("2025_03", "2025_04", "2025_05", "2025_06"):
        for customer_id, person in enumerate(rng.sample(range(population), 1000)):
            names = map(
                rng.choice(name_transforms),
                (f"Jo{first_names[person]}", f"Nowak{last_names[person]}"),
            )
            records.append((period, customer_id, *names))
            ground_truth[period, customer_id] = person
    schema = "period string, customer_id bigint, first_name string, last_name string"
    matches = match_customers(
        create_local_df(spark, records, schema), min_confidence
    ).collect()
    assert all(
        min_confidence <= row.confidence <= 1
        for row in matches
        if row.match_status == "matched"
    )
    predicted_ids = [row.person_id for row in matches]
    true_ids = [ground_truth[row[:2]] for row in matches]
    groupings = (predicted_ids, true_ids, zip(predicted_ids, true_ids, strict=True))
    return tuple(
        sum(n * (n - 1) // 2 for n in Counter(keys).values()) for keys in groupings
    )


@pytest.mark.parametrize(
    ("confidence", "precision", "recall"),
    [(MIN_CONFIDENCE, 0.97, 0.65), (0.5, 0.95, 0.75)],
)
def test_precision_and_recall_with_high_retention(spark, confidence, precision, recall):
    predicted_pairs, true_pairs, true_positives = link_generated_people(
        spark, 1500, confidence
    )
    assert true_positives / predicted_pairs > precision
    assert true_positives / true_pairs > recall


def test_name_collisions_cause_few_false_positives_with_low_retention(spark):
    predicted_pairs, _, true_positives = link_generated_people(
        spark, 1_000_000, MIN_CONFIDENCE
    )
    assert predicted_pairs - true_positives < 10
