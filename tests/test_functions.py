"""Tests for column expressions and date arithmetic."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from forecourt import periods
from forecourt.functions.keys import surrogate_key
from forecourt.functions.money import percentage, ratio, line_amount
from forecourt.functions.rules import first_failed_rule, passes_all
from forecourt.functions.text import digits_as_int, normalize_name, parse_field
from forecourt.sources.tables import create_local_df


def evaluate(spark, expression, schema: str, inputs: list[tuple]) -> list:
    return [
        value
        for (value,) in create_local_df(spark, inputs, schema)
        .select(expression)
        .collect()
    ]


def test_percentage_avoids_double_rounding(spark):
    pairs = [(1, 32), (31_249_996, 1_000_000_000), (-1, 32), (5, 0)]
    actual = evaluate(
        spark, percentage(col("a"), col("b")), "a bigint, b bigint", pairs
    )
    assert actual == [Decimal("3.13"), Decimal("3.12"), Decimal("-3.13"), None]


def test_ratio_matches_exact_arithmetic_across_magnitudes(spark):
    rng = random.Random(3)
    pairs = []
    for digits in range(1, 23):
        for _ in range(20):
            denominator = rng.choice([-200, 200]) * rng.randint(1, 10**digits)
            midpoint_numerator = denominator // 200 * rng.randrange(-199, 200, 2)
            pairs.append((midpoint_numerator + rng.randint(-1, 1), denominator))

    def compute_expected_ratio(a: int, b: int) -> Decimal:
        hundredths = math.floor(abs(Fraction(100 * a, b)) + Fraction(1, 2))
        return Decimal(hundredths if a * b > 0 else -hundredths) / 100

    amounts = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    schema = "a decimal(28,2), b decimal(28,2)"
    actual = evaluate(spark, ratio(col("a"), col("b")), schema, amounts)
    assert actual == [compute_expected_ratio(a, b) for a, b in pairs]


def test_line_amount_avoids_int32_overflow(spark):
    actual = evaluate(
        spark, line_amount("a", "b"), "a int, b int", [(9_999_999, 7371), (-3, 1)]
    )
    assert actual == [Decimal("737099926.29"), Decimal("-0.03")]


@pytest.mark.parametrize(
    ("convert", "accepted", "refused"),
    [
        (
            lambda column: parse_field(column, "int"),
            {" +7 ": 7, "-0": 0, "0" * 40 + "12": 12, "-2147483648": -(2**31)},
            [" ", "2147483648", "1.0", "1e3", "7 7", "\t7", "7\n", "+", "٣", "7L"],
        ),
        (
            lambda column: parse_field(column, "bigint"),
            {str(2**63 - 1): 2**63 - 1},
            [str(2**63)],
        ),
        (
            lambda column: parse_field(column, "date"),
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2025-02-29",
                "2025-06",
                "2025-6-1",
                "2025-06-01 junk",
                "2025-06-01T00",
                "0000-01-01",
            ],
        ),
        (digits_as_int, {"007": 7, "000": 0}, ["", "-1", "+1", " 1", "12\n", "9" * 11]),
    ],
)
def test_string_parsing_is_strict(spark, convert, accepted, refused):
    inputs = [(text,) for text in [*accepted, *refused]]
    expected = [*accepted.values(), *[None] * len(refused)]
    assert evaluate(spark, convert("text"), "text string", inputs) == expected


def test_name_variants_normalize_to_same_value(spark):
    variants = ["Zoë O'Łuk", "ZOE OLUK", " zoë  o-łuk\\", "Zoe\nO.Luk", "李 明"]
    normalized = evaluate(
        spark, normalize_name("name"), "name string", [(name,) for name in variants]
    )
    assert normalized == ["zoeoluk"] * 4 + ["李明"]


def test_null_rule_condition_does_not_reject_row(spark):
    rules = {"negative": "x < 0", "small": "x < 5 OR y = 1"}
    inputs = [(-1, 1), (3, None), (None, 1), (None, 0), (9, None)]
    reasons = evaluate(spark, first_failed_rule(rules), "x int, y int", inputs)
    assert reasons == ["negative", "small", "small", None, None]
    assert evaluate(spark, passes_all(rules), "x int, y int", inputs) == [
        not r for r in reasons
    ]


def test_surrogate_key_is_invertible_and_collision_free(spark):
    modulus = 2**64
    # The five primes of XXH64.
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4, p5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5

    def mod_divide(value: int, prime: int) -> int:
        return value * pow(prime, -1, modulus) % modulus

    def rotate_right(value: int, bits: int) -> int:
        return (value >> bits | value << (64 - bits)) % modulus

    def invert_hash(key: int) -> int:
        h = key % modulus
        h = mod_divide(h ^ h >> 32, p3)
        h = mod_divide(h ^ h >> 29 ^ h >> 58, p2)
        h = rotate_right(mod_divide((h ^ h >> 33) - p4, p1), 27) ^ (p5 + 42 + 8)
        return mod_divide(rotate_right(mod_divide(h, p1), 31), p2)

    rng = random.Random(5)
    ids = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    *keys, null_id_key = evaluate(
        spark, surrogate_key("id"), "id bigint", [(i,) for i in [*ids, None]]
    )
    assert [invert_hash(key) for key in keys] == [i % modulus for i in ids]
    assert null_id_key is None


def test_periods():
    assert periods.period_before(date(2025, 1, 31)) == "2024_12"
    assert periods.day_after_period("2024_12") == date(2025, 1, 1)
    assert periods.shift_months(date(2025, 8, 31), -6) == date(2025, 2, 28)
    assert periods.quarter_before(date(2025, 3, 31)) == date(2024, 10, 1)
    assert periods.quarter_before(date(2025, 7, 1)) == date(2025, 4, 1)
    assert periods.is_period("2025_12")
    assert not any(
        map(periods.is_period, ["2025_13", "2025_00", "2025_6", "2025_06\n", "new"])
    )
