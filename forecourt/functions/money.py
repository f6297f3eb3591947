"""Exact decimal arithmetic. Monetary amounts are never converted to floating point."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    element_at,
    lit,
    nullif,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
FRACTION_TYPE = "decimal(3,2)"


def to_major_units(minor_units: Column, result_type: str = AMOUNT_TYPE) -> Column:
    """Convert integer minor currency units (hundredths) to a decimal amount."""
    return (minor_units * Decimal("0.01")).cast(result_type)


def line_amount(
    quantity: str, unit_price: str, result_type: str = AMOUNT_TYPE
) -> Column:
    """Convert quantity times a minor-unit price to major units. The product can exceed 32 bits."""
    return to_major_units(col(quantity).cast("bigint") * col(unit_price), result_type)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimals, half away from zero; return null for a zero denominator.

    High-precision decimal division rounds to six places first, which turns 3.1249996 into 3.13.
    Truncating to whole thousandths avoids double rounding and keeps the deciding digit.
    """
    thousandths = call_function(
        "div", numerator.cast("decimal(33,2)") * 1000, nullif(denominator, lit(0))
    )
    return F.round(thousandths * Decimal("0.001"), 2).cast(AMOUNT_TYPE)


def percentage(part: Column, whole: Column) -> Column:
    return ratio(part * 100, whole)


def tier_discount(rank_col: str, discounts: Sequence[Decimal]) -> Column:
    """Look up the discount for the 1-based tier rank in ``rank_col``."""
    tiers = array(*[lit(discount).cast(FRACTION_TYPE) for discount in discounts])
    return element_at(tiers, col(rank_col).cast("int"))
