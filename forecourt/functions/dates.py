"""Calendar labels and buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    month,
    trunc,
    weekday,
    when,
    year,
)


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as its year and quarter, e.g. ``2025-Q2``."""
    return date_format(date_col, "yyyy-'Q'Q")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(date_col) * 12 + month(date_col) - 1


def week_period(date_col: Column | str) -> Column:
    """Bucket the day of the month into weeks; the last bucket covers the 22nd onwards."""
    day_of_month = dayofmonth(date_col)
    return (
        when(day_of_month <= 7, "Week 1")
        .when(day_of_month <= 14, "Week 2")
        .when(day_of_month <= 21, "Week 3")
        .otherwise("Week 4+")
    )


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5
