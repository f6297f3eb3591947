"""Delivery period helpers. A period is a calendar month, named ``YYYY_MM`` like its folder."""

import calendar
import re
from datetime import date

_PERIOD_NAME = re.compile(r"[0-9]{4}_(0[1-9]|1[0-2])")


def is_period(name: str) -> bool:
    return _PERIOD_NAME.fullmatch(name) is not None


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return date(year, month_index + 1, min(day.day, last_day))


def month_before(day: date) -> date:
    """Return the first day of the month before ``day``."""
    return shift_months(day.replace(day=1), -1)


def quarter_before(day: date) -> date:
    """Return the first day of the quarter before ``day``."""
    return shift_months(day.replace(day=1), -3 - (day.month - 1) % 3)


def period_before(run_date: date) -> str:
    """Return the period to load on ``run_date``, which is the previous month."""
    period_start = month_before(run_date)
    return f"{period_start.year:04d}_{period_start.month:02d}"


def day_after_period(period: str) -> date:
    """Return the first day after ``period``, which is its earliest load date."""
    year, month = period.split("_")
    return shift_months(date(int(year), int(month), 1), 1)
