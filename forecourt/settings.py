"""Business rule configuration for a run. Transformations use ``as_of``, never the system clock."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from forecourt.periods import period_before, shift_months


@dataclass(frozen=True)
class Settings:
    """All parameters that can vary between runs over the same input files.

    Attributes:
        as_of: Logical run date. Determines the period, calendar range and loyalty window.
        trailer_fee: Flat fee for an order with a trailer, regardless of rental duration.
        maintenance_products: Product types in the "Car Maintenance" category.
        loyalty_discounts: Discount rate for each loyalty tier, highest tier first.
        loyalty_months: Lookback window, in months, for orders that count towards a tier.
        top_spender_places: Number of entries in the top spender rankings, before ties.
        calendar_years_back: Years before ``as_of`` that the calendar starts. Earlier orders are
            excluded from the fact table.
        calendar_days_ahead: Days after ``as_of`` that the calendar ends. Later orders are
            excluded from the fact table.
        numeric_registry: Accept only trailers whose registry number is an integer or missing.
            When false, registry numbers are kept as strings.
        strict_keys: Fail before writing if a parent ID is duplicated, instead of quarantining.
        multiline_csv: Accept quoted line breaks in deliveries. This makes files non-splittable,
            so large deliveries should be sent as multiple part files.
    """

    as_of: date
    trailer_fee: Decimal = Decimal("50.00")
    maintenance_products: tuple[str, ...] = (
        "engine oil",
        "windshield fluid",
        "car bulb",
    )
    loyalty_discounts: tuple[Decimal, ...] = (
        Decimal("0.15"),
        Decimal("0.10"),
        Decimal("0.05"),
    )
    loyalty_months: int = 6
    top_spender_places: int = 5
    calendar_years_back: int = 3
    calendar_days_ahead: int = 365
    numeric_registry: bool = True
    strict_keys: bool = False
    multiline_csv: bool = False

    @property
    def period(self) -> str:
        return period_before(self.as_of)

    @property
    def calendar_start(self) -> date:
        return shift_months(self.as_of, -12 * self.calendar_years_back)

    @property
    def calendar_end(self) -> date:
        return self.as_of + timedelta(days=self.calendar_days_ahead)

    @property
    def loyalty_start(self) -> date:
        return shift_months(self.as_of, -self.loyalty_months)
