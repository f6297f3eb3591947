"""Fuel demand models: month-ahead volume forecasts and price elasticity.

Spark aggregates sales to one row per fuel type and day. Each fuel type's time series has only a few
thousand points regardless of sales volume, so it is fitted within a single task.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    percentile_approx,
    unix_date,
    when,
)

from forecourt.operators.facts import completed, filter_date_range
from forecourt.periods import shift_months
from forecourt.session import ship_with_tasks

ship_with_tasks(__name__)

DAYS_PER_YEAR = 365.25
RECENT_DAYS = 91

# With this constant, the Cauchy loss is 95% as efficient as least squares on normal errors.
CAUCHY_SCALE = 2.385
_MAD_TO_STDDEV = 1.4826
_IRLS_ITERATIONS = 30


def _calendar_terms(days: np.ndarray) -> np.ndarray:
    """Build the design matrix for day numbers: intercept, trend, annual seasonality and weekday."""
    years = (days - days.mean()) / DAYS_PER_YEAR
    fourier_terms = [
        trig_fn(2 * np.pi * k * years) for k in (1, 2) for trig_fn in (np.sin, np.cos)
    ]
    weekday_dummies = [days % 7 == weekday for weekday in range(7)]
    return np.column_stack(
        [np.ones(len(days)), years, *fourier_terms, *weekday_dummies]
    )


def _cauchy_weights(
    residuals: np.ndarray, min_scale: float, n_params: int = 0
) -> np.ndarray:
    """Return Cauchy weights, which downweight days with large residuals.

    A model can fit ``n_params`` days exactly, so that many of the smallest residuals are excluded
    from the scale estimate.
    """
    abs_residuals = np.sort(np.abs(residuals))[min(n_params, len(residuals) - 1) :]
    scale = max(_MAD_TO_STDDEV * np.median(abs_residuals), min_scale)
    return 1 / (1 + (residuals / (CAUCHY_SCALE * scale)) ** 2)


def _forecast_series(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily litres. Targets the median, which minimizes absolute error.

    The same multiplicative model is used for any history length. A ridge penalty equivalent to one
    day of data shrinks terms that are collinear in a short history, and a robust loss limits the
    effect of meter faults.
    """
    if not (history > 0).any():
        return np.zeros(horizon)
    median_litres = np.quantile(history[history > 0], 0.5, method="lower")
    x_train, x_future = np.split(
        _calendar_terms(np.arange(len(history) + horizon)), [len(history)]
    )
    ridge = np.diag([0.0] + [median_litres] * (x_train.shape[1] - 1))
    fitted = np.full(len(history), median_litres)
    for _ in range(_IRLS_ITERATIONS):
        weights = _cauchy_weights(
            (history - fitted) / np.sqrt(fitted), 0.1 * np.sqrt(median_litres)
        )
        weighted_xt = x_train.T * (fitted * weights)
        working_response = np.log(fitted) + np.maximum(history, 0) / fitted - 1
        coefficients = np.linalg.solve(
            weighted_xt @ x_train + ridge, weighted_xt @ working_response
        )
        fitted = np.exp(x_train @ coefficients)
    level = np.median((history / fitted)[-RECENT_DAYS:])
    return np.exp(x_future @ coefficients) * max(level, 0.0)


def forecast_month(facts: DataFrame, month: date) -> DataFrame:
    """Return predicted and actual daily litres per fuel type for the month starting on ``month``.

    The model is fitted only on earlier facts. It combines trend, weekday and seasonality, scaled
    to the level of the last quarter.
    """
    next_month = shift_months(month, 1)
    horizon = (next_month - month).days
    daily = (
        filter_date_range(completed(facts), last=next_month - timedelta(days=1))
        .groupBy("fuel_type", datediff("order_date", lit(month)).alias("day"))
        .agg(F.sum("fuel_amount").alias("litres"))
    )

    def forecast_fuel_type(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["day"].min() >= 0:
            return pd.DataFrame()
        day_range = range(pdf["day"].min(), horizon)
        litres = (
            pdf.set_index("day")["litres"].reindex(day_range, fill_value=0).to_numpy()
        )
        return pd.DataFrame(
            {
                "fuel_type": pdf["fuel_type"].iloc[0],
                "forecast_date": [
                    month + timedelta(days=day) for day in range(horizon)
                ],
                "actual_litres": litres[-horizon:],
                "predicted_litres": _forecast_series(
                    litres[:-horizon].astype(float), horizon
                ),
            }
        )

    return daily.groupBy("fuel_type").applyInPandas(
        forecast_fuel_type,
        "fuel_type string, forecast_date date, actual_litres bigint, predicted_litres double",
    )


def _residuals(
    regressors: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the residuals of a weighted least squares fit of ``values`` on ``regressors``."""
    sqrt_w = np.sqrt(weights)
    return (
        values
        - regressors
        @ np.linalg.lstsq(regressors * sqrt_w[:, None], values * sqrt_w, rcond=None)[0]
    )


def _robust_weights(
    regressors: np.ndarray, log_values: np.ndarray, base_weights: np.ndarray
) -> np.ndarray:
    """Return the Cauchy weights of an IRLS fit with days also weighted by ``base_weights``."""
    weights = _cauchy_weights(log_values - np.median(log_values), 1e-3)
    for _ in range(_IRLS_ITERATIONS):
        weights = _cauchy_weights(
            _residuals(regressors, log_values, base_weights * weights),
            1e-3,
            regressors.shape[1],
        )
    return weights


def _estimate_elasticity(series: pd.DataFrame) -> tuple:
    """Regress log litres on log price, controlling for calendar effects.

    Returns the slope, its standard error and the bounds of its 95% confidence interval.
    """
    days, price, litres = (
        series[name].to_numpy(float) for name in ("day", "price", "litres")
    )
    if not len(days):
        return None, None, None, None
    # Include a quadratic trend so that slowing growth is not attributed to a similar price drift.
    controls = np.column_stack(
        [_calendar_terms(days), ((days - days.mean()) / DAYS_PER_YEAR) ** 2]
    )
    # On a low-volume day, one sale in the wrong unit sets the price and would dominate the fit.
    price_weights = _robust_weights(controls, price, np.ones(len(days)))
    demand_weights = _robust_weights(
        np.column_stack([controls, price]), litres, price_weights
    )
    price, litres = (
        _residuals(controls, log_values, price_weights * demand_weights)
        for log_values in (price, litres)
    )
    weighted_price = price_weights * demand_weights * price
    variation = weighted_price @ price
    curvature = (weighted_price * (2 * demand_weights - 1)) @ price

    # Prices are set weekly, so cluster the standard error by week. Every term costs a daily degree
    # of freedom, and every term except the weekday dummies also costs a weekly one.
    weeks, week_index = np.unique((days + 3) // 7, return_inverse=True)
    n_params = controls.shape[1]
    dof = len(weeks) * min(1 - n_params / len(days), 1 - (n_params - 6) / len(weeks))
    if dof < 1 or curvature < 1e-12:
        return None, None, None, None
    slope = weighted_price @ litres / variation
    # Correct for leverage: the residuals of a week with an unusual price understate its error.
    leverage = np.bincount(week_index, weighted_price * price) / variation
    influence = np.bincount(week_index, weighted_price * (litres - slope * price)) / (
        1 - leverage
    )
    standard_error = np.sqrt(influence @ influence * len(weeks) / dof) / curvature
    # Approximate the 97.5% quantile of Student's t-distribution to within 7%.
    margin = standard_error * np.polyval([5.3, 3.0, 2.4, 1.96], 1 / dof)
    return slope, standard_error, slope - margin, slope + margin


def price_elasticity(cleaned_fuel: DataFrame) -> DataFrame:
    """Estimate the percentage change in daily litres for a 1% price increase, per fuel type.

    Controls for trend, weekday and seasonality at any history length. If they explain most of the
    price variation, the 95% confidence interval is wide. It is null only if they explain all of it
    or there are too few days to fit the model. The estimate is not causal: prices that respond to
    demand bias it upwards.

    Daily price is the median, and daily litres are the sale count times the geometric mean amount,
    so a meter fault or wrong unit barely affects a high-volume day. A robust loss protects
    low-volume days. Only sales without a date, or without the positive amount and price needed for
    the log transform, are excluded; ``unusable_sales`` counts them.
    """
    is_usable = (col("amount") > 0) & (col("fuel_price") > 0)
    day = when(is_usable, unix_date("transaction_date")).alias("day")
    daily = cleaned_fuel.groupBy("fuel_type", day).agg(
        count("*").alias("sales"),
        (log(count("*")) + avg(log("amount"))).alias("litres"),
        log(percentile_approx("fuel_price", 0.5)).alias("price"),
    )

    def fit_fuel_type(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pdf.dropna(subset="day").sort_values("day")
        usable_sales = series["sales"].sum()
        summary = (
            pdf["fuel_type"].iloc[0],
            usable_sales,
            pdf["sales"].sum() - usable_sales,
            len(series),
        )
        return pd.DataFrame([(*summary, *_estimate_elasticity(series))])

    return daily.groupBy("fuel_type").applyInPandas(
        fit_fuel_type,
        "fuel_type string, sale_count bigint, unusable_sales bigint, observed_days bigint,"
        " elasticity double, standard_error double, lower_95 double, upper_95 double",
    )
