"""Monthly revenue forecasts per region.

A single region's series is too noisy to estimate seasonality or trend. Both are estimated from all regions pooled,
and the resulting market forecast is allocated by each region's recent share.

Spark aggregates orders to one total per region and month. The model is fitted on that panel, whose size does not
depend on the number of orders: an array of months by regions, with NaN before a region's first order.
"""

import calendar
from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, month_index
from tillbook.operators.geography import REGION_COLUMNS, with_region
from tillbook.operators.joins import join_null_safe
from tillbook.operators.periods import MONTH_REGION_COLUMNS, monthly_revenue_series
from tillbook.sources.dataset import SalesDataSource, load

# Hyperparameter grid: monthly decay of the weights for a region's share, and fraction of last year's growth retained.
SHARE_DECAYS = (0.85, 0.93, 0.97)
TREND_DAMPINGS = (0.0, 0.4, 0.8)
BACKTESTS = 12
# Huber threshold, in standard deviations of the region's own monthly revenue.
HUBER_THRESHOLD = 2.0

_MAD_TO_DEVIATION = 1.4826
_FORECASTS = (
    "order_month date, country_code string, region string, forecast_total double"
)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.where(
        denominator > 0, numerator / np.where(denominator > 0, denominator, 1), default
    )


def _seasonal_factors(revenue: np.ndarray) -> np.ndarray:
    """Return 12 factors, starting at the panel's first month: market revenue over its centred 12-month average."""
    rolling_mean = pd.DataFrame(revenue).rolling(12).mean()
    trend = ((rolling_mean.shift(-5) + rolling_mean.shift(-6)) / 2).to_numpy()
    month_in_cycle = np.arange(len(revenue)) % 12
    monthly_totals = np.bincount(
        month_in_cycle, np.where(np.isnan(trend), 0, revenue).sum(axis=1), 12
    )
    return _safe_divide(
        monthly_totals, np.bincount(month_in_cycle, np.nansum(trend, axis=1), 12), 1.0
    )


def robust_totals(revenue: np.ndarray) -> np.ndarray:
    """Return Huber pseudo-values of the totals, so that data entry errors do not distort seasonality or trend.

    Outlier months are clipped to a band around their region's rolling median. The band is scaled by the region's
    own median absolute deviation, so the same rule applies at any order volume.
    """
    cleaned = revenue
    for _ in range(3):
        seasonality = _seasonal_factors(cleaned)[np.arange(len(revenue)) % 12, None]
        adjusted = pd.DataFrame(_safe_divide(revenue, seasonality, np.nan))
        level = adjusted.rolling(13, center=True, min_periods=1).median()
        robust_std = (
            _MAD_TO_DEVIATION
            * (adjusted - level).abs().rolling(37, center=True, min_periods=1).median()
        )
        lower, upper = (
            (level + sign * HUBER_THRESHOLD * robust_std).to_numpy() for sign in (-1, 1)
        )
        cleaned = np.where(
            seasonality > 0,
            np.clip(adjusted.to_numpy(), lower, upper) * seasonality,
            revenue,
        )
    return cleaned


def _candidate_forecasts(revenue: np.ndarray, months: int) -> np.ndarray:
    """Forecast the next ``months`` for every combination of share decay and trend damping."""
    cleaned = robust_totals(revenue)
    level = np.nansum(cleaned[-12:], axis=0) / np.maximum(
        np.isfinite(cleaned[-12:]).sum(axis=0), 1
    )
    # A region whose recent refunds exceed its sales is forecast as zero and excluded from the market total.
    cleaned = np.where(level < 0, np.nan, cleaned)
    level = np.maximum(level, 0)
    yearly_growth = (
        np.nansum(cleaned[-12:].mean(axis=0) - cleaned[-24:-12].mean(axis=0))
        if len(cleaned) >= 24
        else 0.0
    )
    steps = np.arange(months)
    seasonality = _seasonal_factors(cleaned)[(len(cleaned) + steps) % 12]
    years_since_level = (steps + 6.5) / 12
    market_while_active = np.nansum(cleaned, axis=1, keepdims=True) * np.isfinite(
        cleaned
    )
    forecasts = []
    for decay, damping in product(SHARE_DECAYS, TREND_DAMPINGS):
        weights = decay ** np.arange(len(cleaned))[::-1]
        share = _safe_divide(
            weights @ np.nan_to_num(cleaned), weights @ market_while_active, 0.0
        )
        market = (
            np.maximum(level.sum() + damping * yearly_growth * years_since_level, 0)
            * seasonality
        )
        forecasts.append(np.outer(np.maximum(market, 0), np.maximum(share, 0)))
    return np.array(forecasts)


def forecast_panel(revenue: np.ndarray, months: int) -> np.ndarray:
    """Forecast a panel's next ``months`` by averaging the candidates with at most the median rolling backtest error."""
    errors = np.zeros(len(SHARE_DECAYS) * len(TREND_DAMPINGS))
    for origin in range(max(len(revenue) - BACKTESTS, 1), len(revenue)):
        actual = revenue[origin : origin + months]
        errors += np.nansum(
            np.abs(_candidate_forecasts(revenue[:origin], len(actual)) - actual),
            axis=(1, 2),
        )
    return _candidate_forecasts(revenue, months)[errors <= np.median(errors)].mean(
        axis=0
    )


class _Panel(NamedTuple):
    """Revenue by month and region. A month in which refunds exceed sales is negative."""

    regions: list[tuple]
    last_month: int
    revenue: np.ndarray

    @classmethod
    def of(
        cls, series: DataFrame, held_out_months: int, history_months: int | None
    ) -> "_Panel":
        month = month_index("order_month")
        last_month = (series.agg(F.max(month)).first()[0] or 0) - held_out_months
        history = series.where(month <= last_month)
        if history_months is not None:
            history = history.where(month > last_month - history_months)
        rows = history.select(
            F.struct(*REGION_COLUMNS),
            last_month - month,
            F.col("revenue").cast("double"),
        ).collect()
        regions = sorted({tuple(region) for region, _, _ in rows}, key=str)
        revenue = np.full(
            (max((lag for _, lag, _ in rows), default=0) + 1, len(regions)), np.nan
        )
        for region, lag, amount in rows:
            revenue[-1 - lag, regions.index(region)] = amount
        return cls(regions, last_month, revenue)

    def forecast(self, spark: SparkSession, months: int) -> DataFrame:
        by_month = enumerate(
            forecast_panel(self.revenue, months).tolist() if self.regions else [],
            self.last_month + 1,
        )
        rows = [
            (date(month // 12, month % 12 + 1, 1), *region, amount)
            for month, amounts in by_month
            for region, amount in zip(self.regions, amounts)
        ]
        return spark.createDataFrame(rows, _FORECASTS)


def monthly_sales_forecast(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    months: int = 6,
    history_months: int | None = None
) -> DataFrame:
    """Forecast each region's latest ``months`` from the preceding history, and return forecasts alongside actuals.

    :param history_months: the number of months to train on; defaults to the full history.
    """
    data = load(spark, source)
    series = monthly_revenue_series(data.sales_orders, data.territories)
    actuals = series.select(
        *MONTH_REGION_COLUMNS, F.col("revenue").alias("actual_total")
    )
    return join_null_safe(
        actuals,
        _Panel.of(series, months, history_months).forecast(spark, months),
        MONTH_REGION_COLUMNS,
    )


def monthly_sales_outlook(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    months: int = 6,
    history_months: int | None = None
) -> DataFrame:
    """Forecast each region's revenue for the ``months`` after the latest month with orders.

    That month is usually incomplete, so its remaining days are imputed with a forecast from the preceding months.

    :param history_months: the number of months to train on; defaults to the full history.
    """
    data = load(spark, source)
    panel = _Panel.of(
        monthly_revenue_series(data.sales_orders, data.territories), 0, history_months
    )
    if panel.regions:
        as_of_date = (
            with_region(data.sales_orders, data.territories)
            .agg(to_calendar_date(F.max("order_ts")))
            .first()[0]
        )
        elapsed_fraction = (
            as_of_date.day / calendar.monthrange(as_of_date.year, as_of_date.month)[1]
        )
        closed_months = panel.revenue[:-1]
        month_to_date = panel.revenue[-1]
        expected = (
            forecast_panel(closed_months, 1)[0]
            if len(closed_months)
            else month_to_date / elapsed_fraction
        )
        panel = panel._replace(
            revenue=np.vstack(
                [closed_months, month_to_date + (1 - elapsed_fraction) * expected]
            )
        )
    return panel.forecast(spark, months)
