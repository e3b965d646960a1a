"""Forecast each location's daily pickups."""

import datetime
import statistics
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.models import evaluation
from cabstand.reports.demand import daily_pickups
from cabstand.storage.lake import Lake
from cabstand.storage.scratch import checkpoint

# 52 weeks, so year-over-year comparisons fall on the same weekday.
_YEAR_DAYS = 364
_LEVEL_DAYS = 28

# Clip daily values to within this factor of the median to limit the effect of holidays and events.
_OUTLIER_FACTOR = 1.25

# Damping exponent applied to last year's seasonal change over the same weeks.
_SEASONALITY_WEIGHT = 0.6

# Half-life of the exponential decay that weights a location's citywide share towards recent days.
_SHARE_HALF_LIFE_DAYS = 90

# A weekday needs about this many pickups for its own share to weigh as much as the overall share.
_WEEKDAY_PRIOR_STRENGTH = 2000


def forecast_pickups(
    history: DataFrame, start_date: datetime.date, horizon_days: int
) -> DataFrame:
    """Compute ``forecast_pickups`` for every location in ``history``, a table of daily pickups.

    Per-location series are too noisy to extrapolate, so the citywide total is forecast and then
    allocated by each location's share for that weekday. Data from ``start_date`` on is ignored.
    """
    history = history.filter(F.col("date") < start_date)
    age_days = F.datediff(F.lit(start_date), "date")
    city_totals = dict(history.groupBy(age_days).agg(F.sum("pickups")).collect())

    # Weekday indices are relative to start_date.
    city_by_weekday = [0.0] * 7
    for days_ago, pickups in sorted(city_totals.items()):
        city_by_weekday[-days_ago % 7] += pickups * 0.5 ** (
            days_ago / _SHARE_HALF_LIFE_DAYS
        )
    weighted_pickups = F.col("pickups") * F.pow(0.5, age_days / _SHARE_HALF_LIFE_DAYS)
    by_weekday = [
        F.sum(F.when(F.pmod(-age_days, 7) == weekday, weighted_pickups).otherwise(0.0))
        for weekday in range(7)
    ]
    location_share = F.try_divide(F.sum(weighted_pickups), F.lit(sum(city_by_weekday)))
    locations = history.groupBy("pulocationid").agg(
        F.array(*by_weekday).alias("by_weekday"), location_share.alias("share")
    )

    days_ahead = F.col("days_ahead")
    share = F.col("share")
    observed = F.get("by_weekday", days_ahead % 7)
    expected = share * F.get(F.lit(city_by_weekday), days_ahead % 7)
    weekday_lift = (observed + _WEEKDAY_PRIOR_STRENGTH) / (
        expected + _WEEKDAY_PRIOR_STRENGTH
    )
    forecast = (
        F.get(F.lit(_forecast_city_totals(city_totals, horizon_days)), days_ahead)
        * share
        * weekday_lift
    )
    return locations.withColumn(
        "days_ahead", F.explode(F.lit(list(range(horizon_days))))
    ).select(
        "pulocationid",
        F.date_add(F.lit(start_date), days_ahead).alias("date"),
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_pickups"),
    )


def _forecast_city_totals(totals: Mapping[int, int], horizon_days: int) -> list[float]:
    """Forecast citywide pickups as level * weekday * season, from totals keyed by lag in days."""
    weekday_factors = _weekday_factors(totals)

    def estimate_level(lags: range) -> float | None:
        adjusted = [
            totals[lag] / weekday_factors[-lag % 7] for lag in lags if lag in totals
        ]
        return _clipped_mean(adjusted) if adjusted else None

    recent_level = estimate_level(range(1, _LEVEL_DAYS + 1)) or 0.0
    last_year_base = range(_YEAR_DAYS + 1, _YEAR_DAYS + _LEVEL_DAYS + 1)
    last_year_horizon = range(max(_YEAR_DAYS - horizon_days, 0) + 1, _YEAR_DAYS + 1)
    seasonal_factor = 1.0
    if all(lag in totals for lag in (*last_year_base, *last_year_horizon)):
        seasonal_factor = (
            estimate_level(last_year_horizon) / estimate_level(last_year_base)
        ) ** _SEASONALITY_WEIGHT
        seasonal_factor = min(
            max(seasonal_factor, 1 / _OUTLIER_FACTOR), _OUTLIER_FACTOR
        )
    return [
        recent_level * weekday_factors[days_ahead % 7] * seasonal_factor
        for days_ahead in range(horizon_days)
    ]


def _weekday_factors(totals: Mapping[int, int]) -> list[float]:
    """Estimate each weekday's ratio to the weekly median, using only complete weeks.

    Weeks are weighted by volume, so a week with only a few misdated trips has little effect.
    """
    ratios = [[] for _ in range(7)]
    weekly_medians = []
    for min_lag in sorted(lag for lag in totals if lag % 7 == 1):
        week = {
            lag: totals[lag] for lag in range(min_lag, min_lag + 7) if lag in totals
        }
        if len(week) == 7:
            weekly_medians.append(statistics.median(week.values()))
            for lag, total in week.items():
                ratios[-lag % 7].append(total / weekly_medians[-1])
    return [
        _clipped_mean(weekday_ratios, weekly_medians) if weekly_medians else 1.0
        for weekday_ratios in ratios
    ]


def _clipped_mean(values: list[float], weights: list[float] | None = None) -> float:
    median = statistics.median(values)
    low = median / _OUTLIER_FACTOR
    high = median * _OUTLIER_FACTOR
    return statistics.fmean([min(max(value, low), high) for value in values], weights)


def evaluate_demand_forecast(
    trips: DataFrame,
    lake: Lake,
    start_date: datetime.date = datetime.date(2025, 3, 1),
    horizon_days: int = 28,
) -> evaluation.Evaluation:
    """Backtest from ``start_date`` against actuals and a baseline that repeats the prior week."""
    daily = checkpoint(daily_pickups(trips))
    baseline_date = F.date_add(
        F.lit(start_date), F.datediff("date", F.lit(start_date)) % 7 - 7
    )
    actual = daily.withColumnRenamed("pickups", "actual_pickups")
    baseline = daily.toDF("pulocationid", "same_weekday", "baseline_pickups")
    predictions = (
        forecast_pickups(daily, start_date, horizon_days)
        .withColumn("same_weekday", baseline_date)
        .join(actual, ["pulocationid", "date"], "left")
        .join(baseline, ["pulocationid", "same_weekday"], "left")
        .fillna(0, ["actual_pickups", "baseline_pickups"])
        .select(
            "pulocationid",
            "date",
            "actual_pickups",
            "baseline_pickups",
            "forecast_pickups",
        )
    )
    metric_fn = partial(
        evaluation.sum_of_squared_errors,
        actual="actual_pickups",
        model="forecast_pickups",
        baseline="baseline_pickups",
    )
    return evaluation.store_evaluation("zone_demand", predictions, metric_fn, lake)
