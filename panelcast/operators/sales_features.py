"""Feature groups derived from each series' sales history, for `with_series_features`."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    datediff,
    dayofmonth,
    get,
    last_day,
    least,
    lit,
    trunc,
    try_divide,
    when,
)

from panelcast.functions.numeric import (
    round_for_comparison,
    smoothed_ratio,
    flag,
    relative_change,
)
from panelcast.operators.lookback import History

# Lag offsets and window lengths, in days.
LAG_DAYS = (1, 2, 3, 7, 14, 21, 30, 60, 90, 180, 365)
ROLLING_DAYS = (3, 7, 14, 30, 60, 90)
PRIOR_DAYS = (7, 30, 90)
TREND_DAYS = (7, 14, 30)
VOLATILITY_DAYS = (7, 14, 30)
MOMENTUM_DAYS = (7, 30)
OUTLIER_DAYS = 30

# A day is an outlier if its absolute z-score exceeds this threshold.
OUTLIER_SCORE = 2
MIN_TREND_DAYS = 3


def lags(sales: History, days: Sequence[int] = LAG_DAYS) -> dict[str, Column]:
    """Return lagged sales for each offset in `days`."""
    return {f"lag_{n}": sales.lag(n) for n in days}


def lag_comparisons(sales: History) -> dict[str, Column]:
    """Compare the 1-day sales lag with the 2-, 7- and 30-day lags."""
    lag_1 = sales.lag(1)
    return {
        "lag_1_diff": lag_1 - sales.lag(2),
        "lag_7_diff": lag_1 - sales.lag(7),
        "lag_30_diff": lag_1 - sales.lag(30),
        "lag_7_ratio": smoothed_ratio(lag_1, sales.lag(7)),
        "lag_30_ratio": smoothed_ratio(lag_1, sales.lag(30)),
    }


def rolling_means(
    sales: History, days: Sequence[int] = ROLLING_DAYS
) -> dict[str, Column]:
    return {f"rolling_mean_{n}": sales.mean(n) for n in days}


def rolling_stats(
    sales: History, days: Sequence[int] = ROLLING_DAYS
) -> dict[str, Column]:
    """Return the rolling mean, stddev, min, max, exact median and coefficient of variation."""
    features = {}
    for n in days:
        mean, std = sales.mean(n), sales.std(n)
        features |= {
            f"rolling_mean_{n}": mean,
            f"rolling_std_{n}": std,
            f"rolling_min_{n}": sales.ordered("min", n),
            f"rolling_max_{n}": sales.ordered("max", n),
            f"rolling_median_{n}": sales.ordered("median", n),
            f"rolling_cv_{n}": smoothed_ratio(std, mean),
        }
    return features


def expanding_stats(sales: History) -> dict[str, Column]:
    """Return the mean, standard deviation and maximum since the start of the series."""
    return {
        "expanding_mean": sales.so_far("avg"),
        "expanding_std": sales.so_far("stddev_samp"),
        "expanding_max": sales.so_far("max"),
    }


def same_day_lags(sales: History) -> dict[str, Column]:
    """Return seasonal sales lags of one to four weeks, 30 days and 365 days."""
    weekly = {f"same_day_{n}w_ago": sales.lag(7 * n) for n in (1, 2, 3, 4)}
    return weekly | {
        "same_day_last_month": sales.lag(30),
        "same_day_last_year": sales.lag(365),
    }


def seasonal_patterns(sales: History) -> dict[str, Column]:
    """Return means over the last four same-weekday dates and the last three same-month dates."""
    same_month = [sales.current(), _same_month_lag(sales, 1), _same_month_lag(sales, 2)]
    return {
        "weekly_pattern": _weekday_mean(sales),
        "monthly_pattern": _mean_ignoring_nulls(same_month),
    }


def prior_weekly_pattern(sales: History) -> dict[str, Column]:
    """Return the same-weekday mean over the previous four weeks, excluding the current day."""
    return {"prior_weekly_pattern": _weekday_mean(sales.before(7))}


def prior_stats(sales: History, days: Sequence[int] = PRIOR_DAYS) -> dict[str, Column]:
    """Return rolling and expanding statistics for windows ending on the previous day."""
    prior_sales = sales.before(1)
    features = {}
    for n in days:
        features |= {
            f"prior_mean_{n}": prior_sales.mean(n),
            f"prior_std_{n}": prior_sales.std(n),
            f"prior_max_{n}": prior_sales.max(n),
        }
    return features | {"prior_expanding_mean": prior_sales.so_far("avg")}


def sales_change(sales: History) -> dict[str, Column]:
    """Return the day-over-day relative change, forward-filling missing sales."""
    return {
        "sales_change_pct": relative_change(sales.latest(), sales.before(1).latest())
    }


def trend_slopes(sales: History, days: Sequence[int] = TREND_DAYS) -> dict[str, Column]:
    """Return least-squares slopes in units per day; null if a window is too short or has a gap."""
    return {f"trend_slope_{n}d": _slope(sales, n) for n in days}


def momentum(sales: History, days: Sequence[int] = MOMENTUM_DAYS) -> dict[str, Column]:
    """Return the change in sales from each lag to the previous day, in units and in percent."""
    diffs = {n: sales.lag(1) - sales.lag(n) for n in days}
    return {f"momentum_{n}d": diff for n, diff in diffs.items()} | {
        f"roc_{n}d": 100 * smoothed_ratio(diff, sales.lag(n))
        for n, diff in diffs.items()
    }


def volatility(
    sales: History, days: Sequence[int] = VOLATILITY_DAYS
) -> dict[str, Column]:
    """Return the smoothed ratio of the rolling standard deviation to the rolling mean."""
    return {
        f"volatility_{n}d": smoothed_ratio(sales.std(n), sales.mean(n)) for n in days
    }


def outliers(sales: History) -> dict[str, Column]:
    """Return the 30-day rolling z-score of sales, with high and low outlier flags."""
    zscore = smoothed_ratio(
        sales.current() - sales.mean(OUTLIER_DAYS), sales.std(OUTLIER_DAYS)
    )
    return {
        "sales_zscore_30d": zscore,
        "is_unusually_high": flag(is_unusually_high(zscore)),
        "is_unusually_low": flag(is_unusually_high(-zscore)),
    }


def is_unusually_high(zscore: Column) -> Column:
    """Check for a high outlier. Rounding is slow, so it runs only on scores above the threshold."""
    return (zscore > OUTLIER_SCORE) & (round_for_comparison(zscore) > OUTLIER_SCORE)


def _mean_ignoring_nulls(values: Sequence[Column]) -> Column:
    total = reduce(operator.add, (coalesce(value, lit(0.0)) for value in values))
    return try_divide(
        total, reduce(operator.add, (flag(value.isNotNull()) for value in values))
    )


def _weekday_mean(sales: History) -> Column:
    return _mean_ignoring_nulls([sales.lag(days) for days in (0, 7, 14, 21)])


def _same_month_lag(sales: History, offset: int) -> Column:
    """Return sales lagged by `offset` dates, counting only dates in the same month of the year.

    Lagging past the first of a month wraps to the end of that month in the previous year, which
    is 335 to 338 days earlier, depending on the month's length and on leap days.
    """
    month_start = trunc(sales.date, "MM")
    gap = datediff(month_start, last_day(add_months(month_start, -12)))
    prior_year_lags = array(*(sales.lag(days + offset - 1) for days in range(335, 339)))
    is_within_month = dayofmonth(sales.date) > offset
    return when(is_within_month, sales.lag(offset)).otherwise(
        get(prior_year_lags, gap - 335)
    )


def _slope(sales: History, days: int) -> Column:
    n = sales.count(days)
    window_length = least(sales.of("date").so_far("count"), lit(days))
    return when((n == window_length) & (n >= MIN_TREND_DAYS), sales.slope(days))
