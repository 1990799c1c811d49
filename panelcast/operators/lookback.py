"""Lag and rolling-window features for time series.

A feature group is a function from a `History` to named columns. It declares which historical
statistics it needs, not how to compute them, so one definition serves both training and scoring:

* `with_series_features` evaluates groups for every day of a long panel, with windows over one sort;
* `LastDayFeatures` evaluates them for the last day of packed series, with array functions.

Statistics shared by several features are computed once. A series has one row per day, so window
partition size is bounded by the date range, and no store or product can cause skew.

Spark interprets each window function row by row. For hundreds of them on a large panel, pass
`vectorised` to compute the same statistics with `day_tables`, one batch of series at a time.
For a few lags and means, pass a packed panel to read them from its arrays without sorting.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, expr

from panelcast.functions.numeric import (
    sorted_max,
    sorted_median,
    sorted_min,
    percentile_rank,
)
from panelcast.keys import SERIES
from panelcast.operators import day_tables
from panelcast.operators.packed import FIRST_DAY, PackedPanel


class _Step(Enum):
    """Evaluation order. An intermediate column may reference input columns and earlier steps."""

    READ = auto()
    BLOCK = auto()
    COMBINE = auto()
    DEVIATION = auto()


class _Statistics(ABC):
    """A registry of the intermediate columns that features need, stored as SQL expressions."""

    def __init__(self) -> None:
        self._names: dict[_Step, dict[str, str]] = {step: {} for step in _Step}

    def share(self, step: _Step, sql: str) -> str:
        """Register `sql` as an intermediate column, if new, and return the column name."""
        aliases = self._names[step]
        return aliases.setdefault(sql, f"_{step.name.lower()}_{len(aliases)}")

    def evaluate(self, df: DataFrame, features: dict[str, Column]) -> DataFrame:
        """Compute the intermediate columns, then add or replace the features built from them."""
        passthrough_cols = [name for name in df.columns if name not in features]
        for aliases in filter(None, self._names.values()):
            df = df.selectExpr(
                "*", *(f"{sql} AS {name}" for sql, name in aliases.items())
            )
        return df.select(*passthrough_cols, *features.values())

    @abstractmethod
    def lag(self, value: str, offset: int) -> str:
        """Return SQL for `value` lagged by `offset` days."""

    @abstractmethod
    def blocks(self, function: str, value: str, offset: int, days: int) -> list[str]:
        """Return a partial aggregate per block of the `days` window ending `offset` days ago."""

    @abstractmethod
    def up_to(self, function: str, value: str, offset: int) -> str:
        """Return an aggregate over the expanding window ending `offset` days ago."""

    def ordered(self, function: str, value: str, offset: int, days: int) -> Column:
        """Return an order statistic of the `days` window ending `offset` days ago."""
        blocks = self.blocks("collect_list", value, offset, days)
        arrays = ", ".join(f"coalesce({block}, array())" for block in blocks)
        values = expr(self.share(_Step.COMBINE, f"sort_array(concat({arrays}))"))
        if function == "percentile":
            return percentile_rank(values, expr(self.lag(value, offset)))
        return {"min": sorted_min, "median": sorted_median, "max": sorted_max}[
            function
        ](values)


class _WindowStatistics(_Statistics):
    def __init__(self, series: Sequence[str]) -> None:
        super().__init__()
        self._order = _series_window_sql(series)

    def lag(self, value: str, offset: int) -> str:
        return self._shift(_Step.READ, value, offset)

    def blocks(self, function: str, value: str, offset: int, days: int) -> list[str]:
        aggs = []
        for start, length in day_tables.block_spans(days):
            frame = f"{length - 1} PRECEDING AND CURRENT ROW"
            aggs.append(
                self._shift(
                    _Step.BLOCK, self._over(function, value, frame), offset + start
                )
            )
        return aggs

    def up_to(self, function: str, value: str, offset: int) -> str:
        return self._over(
            function, value, f"UNBOUNDED PRECEDING AND {offset} PRECEDING"
        )

    def _over(self, function: str, value: str, frame: str) -> str:
        agg_sql = (
            f"last({value}) IGNORE NULLS"
            if function == "last"
            else f"{function}({value})"
        )
        return self.share(
            _Step.READ, f"{agg_sql} OVER ({self._order} ROWS BETWEEN {frame})"
        )

    def _shift(self, step: _Step, value: str, offset: int) -> str:
        return (
            self.share(step, f"lag({value}, {offset}) OVER ({self._order})")
            if offset
            else value
        )


class _PackedStatistics(_WindowStatistics):
    """Reads target lags and rolling moments from packed arrays, and uses windows for the rest."""

    def __init__(self, panel: PackedPanel, target: str) -> None:
        super().__init__(panel.ids)
        self._panel, self._target = panel, target
        self._arrays = {"_all_days": col(target)}

    def melt(self, features: dict[str, Column]) -> DataFrame:
        panel = self._panel.per_series(lambda series: series.withColumns(self._arrays))
        long_df = panel.melt().withColumn("_position", panel.days.position())
        return self.evaluate(long_df, features).drop("_position", *self._arrays)

    def lag(self, value: str, offset: int) -> str:
        if value != self._target:
            return super().lag(value, offset)
        return f"get(_all_days, _position - {offset})"

    def blocks(self, function: str, value: str, offset: int, days: int) -> list[str]:
        if value != self._target or function not in ("count", "sum", "var_pop"):
            return super().blocks(function, value, offset, days)
        name = f"_{function}_{days}"
        request = day_tables.StatisticRequest(function, value, 0, days)
        if name not in self._arrays:
            self._arrays[name] = day_tables.packed_statistic(self._panel, request)
        return [f"get({name}, _position - {offset})"]


class _ArrayStatistics(_Statistics):
    def __init__(self, target: str) -> None:
        super().__init__()
        self._target = target

    def lag(self, value: str, offset: int) -> str:
        if value == self._target:
            return self.share(_Step.READ, f"try_element_at({value}, {-1 - offset})")
        return self.blocks("last", value, offset, 1)[0]

    def blocks(self, function: str, value: str, offset: int, days: int) -> list[str]:
        start = f"greatest(size({self._target}) - {offset + days}, 0)"
        return [self._reduce(function, self._present(value, start, offset))]

    def up_to(self, function: str, value: str, offset: int) -> str:
        return self._reduce(function, self._present(value, "0", offset))

    def _present(self, value: str, start: str, offset: int) -> str:
        """Select the non-null values, excluding the first `start` and last `offset` days."""
        target = self._target
        values = _as_array(self._target, value)
        length = f"greatest(size({target}) - {start} - {offset}, 0)"
        return self.share(
            _Step.READ, f"array_compact(slice({values}, {start} + 1, {length}))"
        )

    def _reduce(self, function: str, values: str) -> str:
        n = f"nullif(size({values}), 0)"
        total = (
            f"aggregate({values}, double(NULL), (total, x) -> coalesce(total + x, x))"
        )
        sum_squares = f"aggregate({values}, 0D, (total, x) -> total + pow(x - mean, 2))"
        sum_squares = f"transform(array({total} / {n}), mean -> {sum_squares})[0]"
        reductions = {
            "collect_list": values,
            "count": f"size({values})",
            "sum": total,
            "avg": f"{total} / {n}",
            "max": f"array_max({values})",
            "last": f"try_element_at({values}, -1)",
            "var_pop": f"{sum_squares} / {n}",
            "stddev_samp": f"sqrt(try_divide({sum_squares}, {n} - 1))",
        }
        return self.share(_Step.BLOCK, reductions[function])


class _VectorisedStatistics(_Statistics):
    """Collects statistic requests, which `add_stats` appends as columns in a single step."""

    def __init__(self, add_stats: Callable[..., DataFrame]) -> None:
        super().__init__()
        self._answer = add_stats
        self._requests: dict[day_tables.StatisticRequest, str] = {}

    def evaluate(self, df: DataFrame, features: dict[str, Column]) -> DataFrame:
        stats_df = self._answer(df, requests=self._requests)
        return super().evaluate(stats_df, features).drop(*self._requests.values())

    def lag(self, value: str, offset: int) -> str:
        return self._request("lag", value, offset, 1) if offset else value

    def blocks(self, function: str, value: str, offset: int, days: int) -> list[str]:
        return [self._request(function, value, offset, days)]

    def up_to(self, function: str, value: str, offset: int) -> str:
        return self._request(function, value, offset, None)

    def ordered(self, function: str, value: str, offset: int, days: int) -> Column:
        return col(self._request(function, value, offset, days))

    def _request(self, function: str, value: str, offset: int, days: int | None) -> str:
        request = day_tables.StatisticRequest(function, value, offset, days)
        return self._requests.setdefault(request, f"_answer_{len(self._requests)}")


@dataclass(frozen=True)
class History:
    """The history of one value of a series, as of `delay` days before each row's date.

    A window of `days` ends on the as-of date. Nulls count towards the window length but are
    ignored by aggregates, and a statistic with no input values is null.
    """

    _statistics: _Statistics
    value: str
    delay: int = 0

    @property
    def date(self) -> Column:
        """The as-of date."""
        return date_sub("date", self.delay)

    def of(self, value: str) -> History:
        """Return the history of another column or SQL expression of the same series."""
        return replace(self, value=value)

    def before(self, days: int) -> History:
        """Return this history with its as-of date shifted back by `days`."""
        return replace(self, delay=self.delay + days)

    def lag(self, days: int) -> Column:
        return expr(self._statistics.lag(self.value, self.delay + days))

    def current(self) -> Column:
        return self.lag(0)

    def latest(self) -> Column:
        """Return the most recent non-null value, with no lookback limit."""
        return self.so_far("last")

    def so_far(self, function: str) -> Column:
        """Return the expanding count, sum, avg, max or stddev_samp from the start of the series."""
        return expr(self._statistics.up_to(function, self.value, self.delay))

    def count(self, days: int) -> Column:
        return expr(self._count(days))

    def total(self, days: int) -> Column:
        return expr(self._total(days))

    def mean(self, days: int) -> Column:
        return expr(self._mean(days))

    def std(self, days: int) -> Column:
        """Return the sample standard deviation, combining within- and between-block variance.

        All terms are non-negative, so unlike a difference of running sums of squares this is
        numerically stable for large values, and a spike causes no error once it leaves the window.
        """
        blocks = zip(
            *(self._blocks(function, days) for function in ("count", "sum", "var_pop"))
        )
        sum_squares = _null_safe_sum_sql(
            f"{n} * ({variance} + pow(try_divide({total}, {n}) - {self._mean(days)}, 2))"
            for n, total, variance in blocks
        )
        count = self._count(days)
        stddev = f"if({count} > 1, sqrt(try_divide({sum_squares}, {count} - 1)), NULL)"
        return expr(self._statistics.share(_Step.DEVIATION, stddev))

    def slope(self, days: int) -> Column:
        """Return the least-squares slope per day, assuming nulls occur only at the window start.

        Days and values are measured relative to the last day, so a constant window gives exactly 0.
        """
        last = self._statistics.lag(self.value, self.delay)
        diffs = [
            f"coalesce({last} - {self._statistics.lag(self.value, self.delay + lag)}, 0)"
            for lag in range(days)
        ]
        total = self._combine(" + ".join(diffs))
        weighted = self._combine(
            " + ".join(f"{lag} * {diff}" for lag, diff in enumerate(diffs))
        )
        n = self._count(days)
        return expr(
            f"try_divide({weighted} - ({n} - 1) / 2 * {total}, {n} * ({n} * {n} - 1) / 12)"
        )

    def max(self, days: int) -> Column:
        return expr(f"greatest({', '.join(self._blocks('max', days))}, NULL)")

    def ordered(self, function: str, days: int) -> Column:
        """Return the window's min, median or max, or the percentile rank of its last day."""
        return self._statistics.ordered(function, self.value, self.delay, days)

    def _count(self, days: int) -> str:
        return self._combine(_null_safe_sum_sql(self._blocks("count", days)))

    def _total(self, days: int) -> str:
        blocks = self._blocks("sum", days)
        return self._combine(
            f"if(coalesce({', '.join(blocks)}) IS NULL, NULL, {_null_safe_sum_sql(blocks)})"
        )

    def _mean(self, days: int) -> str:
        return f"try_divide({self._total(days)}, {self._count(days)})"

    def _combine(self, sql: str) -> str:
        return self._statistics.share(_Step.COMBINE, sql)

    def _blocks(self, function: str, days: int) -> list[str]:
        return self._statistics.blocks(function, self.value, self.delay, days)


FeatureGroup = Callable[[History], dict[str, Column]]


def as_of_yesterday(group: FeatureGroup) -> FeatureGroup:
    """Lag a feature group by one day to prevent target leakage."""
    return lambda history: group(history.before(1))


def with_series_features(
    panel: DataFrame | PackedPanel,
    *groups: FeatureGroup,
    target: str = "units_sold",
    series: Sequence[str] = SERIES,
    vectorised: bool = False,
) -> DataFrame:
    """Add the groups' features to a long panel with one row per series and consecutive `date`.

    Melted wide tables already have this shape; use `panelcast.operators.panel.densify` to fill date
    gaps in other inputs. A packed panel is melted automatically.
    """
    if isinstance(panel, PackedPanel):
        has_whole_series = (
            set(series) == set(panel.ids) and FIRST_DAY not in panel.frame.columns
        )
        is_numeric = (target, "array<double>") in panel.frame.dtypes
        if has_whole_series and is_numeric and not vectorised:
            packed_statistics = _PackedStatistics(panel, target)
            return packed_statistics.melt(
                _features(History(packed_statistics, target), groups)
            )
        panel = panel.melt()
    add_stats = partial(
        day_tables.with_daily_statistics, order=_series_window_sql(series)
    )
    statistics = (
        _VectorisedStatistics(add_stats) if vectorised else _WindowStatistics(series)
    )
    features = _features(History(statistics, target), groups)
    return statistics.evaluate(panel, features)


class LastDayFeatures:
    """Computes feature groups for the last day of each series. Build once and reuse across days."""

    def __init__(
        self,
        *groups: FeatureGroup,
        target: str = "units_sold",
        vectorised: bool = False,
    ) -> None:
        add_stats = partial(
            day_tables.with_last_day_statistics, as_array=partial(_as_array, target)
        )
        self._statistics = (
            _VectorisedStatistics(add_stats) if vectorised else _ArrayStatistics(target)
        )
        self._features = _features(History(self._statistics, target), groups)

    def add_to(self, series: DataFrame) -> DataFrame:
        """Add the features to rows whose target is an array of daily values ending on `date`."""
        return self._statistics.evaluate(series, self._features)


def _features(history: History, groups: Sequence[FeatureGroup]) -> dict[str, Column]:
    return {
        name: column.alias(name)
        for group in groups
        for name, column in group(history).items()
    }


def _as_array(target: str, value: str) -> str:
    """Return SQL evaluating `value` for each day of the `target` array, which ends on `date`."""
    dates = f"sequence(date_sub(date, size({target}) - 1), date)"
    base_arrays = {target: target, "date": dates}
    return base_arrays.get(
        value, f"zip_with({target}, {dates}, ({target}, date) -> {value})"
    )


def _series_window_sql(series: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(series)} ORDER BY date"


def _null_safe_sum_sql(terms: Iterable[str]) -> str:
    return " + ".join(f"coalesce({term}, 0)" for term in terms)
