"""Vectorised lag, rolling and expanding statistics over batches of series, used by `lookback`."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from panelcast.operators.packed import PackedPanel
from panelcast.runtime.workers import ship_package

# Spark re-aggregates a sliding frame for every row, so longer windows are built from blocks of at
# most this many days. This module sums in the same order to match Spark's floating-point rounding.
BLOCK_DAYS = 10
BATCH_ROWS = 20_000
BATCH_SERIES = 500


class StatisticRequest(NamedTuple):
    """A request to apply `function` to `value` over a window of `days` ending `age` days ago.

    The window is expanding if `days` is None.
    """

    function: str
    value: str
    age: int
    days: int | None


def block_spans(days: int) -> list[tuple[int, int]]:
    """Split a window into blocks and return each one's offset from the window end and length."""
    length = math.ceil(days / math.ceil(days / BLOCK_DAYS))
    return [(offset, min(length, days - offset)) for offset in range(0, days, length)]


def with_daily_statistics(
    panel: DataFrame, order: str, requests: Mapping[StatisticRequest, str]
) -> DataFrame:
    """Add a named column per request.

    The window spec `order` must partition by series and order by date.
    """
    ship_package(panel.sparkSession)
    exprs = list(dict.fromkeys(request.value for request in requests))
    n_cols = len(panel.columns)
    inputs = (f"{expr} AS _value_{index}" for index, expr in enumerate(exprs))
    df = panel.selectExpr("*", *inputs, f"row_number() OVER ({order}) AS _day")
    bool_exprs = {
        expr
        for expr, (_, dtype) in zip(exprs, df.dtypes[n_cols:])
        if dtype == "boolean"
    }
    fields = [
        _result_field(name, req, req.value in bool_exprs)
        for req, name in requests.items()
    ]
    schema = StructType([*panel.schema, *fields])

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(batches):
            lengths = np.diff(_series_start_indexes(batch), append=len(batch))
            day_mask = np.arange(lengths.max()) < lengths[:, None]
            columns = zip(exprs, batch.columns[n_cols:])
            tables = {expr: _DayTable.of(column, day_mask) for expr, column in columns}
            results = [
                tables[request.value].answer(request)[day_mask] for request in requests
            ]
            yield _append_columns(batch.columns[:n_cols], results, schema)

    return df.mapInArrow(compute_statistics, schema)


def with_last_day_statistics(
    series: DataFrame,
    as_array: Callable[[str], str],
    requests: Mapping[StatisticRequest, str],
) -> DataFrame:
    """Add a named column per request, evaluated on the last day of each series.

    `as_array` maps a request's value to the SQL expression for its array of daily values.
    """
    ship_package(series.sparkSession)
    exprs = list(dict.fromkeys(request.value for request in requests))
    n_cols = len(series.columns)
    inputs = (f"{as_array(expr)} AS _value_{index}" for index, expr in enumerate(exprs))
    df = series.selectExpr("*", *inputs)
    bool_exprs = {
        expr
        for expr, (_, dtype) in zip(exprs, df.dtypes[n_cols:])
        if "boolean" in dtype
    }
    fields = [
        _result_field(name, req, req.value in bool_exprs)
        for req, name in requests.items()
    ]
    schema = StructType([*series.schema, *fields])
    lookback = max(request.age + (request.days or 1) for request in requests)

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_SERIES):
                columns = batch.slice(start, BATCH_SERIES).columns
                arrays = zip(exprs, columns[n_cols:])
                tables = {
                    expr: _DayTable.of_arrays(column, lookback)
                    for expr, column in arrays
                }
                results = [
                    tables[request.value].last_answer(request) for request in requests
                ]
                yield _append_columns(columns[:n_cols], results, schema)

    return df.mapInArrow(compute_statistics, schema)


def packed_statistic(panel: PackedPanel, request: StatisticRequest) -> Column:
    """Compute a statistic of one of the panel's daily values, as an array with an entry per day."""
    ship_package(panel.frame.sparkSession)
    days = len(panel.days)

    @arrow_udf(ArrayType(LongType() if request.function == "count" else DoubleType()))
    def statistic(arrays: pa.Array) -> pa.Array:
        chunks = (
            arrays.slice(i, BATCH_SERIES) for i in range(0, len(arrays), BATCH_SERIES)
        )
        results = [_DayTable.of_arrays(chunk, days).answer(request) for chunk in chunks]
        values = np.concatenate(results).ravel()
        offsets = np.arange(0, len(values) + 1, days)
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, mask=np.isnan(values))
        )

    return statistic(request.value)


class _DayTable:
    """A matrix of one variable, with a row per series and a column per day. NaN represents null."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._is_present = ~np.isnan(values)
        self._filled = np.where(self._is_present, values, 0)
        self._known: dict[tuple[str, int], np.ndarray] = {}

    @classmethod
    def of(cls, column: pa.Array, day_mask: np.ndarray) -> _DayTable:
        numbers = column.cast("int32") if pa.types.is_date(column.type) else column
        values = np.full(day_mask.shape, np.nan)
        values[day_mask] = numbers.cast("float64").to_numpy(zero_copy_only=False)
        return cls(values)

    @classmethod
    def of_arrays(cls, column: pa.ListArray, min_days: int) -> _DayTable:
        """Build a table of right-aligned arrays, at least `min_days` columns wide."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        offsets = np.arange(max(lengths.max(), min_days))[::-1]
        return cls.of(column.flatten(), offsets < lengths[:, None])

    def last_answer(self, request: StatisticRequest) -> np.ndarray:
        """Return the last column of `answer`, using only the last day's window."""
        function, _, offset, days = request
        end = self.values.shape[1] - offset
        window = self.values[:, end - days if days else 0 : end]
        if function == "lag":
            return window[:, -1]
        if function in ("min", "median"):
            return _order_statistics(window, (~np.isnan(window)).sum(axis=1))[function]
        window_request = request._replace(
            age=0, days=days if function == "percentile" else None
        )
        return _DayTable(window).answer(window_request)[:, -1]

    def answer(self, request: StatisticRequest) -> np.ndarray:
        function, _, offset, days = request
        with np.errstate(all="ignore"):
            result = (
                self._trailing(function, days) if days else self._expanding(function)
            )
        return _pad_left(result, offset, 0 if function == "count" else np.nan)[
            :, : result.shape[1]
        ]

    def _trailing(self, function: str, days: int) -> np.ndarray:
        if (function, days) not in self._known:
            for name, values in self._over_windows(function, days).items():
                self._known[name, days] = values
        return self._known[function, days]

    def _over_windows(self, function: str, days: int) -> dict[str, np.ndarray]:
        """Return the rolling statistic and any others computed in the same pass, keyed by name."""
        if function == "lag":
            return {function: self.values}
        if function == "count":
            running_count = _pad_left(self._is_present.cumsum(axis=1), days, 0)
            return {function: running_count[:, days:] - running_count[:, :-days]}
        count = self._trailing("count", days)
        if function == "sum":
            spans, width = block_spans(days), count.shape[1]
            block_sums = {
                n: sum(_sliding_windows(self._filled, n)) for n in {n for _, n in spans}
            }
            total = sum(
                _pad_left(block_sums[n], offset, 0)[:, :width] for offset, n in spans
            )
            return {function: np.where(count > 0, total, np.nan)}
        window = _sliding_windows(self.values, days, np.nan)
        if function == "var_pop":
            mean = self._trailing("sum", days) / count
            return {
                function: sum(np.fmax((day - mean) ** 2, 0) for day in window) / count
            }
        if function == "percentile":
            lt_count = (window < self.values).sum(0)
            le_count = (window <= self.values).sum(0)
            return {
                function: np.where(
                    le_count > 0, (lt_count + 1 + le_count) * 50 / count, np.nan
                )
            }
        return _order_statistics(np.moveaxis(window, 0, -1), count)

    def _expanding(self, function: str) -> np.ndarray:
        if function == "max":
            return np.fmax.accumulate(self.values, axis=1)
        if function == "last":
            indexes = self._is_present * np.arange(self.values.shape[1])
            return np.take_along_axis(
                self.values, np.maximum.accumulate(indexes, axis=1), axis=1
            )
        count = self._is_present.cumsum(axis=1)
        if function == "count":
            return count
        if function in ("sum", "avg"):
            total = np.where(count > 0, self._filled.cumsum(axis=1), np.nan)
            return total if function == "sum" else total / count
        # Welford's algorithm, shifted by the first value so that a constant series gives exactly 0.
        first = np.take_along_axis(
            self._filled, self._is_present.argmax(axis=1)[:, None], axis=1
        )
        shifted = (self._filled - first) * self._is_present
        deviations = (
            shifted - shifted.cumsum(axis=1) / np.maximum(count, 1)
        ) * self._is_present
        sum_squares = (deviations**2 * count / np.maximum(count - 1, 1)).cumsum(axis=1)
        stddev = np.sqrt(sum_squares / np.maximum(count - 1, 0))
        return {"var_pop": sum_squares / count, "stddev_samp": stddev}[function]


def _order_statistics(windows: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    sorted_values = windows.copy()
    last_index = np.maximum(counts - 1, 0)
    sorted_values.sort()
    starts = np.arange(0, sorted_values.size, sorted_values.shape[-1]).reshape(
        counts.shape
    )
    indexes = (0, last_index // 2, counts // 2, last_index)
    minimum, lower_mid, upper_mid, maximum = (
        sorted_values.take(starts + i) for i in indexes
    )
    return {"min": minimum, "median": (lower_mid + upper_mid) / 2, "max": maximum}


def _pad_left(table: np.ndarray, days: int, fill: float) -> np.ndarray:
    return (
        np.hstack([np.full((len(table), days), fill, table.dtype), table])
        if days
        else table
    )


def _sliding_windows(table: np.ndarray, days: int, fill: float = 0) -> np.ndarray:
    """Return one lagged view of the table per day of the window, oldest first."""
    return np.moveaxis(
        sliding_window_view(_pad_left(table, days - 1, fill), days, axis=1), -1, 0
    )


def _result_field(
    name: str, request: StatisticRequest, is_boolean: bool
) -> StructField:
    if request.function == "count":
        return StructField(name, LongType())
    return StructField(name, BooleanType() if is_boolean else DoubleType())


def _append_columns(
    columns: Sequence[pa.Array], results: Sequence[np.ndarray], schema: StructType
) -> pa.RecordBatch:
    numpy_dtypes = {LongType(): "i8", BooleanType(): "?", DoubleType(): "f8"}
    result_columns = (
        pa.array(
            values.astype(numpy_dtypes[field.dataType], copy=False),
            mask=np.isnan(values),
        )
        for values, field in zip(results, schema.fields[len(columns) :])
    )
    return pa.record_batch([*columns, *result_columns], names=schema.names)


def _series_start_indexes(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["_day"].to_numpy() == 1)


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BATCH_ROWS:
            combined = pa.concat_batches(buffer)
            if last_series_start := _series_start_indexes(combined)[-1]:
                yield combined[:last_series_start]
            buffer = [combined[last_series_start:]]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)
