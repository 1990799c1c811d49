"""Wide tables: id columns followed by one string column per day."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from panelcast.days import DateRange
from panelcast.functions.numeric import parse_numbers
from panelcast.operators.joins import union_all
from panelcast.operators.packed import FIRST_DAY, LAST_DAY, PackedPanel
from panelcast.operators.partitioning import (
    column_scan_count,
    is_small_table,
    partitions_per_core,
    row_count_for_partitioning,
    spread,
)

# Date columns are named like 2024-02-29 in CSV files and d_2024_02_29 in Parquet tables.
DAY_HEADER = re.compile(r"\d{4}-\d\d-\d\d|d_\d{4}_\d\d_\d\d", re.ASCII)


class LayoutError(ValueError):
    """Raised when a table's columns do not match its expected schema."""


def parse_day_header(header: str) -> date:
    if DAY_HEADER.fullmatch(header):
        try:
            return date.fromisoformat(header.removeprefix("d_").replace("_", "-"))
        except ValueError as error:
            raise LayoutError(f"column header {header!r} is no date: {error}") from None
    raise LayoutError(f"column header {header!r} is no date")


def parquet_header(day: date) -> str:
    return f"d_{day:%Y_%m_%d}"


class WideTable:
    """A wide-format table holding one measure, named by `value`, for every id and day.

    Rows with null ids are dropped, and rows with equal ids are treated as duplicates.

    Methods that take `days` read only those date columns, or all of them by default. A date with
    no column reads as null, so tables with different date ranges stay aligned.
    """

    def __init__(
        self, frame: DataFrame, ids: Sequence[str], value: str, *, numeric: bool = True
    ) -> None:
        columns = frame.columns
        if missing := [name for name in ids if name not in columns]:
            raise LayoutError(f"the {value} table lacks its id columns {missing}")
        # Joins infer this filter on some branches of a plan. Applying it up front keeps all of them
        # identical, so Spark scans and shuffles the table once however often the plan uses it.
        self.frame = frame.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in ids))
        self.ids = list(ids)
        self.value = value
        self.numeric = numeric
        self._headers = {
            parse_day_header(name): name for name in columns if name not in ids
        }
        if not self._headers or len(self._headers) != len(columns) - len(ids):
            raise LayoutError(
                f"the {value} table needs date columns, and only one for each day"
            )
        self.days = DateRange(min(self._headers), max(self._headers))

    def cells(self, days: DateRange | None = None) -> Column:
        """Return each row's cells as an array of strings, in date order."""
        date_cols = (self._headers.get(day) for day in days or self.days)
        elements_sql = ", ".join(f"`{name}`" if name else "NULL" for name in date_cols)
        return expr(f"CAST(array({elements_sql}) AS array<string>)")

    def cells_to_spread(self, days: DateRange | None = None) -> int:
        """Return the cell count used to size this table's partitions."""
        return self._rows_to_spread * len(days or self.days)

    def distinct_count(self, id_col: str) -> int:
        return self.frame.select(id_col).distinct().count()

    def summarise(
        self,
        summary_fn: Callable[[Column], dict[str, Column]],
        days: DateRange | None = None,
    ) -> DataFrame:
        """Return one row per id, with the columns `summary_fn` derives from its array of values."""
        df = self._with_values(days or self.days)
        if self.numeric:
            df = df.withColumn("_values", parse_numbers(col("_values")))
        return (
            df.withColumns(summary_fn(col("_values")))
            .drop("_values")
            .dropDuplicates(self.ids)
        )

    def pack(self, days: DateRange | None = None) -> PackedPanel:
        """Return a packed panel with one row per id and its values in an array."""
        frame = self._bounded(
            self.summarise(lambda values: {self.value: values}, days), days
        )
        return PackedPanel(frame, self.ids, days or self.days, (self.value,))

    def melt(self, days: DateRange | None = None) -> DataFrame:
        """Unpivot to one row per id and day, with null for missing values."""
        return self.pack(days).melt()

    def raw(self) -> PackedPanel:
        """Return all rows, including duplicates, with their unparsed strings in a `cell` array."""
        df = self._spread(self.frame.select(*self.ids, self.cells().alias("cell")))
        return PackedPanel(df, self.ids, self.days, ("cell",))

    def grid(self, days: DateRange | None = None) -> PackedPanel:
        """Return a panel of only the distinct ids and dates, without reading any values."""
        ids_df = self._bounded(
            self._spread(self.frame.select(self.ids), days).distinct(), days
        )
        return PackedPanel(ids_df, self.ids, days or self.days)

    def followed_by(self, other: WideTable) -> PackedPanel:
        """Append a later table's grid. Each id spans the dates of the tables it appears in."""
        if other.days.first <= self.days.last:
            raise LayoutError(
                f"days from {other.days.first} do not follow {self.days.last}"
            )
        spans_df = self._spread(self._spans().unionByName(other._spans()))
        df = spans_df.groupBy(self.ids).agg(
            F.min(FIRST_DAY).alias(FIRST_DAY), F.max(LAST_DAY).alias(LAST_DAY)
        )
        return PackedPanel(df, self.ids, DateRange(self.days.first, other.days.last))

    def _with_values(self, days: DateRange) -> DataFrame:
        """Return the ids and a `_values` array of their cells, assembled from one or more scans."""
        fraction = min(len(days) / len(self.days), 1)
        chunks = days.split(math.ceil(fraction * column_scan_count(self.frame)))
        if len(chunks) == 1:
            df = self.frame.select(*self.ids, self.cells(days).alias("_values"))
            return self._spread(df, days)
        scans_df = union_all(
            self.frame.select(
                *self.ids, lit(i).alias("part"), self.cells(chunk).alias("cells")
            )
            for i, chunk in enumerate(chunks)
        )
        arrays = (
            expr(f"first(cells) FILTER (WHERE part = {i})") for i in range(len(chunks))
        )
        return (
            self._spread(scans_df, days)
            .groupBy(self.ids)
            .agg(concat(*arrays).alias("_values"))
        )

    def _spans(self) -> DataFrame:
        first = lit(self.days.first)
        last = lit(self.days.last)
        return self.frame.select(
            *self.ids, first.alias(FIRST_DAY), last.alias(LAST_DAY)
        )

    @cached_property
    def _rows_to_spread(self) -> int:
        return row_count_for_partitioning(self.frame)

    def _spread(self, df: DataFrame, days: DateRange | None = None) -> DataFrame:
        if not is_small_table(self.frame):
            return df
        return spread(df, self.ids, self.cells_to_spread(days))

    def _bounded(self, df: DataFrame, days: DateRange | None) -> DataFrame:
        """Repartition a large table by cell count, since deduplication sized it by packed bytes."""
        cell_count = self.cells_to_spread(days)
        if is_small_table(self.frame) or partitions_per_core(df, cell_count) == 1:
            return df
        return spread(df, self.ids, cell_count)
