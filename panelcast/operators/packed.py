"""Packed panels: the one-row-per-series layout used for shuffles and joins."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    get,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from panelcast.days import DateRange
from panelcast.operators.joins import join_lookup, join_shuffled
from panelcast.runtime.scratch import stage

if TYPE_CHECKING:
    from panelcast.operators.wide import WideTable

# Optional columns that restrict a series to part of the panel's date range.
FIRST_DAY = "_first_day"
LAST_DAY = "_last_day"


@dataclass(frozen=True)
class PackedPanel:
    """A panel with one row per id, where each `daily` column is an array with one element per day.

    A long table repeats its ids for every day; a packed one shuffles them only once. Row size is
    bounded by the date range regardless of the number of series. `melt` preserves partitioning, so
    downstream per-series windows and aggregates need no further shuffle.
    """

    frame: DataFrame
    ids: list[str]
    days: DateRange
    daily: tuple[str, ...] = ()

    def join(self, *tables: WideTable) -> PackedPanel:
        """Left join each table's values for this panel's date range; unmatched series get null."""
        df = self.frame
        for table in tables:
            df = join_shuffled(df, table.pack(self.days).frame, table.ids)
        return replace(
            self, frame=df, daily=(*self.daily, *(table.value for table in tables))
        )

    def join_daily(self, lookup_df: DataFrame, key: str, key_count: int) -> PackedPanel:
        """Join a long lookup table that has one row per `key` for each of the panel's days.

        The lookup is packed first, so the join moves one row per series instead of one per series
        and day. `key_count` is an upper bound on its number of distinct keys.
        """
        value_cols = [name for name in lookup_df.columns if name not in (key, "date")]
        sorted_rows = sort_array(collect_list(struct("date", *value_cols)))
        validated_rows = when(count("*") == len(self.days), sorted_rows).otherwise(
            raise_error(
                f"the lookup needs a row per {key} for each of {len(self.days)} days"
            )
        )
        packed_df = lookup_df.groupBy(key).agg(validated_rows.alias("days"))
        arrays_df = packed_df.select(key, *(f"days.{name}" for name in value_cols))
        df = join_lookup(self.frame, arrays_df, [key], rows=key_count * len(self.days))
        return replace(self, frame=df, daily=(*self.daily, *value_cols))

    def distinct_counts(self, *columns: str) -> dict[str, int]:
        """Count the distinct values of the given per-series columns, without reading any arrays."""
        distinct_df = self.frame.unpivot(
            [], list(columns), "column", "value"
        ).distinct()
        return dict.fromkeys(columns, 0) | dict(
            distinct_df.groupBy("column").count().collect()
        )

    def on_all_days(self) -> PackedPanel:
        """Drop the per-series date bounds so that every series spans the full date range."""
        return replace(self, frame=self.frame.drop(FIRST_DAY, LAST_DAY))

    def per_series(self, *transforms: Callable[[DataFrame], DataFrame]) -> PackedPanel:
        """Apply transforms that add the same value to every day of a series, such as lookups."""
        df = self.frame
        for transform in transforms:
            df = transform(df)
        return replace(self, frame=df)

    def staged(self) -> PackedPanel:
        """Materialise the panel so that plans can read it repeatedly without recomputing it."""
        return replace(self, frame=stage(self.frame, "packed-panel"))

    def melt(self) -> DataFrame:
        """Explode to long format: ids, `date`, the daily columns, then the per-series columns."""
        columns = self.frame.columns
        if FIRST_DAY in columns:
            dates = sequence(FIRST_DAY, LAST_DAY)
        else:
            dates = sequence(lit(self.days.first), lit(self.days.last))
        day_index = self.days.position()
        excluded_cols = {*self.ids, *self.daily, FIRST_DAY, LAST_DAY}
        return self.frame.withColumn("date", explode(dates)).select(
            *self.ids,
            "date",
            *(get(name, day_index).alias(name) for name in self.daily),
            *(name for name in columns if name not in excluded_cols),
        )
