"""Date ranges and date filters."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit

GREGORIAN_START = date(1582, 10, 15)


@dataclass(frozen=True)
class DateRange:
    """A range of dates from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a span cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def ending(cls, last: date, length: int) -> DateRange:
        return cls(last - timedelta(length - 1), last)

    @classmethod
    def around(cls, day: date, radius: int) -> DateRange:
        """Return the range within `radius` days of `day`, clamped to `date.min` and `date.max`."""
        before = min(radius, (day - date.min).days)
        after = min(radius, (date.max - day).days)
        return cls(day - timedelta(before), day + timedelta(after))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def preceding(self, length: int) -> DateRange:
        """Return the range of `length` days immediately before this one."""
        return DateRange.ending(self.first - timedelta(1), length)

    def extended_back(self, length: int) -> DateRange:
        """Return this range with its start moved `length` days earlier."""
        return DateRange(self.first - timedelta(length), self.last)

    def split(self, count: int) -> list[DateRange]:
        """Split this range into at most `count` ranges of roughly equal length."""
        length = math.ceil(len(self) / count)
        starts = list(self)[::length]
        return [
            DateRange(start, min(start + timedelta(length - 1), self.last))
            for start in starts
        ]

    def covers(self, column: str = "date") -> Column:
        return col(column).between(self.first, self.last)

    def position(self, column: str = "date") -> Column:
        """Return a date's zero-based offset in days from the start of this range."""
        return datediff(column, lit(self.first))


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date is in `days`. Faster to build than `isin` for hundreds of dates."""
    if any(day < GREGORIAN_START for day in days):
        # Prevent predicate pushdown: Spark would rebase these dates to the hybrid Julian
        # calendar, which is missing ten of them.
        column = f"date_add({column}, 0)"
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{column} IN ({literals})" if days else "false")
