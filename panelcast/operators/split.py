"""Time-based splitting of the history into a training set and a validation holdout."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panelcast.days import DateRange
from panelcast.functions.numeric import last_non_null_index, parse_numbers
from panelcast.operators.wide import WideTable

VALIDATION_DAYS = 30

TRAINING = "training"
VALIDATION = "validation"


@dataclass(frozen=True)
class TimeSplit:
    """A validation period ending on the latest labelled date, with earlier dates for training."""

    training: DateRange
    validation: DateRange

    @classmethod
    def of(cls, sales: WideTable, validation_days: int = VALIDATION_DAYS) -> TimeSplit:
        validation = DateRange.ending(
            latest_labelled_date(sales) or sales.days.last, validation_days
        )
        training_days = max((validation.first - sales.days.first).days, 1)
        return cls(validation.preceding(training_days), validation)

    def apply(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into training and validation DataFrames."""
        return df.filter(self.training.covers()), df.filter(self.validation.covers())

    def name(self) -> Column:
        """Return the name of the split that each row's date falls in."""
        return when(col("date") < self.validation.first, TRAINING).otherwise(VALIDATION)


def latest_labelled_date(sales: WideTable) -> date | None:
    """Return the latest date on which any series has a numeric value, or None if there is none.

    It is nearly always among the last few columns, so those are read first. The search then moves
    backwards through progressively larger date ranges until it finds a value.
    """
    days = DateRange.ending(sales.days.last, 4)
    while days.last >= sales.days.first:
        day_index = sales.frame.agg(
            F.max(last_non_null_index(parse_numbers(sales.cells(days))))
        ).first()[0]
        if day_index is not None:
            return days.first + timedelta(day_index)
        days = days.preceding(4 * len(days))
    return None
