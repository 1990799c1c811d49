"""Detect non-numeric cells in a wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelcast.functions.numeric import is_blank, parse_number
from panelcast.keys import SERIES_DAY


def rejected_cells(cells_df: DataFrame, source: str) -> DataFrame:
    """Return long-format rows whose `cell` is not blank or a finite number, tagged by `source`."""
    cell = col("cell")
    rejected_df = cells_df.filter(~is_blank(cell) & parse_number(cell).isNull())
    return rejected_df.select(lit(source).alias("source"), *SERIES_DAY, "cell")
