"""Find the few repeated keys in high-cardinality data, in one shuffle and without skew.

Weights are pre-aggregated within each block: one row per key holds the partial sum as its `tally`.
The other rows are already known duplicates, so they get a tally of 0 and need not be co-located.
Even a hot key in a third of the corpus thus sends only one row per block to the task that sums it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panelcast.llm.support.arrays import differs_from_previous


def block_tallies(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    group_starts = np.flatnonzero(differs_from_previous(keys[order]))
    partial_sums = np.zeros(len(keys), np.int64)
    partial_sums[order[group_starts]] = np.add.reduceat(weights[order], group_starts)
    return partial_sums


def with_key_totals(df: DataFrame) -> DataFrame:
    """Add `total`: the weight of `key` summed over all blocks, or 0 for rows whose `tally` is 0."""
    salt = when(col("tally") == 0, col("doc_id"))
    return df.withColumn("total", F.sum("tally").over(Window.partitionBy("key", salt)))
