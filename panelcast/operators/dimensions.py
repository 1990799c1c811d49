"""Dimension tables in which an id may have multiple labels.

A plain join on such an id fans out the fact rows, so a lag over the result reads a duplicate of the
same day. Each join method therefore specifies how it handles multiple labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    size,
    sort_array,
)

from panelcast.operators.joins import join_lookup, weighted_row_count


@dataclass(frozen=True)
class Dimension:
    """A dimension table with an id column `key` and a string column `label`. Allows duplicates."""

    frame: DataFrame
    key: str
    label: str

    @cached_property
    def _weighted_row_count(self) -> int:
        return weighted_row_count(self.frame)

    def label_count(self) -> int:
        return self.frame.select(self.label).distinct().count()

    def per_id(self) -> DataFrame:
        """Return one row per id with its row count, sorted distinct `labels` and first label."""
        label_counts = self.frame.groupBy(self.key, self.label).count()
        ids = label_counts.groupBy(self.key).agg(
            F.sum("count").alias("n_rows"),
            sort_array(collect_list(self.label)).alias("labels"),
        )
        return ids.withColumns(
            {self.label: get("labels", 0), "is_ambiguous": size("labels") > 1}
        )

    def attach_first(self, facts: DataFrame) -> DataFrame:
        """Add each id's smallest non-null label, without duplicating or dropping fact rows."""
        first_labels = self.frame.groupBy(self.key).agg(
            F.min(self.label).alias(self.label)
        )
        return self._join(facts, first_labels, "left")

    def attach_list(self, facts: DataFrame) -> DataFrame:
        """Add each id's labels as a sorted array, empty if it has none."""
        label_arrays = self.per_id().select(self.key, col("labels").alias(self.label))
        joined_df = self._join(facts, label_arrays, "left")
        return joined_df.withColumn(self.label, coalesce(self.label, array()))

    def attach_row_count(self, facts: DataFrame, name: str) -> DataFrame:
        """Add each id's row count, including duplicates and null labels. Unmatched ids get null."""
        return self._join(
            facts, self.frame.groupBy(self.key).agg(count("*").alias(name)), "left"
        )

    def attach_only(self, facts: DataFrame) -> DataFrame:
        """Add each id's label, raising `ValueError` if any id in the dimension has several."""
        if ambiguous := self.per_id().filter("is_ambiguous").select(self.key).first():
            raise ValueError(
                f"{self.key} {ambiguous[0]!r} has more than one {self.label}"
            )
        return self.attach_first(facts)

    def attach_each(self, facts: DataFrame) -> DataFrame:
        """Left join to one row per distinct label, including null. Unmatched ids get null."""
        return self._join(facts, self.frame.distinct(), "left")

    def under_each(self, facts: DataFrame) -> DataFrame:
        """Inner join to one row per distinct non-null label, dropping fact rows with none."""
        return self._join(
            facts, self.frame.dropna(subset=self.label).distinct(), "inner"
        )

    def _join(self, facts: DataFrame, labels: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            facts, labels, [self.key], how, rows=self._weighted_row_count
        )
