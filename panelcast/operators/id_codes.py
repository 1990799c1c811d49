"""Ordinal encoding of store and product ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelcast.keys import SERIES
from panelcast.operators.joins import join_lookup
from panelcast.operators.ordering import with_positions
from panelcast.runtime.scratch import stage

UNSEEN_CODE = -1
CODE_COLUMNS = [f"{column}_encoded" for column in SERIES]


@dataclass(frozen=True)
class IdCodes:
    """A lookup table of `id_column`, `value` and `code`, the id's zero-based index in byte order.

    The codes stay in a DataFrame. MLlib's `StringIndexer` would collect every product id to the
    driver.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> IdCodes:
        ids = df.select(SERIES).unpivot([], SERIES, "id_column", "value").distinct()
        indexed_df = with_positions(ids.withColumn("count", lit(1)), ["id_column"])
        codes = indexed_df.select(
            "id_column", "value", col("position").cast("int").alias("code")
        )
        return cls(stage(codes, "id-codes"))

    @cached_property
    def sizes(self) -> dict[str, int]:
        return dict(self.table.groupBy("id_column").count().collect())

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `store_id_encoded` and `product_id_encoded`. Unseen ids are encoded as -1."""
        for column in SERIES:
            codes = self.table.filter(col("id_column") == column).select(
                col("value").alias(column), col("code").alias(f"{column}_encoded")
            )
            df = join_lookup(df, codes, [column], rows=self.sizes.get(column, 0))
        return df.fillna(UNSEEN_CODE, CODE_COLUMNS)
