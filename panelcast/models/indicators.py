"""Exact ridge regression on one-hot encoded categorical features, for any number of products.

Each row belongs to one group, such as its product, and to one subgroup of that group. Groups are
disjoint, so their weights can be eliminated from the normal equations per group, in closed form.
The reduced system has one equation per value of the shared features, such as store and weather.
Only that system is collected to the driver; group and subgroup weights are then computed and stored
as DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from panelcast.functions.numeric import flag
from panelcast.models.base import LABEL, NoTrainingRows
from panelcast.operators.joins import join_lookup, join_shuffled, union_all
from panelcast.runtime.scratch import stage

MAX_SHARED_VALUES = 10_000

# Term indexes of the label and the intercept. Shared feature values are indexed after them.
_LABEL_TERM, _INTERCEPT_TERM = 0, 1


@dataclass(frozen=True)
class IndicatorModel:
    """A linear model with one value-to-`weight` lookup table per categorical feature."""

    intercept: float
    weights: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and `n_unknown`, the number of the row's features with no weight."""
        df = df.withColumns({"prediction": lit(self.intercept), "n_unknown": lit(0)})
        updates = {
            "prediction": col("prediction") + coalesce("weight", lit(0.0)),
            "n_unknown": col("n_unknown") + flag(col("weight").isNull()),
        }
        for feature, weights in self.weights.items():
            df = join_lookup(df, weights, [feature]).withColumns(updates).drop("weight")
        return df


@dataclass(frozen=True)
class IndicatorRidge:
    """Ridge regression learner for categorical features.

    `group` and `subgroup` must be non-null, and each subgroup must belong to exactly one group.
    """

    group: str
    subgroup: str
    penalty: float = 1.0

    def fit(self, df: DataFrame, features: Sequence[str]) -> IndicatorModel:
        """Fit weights for the groups, the subgroups and the nullable shared `features`."""
        df = stage(df.select(self.group, self.subgroup, *features, LABEL), "texts")
        term_lookups, term_count = _index_feature_values(df, features)
        gram = np.zeros((term_count, term_count))
        for left, right, total in self._reduced_products(
            df, term_lookups
        ).toLocalIterator():
            gram[left, right] = gram[right, left] = total
        penalties = np.diag([0.0] + [self.penalty] * (term_count - 2))
        solution = np.linalg.solve(
            gram[1:, 1:] + penalties, gram[1:, _LABEL_TERM]
        ).tolist()

        weight = element_at(lit(solution), col("term")).alias("weight")
        shared_weights = {
            name: terms.select(name, weight) for name, terms in term_lookups.items()
        }
        scored_df = IndicatorModel(solution[0], shared_weights).predict(df)
        return IndicatorModel(
            solution[0], shared_weights | self._own_weights(scored_df)
        )

    def _reduced_products(
        self, df: DataFrame, term_lookups: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the Gram matrix's upper triangle after eliminating group and subgroup weights."""
        entries = [
            f"({_LABEL_TERM} AS term, {LABEL} AS x)",
            f"({_INTERCEPT_TERM} AS term, 1D AS x)",
        ]
        for name, terms in term_lookups.items():
            df = join_lookup(df, terms, [name]).withColumnRenamed(
                "term", f"{name}_term"
            )
            entries.append(f"({name}_term AS term, 1D AS x)")
        vectors = df.withColumn("entries", expr(f"array({', '.join(entries)})"))

        def sum_vectors(vectors_df: DataFrame, keys: list[str]) -> DataFrame:
            """Return each key's `share`-weighted vector sum and its outer product's `factor`."""
            by_term = vectors_df.select(*keys, "share", inline("entries")).groupBy(
                *keys, "term"
            )
            size = F.sum(when(col("term") == _INTERCEPT_TERM, col("x")))
            return (
                by_term.agg(F.sum(col("share") * col("x")).alias("x"))
                .groupBy(keys)
                .agg(
                    collect_list(struct("term", "x")).alias("entries"),
                    (-1 / (size + self.penalty)).alias("factor"),
                )
            )

        subgroups = sum_vectors(
            vectors.withColumn("share", lit(1.0)), [self.group, self.subgroup]
        )
        subgroups = stage(subgroups, "subgroups")
        unexplained_share = -self.penalty * col("factor")
        groups = sum_vectors(
            subgroups.withColumn("share", unexplained_share), [self.group]
        )
        vector_dfs = (vectors.withColumn("factor", lit(1.0)), subgroups, groups)
        outer_products = (
            union_all(part.select("entries", "factor") for part in vector_dfs)
            .select("*", inline("entries").alias("left", "left_x"))
            .select("left", "left_x", "factor", inline("entries"))
            .filter(col("left") <= col("term"))
        )
        return outer_products.groupBy("left", "term").agg(
            expr("sum(factor * left_x * x)")
        )

    def _own_weights(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        """Compute group and subgroup weights from the residuals of the shared-feature model."""
        residual = F.sum(col(LABEL) - col("prediction")).alias("residual")
        totals = scored_df.groupBy(self.group, self.subgroup).agg(
            F.count("*").alias("n"), residual
        )
        totals = stage(totals, "residuals")
        penalised_n = col("n") + self.penalty
        group_weight = F.sum(col("residual") / penalised_n) / (
            1 + F.sum(col("n") / penalised_n)
        )
        groups = stage(
            totals.groupBy(self.group).agg(group_weight.alias("weight")), "weights"
        )
        subgroup_weight = (col("residual") - col("n") * col("weight")) / penalised_n
        subgroups = join_shuffled(totals, groups, [self.group])
        subgroups = subgroups.select(self.subgroup, subgroup_weight.alias("weight"))
        return {self.group: groups, self.subgroup: stage(subgroups, "weights")}


def _index_feature_values(
    df: DataFrame, features: Sequence[str]
) -> tuple[dict[str, DataFrame], int]:
    """Return a value-to-`term` lookup table for each feature, and the total number of terms."""
    values = df.unpivot([], list(features), "feature", "value").dropna().distinct()
    values = stage(values, "values")
    count = values.count()
    if count == 0:
        raise NoTrainingRows
    if count > MAX_SHARED_VALUES:
        raise ValueError(
            f"{count} values of {features} are too many to solve for in one system"
        )
    sorted_df = values.agg(
        sort_array(collect_list(struct("feature", "value"))).alias("all")
    )
    indexed_df = sorted_df.select(posexplode("all")).selectExpr(
        "col.*", "pos + 2 AS term"
    )
    indexed_df = stage(indexed_df, "terms")
    return {
        name: indexed_df.filter(col("feature") == name).select(
            col("value").alias(name), "term"
        )
        for name in features
    }, count + 2
