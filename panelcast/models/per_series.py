"""Ridge regression fitted separately for each series.

One aggregation builds each series' normal equations, and array functions solve them in the same
task. The weights stay in a DataFrame, so the model scales to any number of series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    expr,
    lit,
    zip_with,
)

from panelcast.functions.numeric import to_double_array
from panelcast.keys import SERIES
from panelcast.models.base import LABEL, NoTrainingRows
from panelcast.operators.joins import join_shuffled
from panelcast.runtime.scratch import stage


@dataclass(frozen=True)
class PerSeriesModel:
    """Per-series `weights` (intercept first), with a `pooled` fallback for unlabelled series."""

    features: Sequence[str]
    weights: DataFrame
    pooled: list[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and `n_labelled`, the number of training rows for the series."""
        weights = coalesce("weights", lit(self.pooled))
        inputs = array_prepend(to_double_array(self.features), 1.0)
        terms = zip_with(weights, inputs, lambda weight, value: weight * value)
        prediction = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        scored_df = join_shuffled(df, self.weights, SERIES).withColumn(
            "prediction", prediction
        )
        return scored_df.drop("weights").fillna(0, ["n_labelled"])


@dataclass(frozen=True)
class PerSeriesRidge:
    """Minimises squared error plus an L2 `penalty` on all weights except the intercept."""

    penalty: float = 1.0

    def fit(self, df: DataFrame, features: Sequence[str]) -> PerSeriesModel:
        terms = ["1D", *(f"double(`{name}`)" for name in (*features, LABEL))]
        sum_exprs = {
            f"sum_{i}_{j}": f"sum({terms[i]} * {terms[j]})"
            for i, j in combinations_with_replacement(range(len(terms)), 2)
        }
        aggregates = [expr(sql).alias(name) for name, sql in sum_exprs.items()]
        sums = stage(df.groupBy(SERIES).agg(*aggregates), "normal-equations")
        if sums.isEmpty():
            raise NoTrainingRows
        solution = self._solution(len(features) + 1).alias("weights")
        pooled = sums.selectExpr(
            *(f"sum({name}) AS {name}" for name in sum_exprs)
        ).select(solution)
        per_series = sums.select(
            *SERIES, col("sum_0_0").cast("bigint").alias("n_labelled"), solution
        )
        return PerSeriesModel(features, per_series, pooled.first().weights)

    def _solution(self, n_unknowns: int) -> Column:
        """Build an expression that solves the normal equations by Gauss-Jordan elimination.

        The penalty makes the system positive definite, so no pivot is zero.
        """

        def entry_sql(i: int, j: int) -> str:
            return f"sum_{min(i, j)}_{max(i, j)}" + (
                f" + {self.penalty}D" if i == j > 0 else ""
            )

        rows = (
            ", ".join(entry_sql(i, j) for j in range(n_unknowns + 1))
            for i in range(n_unknowns)
        )
        return expr(f"""aggregate(
                sequence(0, {n_unknowns - 1}),
                array({", ".join(f"array({row})" for row in rows)}),
                (system, k) -> transform(system, (equation, i) -> if(
                    i = k,
                    equation,
                    zip_with(equation, system[k], (x, y) -> x - y * equation[k] / system[k][k])
                )),
                system -> transform(system, (equation, i) -> equation[{n_unknowns}] / equation[i])
            )""")
