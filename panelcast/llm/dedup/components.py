"""Connected components via the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from panelcast.operators.joins import join_lookup
from panelcast.runtime.scratch import Stage


def find_connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Reduce (`node`, `parent`) edges to one per node, pointing to its component's smallest node.

    The smallest node has no row of its own. The number of iterations is logarithmic in component
    size. Each one aggregates minima and joins them back, so no adjacency list is ever collected.
    """
    endpoints = ("node", "parent")
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = stage(edges.filter(col("node") != col("parent")), "edges")
    while not _is_star_forest(edges):
        n_edges = edges.count()
        edges = stage(
            _small_star(stage(_large_star(edges, n_edges), "edges"), n_edges), "edges"
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    children = edges.selectExpr("node", "1 as parents", "0 as has_child")
    by_node = children.union(edges.selectExpr("parent", "0", "1")).groupBy("node")
    return (
        by_node.agg((F.sum("parents") + F.max("has_child")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"], rows=n_edges)
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = join_lookup(edges, _min_parents(edges), ["node"], rows=n_edges)
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()
