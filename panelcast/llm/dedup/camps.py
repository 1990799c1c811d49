"""Partition candidates into bounded-size tiles to avoid enumerating all pairs in a group.

Each candidate is assigned a pivot, a document that is central among those it shares keys with.
Candidates are first compared in slices together with their pivot, which links most of a large
group at linear cost. Each pivot's candidates are then split into two groups (the `camp` column):
those linked to the pivot (`attached`) and the rest. Groups that share a key are compared slice by
slice, but an attached group is never compared with itself.

An entry is a (`key`, `doc_id`) row whose key occurs more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    mode,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelcast.operators.joins import join_lookup, join_skewed
from panelcast.runtime.scratch import Stage

# Target slice size in documents or shingles, whichever is reached first. A tile has two slices.
SLICE_DOCUMENTS = 512
SLICE_SHINGLES = 1 << 19


def with_key_counts(entries: DataFrame) -> DataFrame:
    return join_skewed(entries, entries.groupBy("key").count(), ["key"], "inner")


def select_pivots(entries: DataFrame) -> DataFrame:
    """Select each document's `pivot`: the most frequent leader across its keys.

    A key's leader is the document with the highest total key frequency. The choice of pivot only
    affects performance.
    """
    weighted = (
        with_key_counts(entries)
        .groupBy("doc_id")
        .agg(
            struct(F.sum("count").alias("weight"), "doc_id").alias("standing"),
            explode(collect_list("key")).alias("key"),
        )
    )
    leaders = weighted.groupBy("key").agg(F.max("standing")["doc_id"].alias("leader"))
    leaders_by_doc = join_skewed(entries, leaders, ["key"], "inner").groupBy("doc_id")
    return leaders_by_doc.agg(mode("leader", deterministic=True).alias("pivot"))


class PivotedCandidates:
    """Staged candidates with their `pivot` and `n_shingles`."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._count = rows.count()

    def tiles(self) -> DataFrame:
        """Return tile assignments that pair each slice of candidates with its pivot."""
        sliced = self._in_slices(self._rows.filter("doc_id != pivot"), ["pivot"])
        tiled = sliced.withColumn("tile", xxhash64("pivot", "slice"))
        pivots = tiled.selectExpr(
            "tile", "pivot as doc_id", "pivot as label"
        ).distinct()
        return pivots.unionByName(
            tiled.select("tile", "doc_id"), allowMissingColumns=True
        )

    def camps(self, edges: DataFrame, keep: Stage) -> GroupedCandidates:
        """Split each pivot's candidates by whether the edges found in `tiles` link them to it."""
        linked = edges.selectExpr(
            "node as doc_id", "parent as pivot", "true as reached"
        )
        rows = join_lookup(
            self._rows, linked.distinct(), ["doc_id", "pivot"], rows=self._count
        )
        rows = rows.withColumn("attached", expr("coalesce(reached, doc_id = pivot)"))
        group = struct("pivot", "attached", "slices").alias("camp")
        sliced = self._in_slices(rows, ["pivot", "attached"])
        return GroupedCandidates(
            keep(sliced.select("doc_id", "slice", group), "camps"), self._count
        )

    def _in_slices(self, rows: DataFrame, group_keys: list[str]) -> DataFrame:
        """Add each group's required slice count (`slices`) and each row's hash bucket (`slice`)."""
        n_slices = greatest(
            F.count("*") / SLICE_DOCUMENTS, F.sum("n_shingles") / SLICE_SHINGLES
        )
        slice_counts = rows.groupBy(group_keys).agg(ceil(n_slices).alias("slices"))
        sliced = join_lookup(rows, slice_counts, group_keys, "inner", rows=self._count)
        return sliced.withColumn("slice", pmod(xxhash64("doc_id"), "slices"))


class GroupedCandidates:
    """Staged candidates with their group (`camp`) and their `slice` within it."""

    def __init__(self, rows: DataFrame, count: int):
        self._rows = rows
        self._count = count

    def unsettled(self, entries: DataFrame) -> DataFrame:
        """Return the ids of documents with a key that is not confined to one attached group."""
        is_resolved = expr(
            "min(camp.pivot) = max(camp.pivot) and every(camp.attached) as settled"
        )
        keys = (
            self._with_camp(entries)
            .groupBy("key")
            .agg(is_resolved)
            .filter("not settled")
        )
        return (
            join_skewed(entries, keys, ["key"], "left_semi").select("doc_id").distinct()
        )

    def tiles(self, entries: DataFrame) -> DataFrame:
        """Assign each document to one tile per slice of every group it shares a key with."""
        groups = sort_array(collect_set("camp")).alias("camps")
        key_groups = self._with_camp(entries).groupBy("key").agg(groups)
        doc_groups = (
            join_skewed(entries, key_groups, ["key"], "inner")
            .select("doc_id", "camps")
            .distinct()
        )
        other_groups = doc_groups.select(
            "doc_id", explode("camps").alias("other")
        ).distinct()
        pairs = self._with_camp(other_groups).filter(
            "other != camp or not camp.attached"
        )
        pairs = pairs.withColumn(
            "other_slice", expr("explode(sequence(0L, other.slices - 1))")
        )
        slice_ids = array(xxhash64("camp", "slice"), xxhash64("other", "other_slice"))
        label = when(col("camp.attached"), col("camp.pivot")).alias("label")
        return pairs.select(
            xxhash64(sort_array(slice_ids)).alias("tile"), "doc_id", label
        )

    def _with_camp(self, rows: DataFrame) -> DataFrame:
        return join_lookup(rows, self._rows, ["doc_id"], "inner", rows=self._count)
