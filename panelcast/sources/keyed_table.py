"""A merge-on-read Parquet table with atomic upserts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from panelcast.days import is_in_days
from panelcast.keys import SERIES
from panelcast.operators.joins import join_lookup
from panelcast.runtime import files

BUCKETS_SETTING = "spark.panelcast.tableBuckets"
CORES_PER_BUCKET = 8
MAX_LAYERS = 8

# Maps each partition to the (commit ID, row count) of every commit that wrote to it, oldest first.
Layers = dict[int, list[tuple[str, int]]]


class KeyedTable:
    """A single-writer table with one row per key.

    Rows are partitioned by the month of `day` and a hash bucket of their series, both of which must
    be immutable for a given key. An upsert adds a delta layer containing only its rows to each
    affected partition, and a partition with too many layers is compacted independently. Lookups
    prune partitions that cannot match.

    Each write goes to a new folder and then creates an empty commit marker, so an interrupted write
    leaves the table unchanged. The writer deletes its own folders one commit after they are
    superseded. It never deletes those of earlier runs: `obsolete_folders` lists them for a
    retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: str = "date",
    ) -> None:
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._spark = spark
        self._schema = f"{schema}, _deleted boolean, commit string, part bigint"
        self._day = day
        self._bucket_by = [name for name in SERIES if name in self.columns] or self.key[
            :1
        ]
        self._data = files.join(path, "data")
        self._markers = files.join(path, "commits")
        self._own_folders: dict[str, files.ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(files.list_names(self._spark, self._markers))

    def read(
        self,
        days: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given days and buckets."""
        bucket_count, layers = self._manifest()
        if buckets is not None:
            layers = {
                part: entries
                for part, entries in layers.items()
                if part % bucket_count in buckets
            }
        if days is None:
            return self._merged(layers)
        months = {12 * day.year + day.month for day in days}
        layers = {
            part: entries
            for part, entries in layers.items()
            if part // bucket_count in months
        }
        return self._merged(layers).filter(is_in_days(self._day, days))

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current snapshot with `lookup_df` on all columns of `lookup_df`."""
        if not self._manifest()[1]:
            return self.read()
        lookup_df = lookup_df.distinct()
        pruned_df, lookup_count = self._reach(lookup_df)
        return join_lookup(
            pruned_df, lookup_df, lookup_df.columns, "left_semi", rows=lookup_count
        )

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Read the days and buckets covered by `lookup_df`, for callers that do their own join."""
        return self._reach(lookup_df)[0]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._commit(
            rows.withColumn("_deleted", lit(False)), replaced=self._manifest()[1]
        )

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert `rows` and delete the rows in `deleted`. Keys must be unique across both."""
        changes_df = rows.select(*self.columns, lit(False).alias("_deleted"))
        if deleted is not None:
            changes_df = changes_df.union(deleted.select(*self.columns, lit(True)))
        layers = self._commit(changes_df)
        if to_compact := {
            part: entries
            for part, entries in layers.items()
            if len(entries) > MAX_LAYERS
        }:
            self._commit(
                self._merged(to_compact).withColumn("_deleted", lit(False)), to_compact
            )

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes."""
        live_commits = {
            *_commits(self._manifest()[1]),
            *files.list_names(self._spark, self._markers)[-1:],
        }
        names = files.list_names(self._spark, self._data)
        existing_folders = {files.join(self._data, name) for name in names}
        return sorted(existing_folders - set(map(self._folder, live_commits)))

    def _reach(self, lookup_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the snapshot pruned to the lookup's days and buckets, and the lookup row count."""
        agg_exprs = [F.count("*").alias("rows")]
        if self._day in lookup_df.columns:
            agg_exprs.append(collect_set(self._day).alias("days"))
        if set(self._bucket_by) <= set(lookup_df.columns):
            agg_exprs.append(
                collect_set(self._bucket(self._manifest()[0])).alias("buckets")
            )
        stats = lookup_df.agg(*agg_exprs).first().asDict()
        return self.read(stats.get("days"), stats.get("buckets")), stats["rows"]

    def _commit(self, rows: DataFrame, replaced: Collection[int] = ()) -> Layers:
        """Commit `rows` as a new layer, dropping existing layers of the `replaced` partitions."""
        bucket_count, previous_layers = self._manifest()
        previous_commits = files.list_names(self._spark, self._markers)
        commit_id = f"{len(previous_commits):010d}-{uuid.uuid4().hex}"
        folder = files.ManagedFolder(self._spark, self._folder(commit_id))

        month = coalesce(12 * year(self._day) + F.month(self._day), lit(0)).cast(
            "bigint"
        )
        part = (month * bucket_count + self._bucket(bucket_count)).alias("part")
        partitioned_df = rows.select(*self.columns, "_deleted", part).hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", self._day)
        sorted_df.write.partitionBy("part").parquet(folder.path, mode="append")

        layers = {
            part: entries
            for part, entries in previous_layers.items()
            if part not in replaced
        }
        for part, count in self._scan([folder.path]).groupBy("part").count().collect():
            layers[part] = [*layers.get(part, []), (commit_id, count)]
        if layers == previous_layers:
            folder.remove()
            return layers
        manifest = json.dumps({"buckets": bucket_count, "layers": list(layers.items())})
        files.write_text(
            self._spark, files.join(folder.path, "_manifest.json"), manifest
        )
        files.write_text(self._spark, files.join(self._markers, commit_id))

        for superseded in self._own_folders.keys() - {
            *_commits(previous_layers),
            *previous_commits[-1:],
        }:
            self._own_folders.pop(superseded).remove()
        self._own_folders[commit_id] = folder
        return layers

    def _manifest(self) -> tuple[int, Layers]:
        """Return the bucket count, which is fixed by the first write, and the current layers."""
        commits = files.list_names(self._spark, self._markers)
        if not commits:
            default_buckets = max(
                self._spark.sparkContext.defaultParallelism // CORES_PER_BUCKET, 1
            )
            return int(self._spark.conf.get(BUCKETS_SETTING, str(default_buckets))), {}
        path = files.join(self._folder(commits[-1]), "_manifest.json")
        manifest = json.loads(files.read_text(self._spark, path))
        return manifest["buckets"], dict(manifest["layers"])

    def _merged(self, layers: Layers) -> DataFrame:
        single_layer_paths = []
        base_paths = []
        delta_paths = []
        delta_count = 0
        for part, entries in layers.items():
            paths = [
                files.join(self._folder(commit_id), f"part={part}")
                for commit_id, _ in entries
            ]
            (base_paths if paths[1:] else single_layer_paths).append(paths[0])
            delta_paths += paths[1:]
            delta_count += sum(count for _, count in entries[1:])
        df = self._scan(single_layer_paths)
        if delta_paths:
            base_df = self._scan(base_paths)
            delta_df = self._scan(delta_paths)
            latest_row = max_by(struct(*delta_df.columns), "commit").alias("row")
            keys_df = delta_df.select(self.key)
            df = df.unionByName(
                join_lookup(base_df, keys_df, self.key, "left_anti", rows=delta_count)
            )
            df = df.unionByName(
                delta_df.groupBy(self.key).agg(latest_row).select("row.*")
            )
        return df.filter(~col("_deleted")).select(self.columns)

    def _bucket(self, bucket_count: int) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(bucket_count))

    def _folder(self, commit_id: str) -> str:
        return files.join(self._data, f"commit={commit_id}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self._data).parquet(*paths)


def _commits(layers: Layers) -> set[str]:
    return {commit_id for entries in layers.values() for commit_id, _ in entries}
