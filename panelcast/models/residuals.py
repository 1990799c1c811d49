"""Storage for training blocks and their residuals between boosting rounds.

Each element of `blocks` is a list with one block per model being fitted, all for the same examples.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from panelcast.models.binned import CACHED
from panelcast.models.blocks import Block
from panelcast.runtime import files
from panelcast.runtime.scratch import ensure_checkpoint_folder

MAPPING_SETTING = "spark.panelcast.mapExamples"
# A pass is too short to justify multiple task waves, so one task handles up to this many partitions.
MAX_MAPPED_PARTITIONS = 8

# Advances a model's block to the next boosting round. Only the targets may change.
Step = Callable[[Block], Block]


class CachedResiduals:
    """Residuals stored in Spark's cache. Every task copies its whole partition to Python."""

    def __init__(
        self, blocks: RDD[Block], n_models: int, checkpoint_rounds: int
    ) -> None:
        self.blocks = blocks.map(lambda block: [block] * n_models).persist(CACHED)
        self._held = [self.blocks]
        self._round = 0
        self._checkpoint_rounds = checkpoint_rounds

    def advance(self, steps: Sequence[Step]) -> None:
        """Advance to the next round. Call only after a job has materialised all current blocks."""
        if self._round:
            self._held.pop(0).unpersist()
        self._round += 1
        self.blocks = self.blocks.map(
            lambda blocks: [step(block) for block, step in zip(blocks, steps)]
        )
        self._held.append(self.blocks.persist(CACHED))
        if self._round % self._checkpoint_rounds == 0:
            self.blocks.checkpoint()

    def close(self) -> None:
        for rdd in self._held:
            rdd.unpersist()


class MappedResiduals:
    """Residuals stored in memory-mapped files on a shared mount. Tasks read only the rows they use.

    The first job of a round writes its targets. Files are immutable, so tasks are safe to rerun.
    """

    def __init__(self, spark: SparkSession, blocks: RDD[Block], n_models: int) -> None:
        self._spark, self._rounds = spark, []
        self._folder = self._new_folder(ensure_checkpoint_folder(spark))
        path = files.mounted_path(spark, self._folder.path)
        try:
            partitions = (
                blocks.map(lambda block: _SavedBlock.of(block, path)).glom().collect()
            )
        except BaseException:
            self._folder.remove()
            raise
        cores = blocks.context.defaultParallelism
        n_tasks = min(
            len(partitions),
            cores * math.ceil(len(partitions) / MAX_MAPPED_PARTITIONS / cores),
        )
        # Cache for data locality: a partition's tasks run on the node that has its files in memory.
        self._saved = (
            blocks.context.parallelize(partitions, n_tasks)
            .flatMap(iter)
            .persist(CACHED)
        )
        self.blocks = self._saved.map(lambda saved: [saved.open()] * n_models)

    def advance(self, steps: Sequence[Step]) -> None:
        if len(self._rounds) > 1:
            self._rounds.pop(0).remove()
        self._rounds.append(self._new_folder(self._folder.path))
        *prev_folders, folder = (
            files.mounted_path(self._spark, f.path) for f in self._rounds
        )

        def load_or_compute_residuals(saved: _SavedBlock) -> list[Block]:
            block, model_blocks = saved.open(), []
            for index, step in enumerate(steps):
                path = saved.path(folder, index)
                if not os.path.exists(path):
                    targets = (
                        _load_mmap(saved.path(*prev_folders, index))
                        if prev_folders
                        else block.targets
                    )
                    _save_atomically(
                        path, step(block._replace(targets=targets)).targets
                    )
                model_blocks.append(block._replace(targets=_load_mmap(path)))
            return model_blocks

        self.blocks = self._saved.map(load_or_compute_residuals)

    def close(self) -> None:
        self._saved.unpersist()
        self._folder.remove()

    def _new_folder(self, parent: str) -> files.ManagedFolder:
        return files.ManagedFolder(
            self._spark, files.join(parent, f"residuals-{uuid.uuid4().hex}")
        )


def persist_residuals(
    spark: SparkSession, blocks: RDD[Block], n_models: int, checkpoint_rounds: int
) -> CachedResiduals | MappedResiduals:
    is_mounted = files.mounted_path(spark, ensure_checkpoint_folder(spark)) is not None
    if is_mounted and spark.conf.get(MAPPING_SETTING, "true").lower() == "true":
        return MappedResiduals(spark, blocks, n_models)
    return CachedResiduals(blocks, n_models, checkpoint_rounds)


class _SavedBlock(NamedTuple):
    kind: type[Block]
    folder: str
    name: str

    @classmethod
    def of(cls, block: Block, folder: str) -> _SavedBlock:
        saved = cls(type(block), folder, uuid.uuid4().hex)
        for field, values in block._asdict().items():
            _save_atomically(saved.path(folder, field), values)
        return saved

    def path(self, folder: str, suffix: str | int) -> str:
        return os.path.join(folder, f"{self.name}-{suffix}.npy")

    def open(self) -> Block:
        return self.kind(
            *(_load_mmap(self.path(self.folder, field)) for field in self.kind._fields)
        )


def _save_atomically(path: str, values: np.ndarray) -> None:
    """Write to a temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{path}-{uuid.uuid4().hex}.npy"
    np.save(temp_path, values)
    os.replace(temp_path, path)


def _load_mmap(path: str) -> np.ndarray:
    return np.asarray(np.load(path, mmap_mode="r"))
