"""Streaming ingestion of the sales feed."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.keys import SERIES_DAY
from panelcast.operators import reports
from panelcast.runtime import files
from panelcast.runtime.scratch import Stage, workspace
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import JobOutput
from panelcast.sources.report_tables import new_winners
from panelcast.sources.retail import FEED_SCHEMA, RetailData

FILES_PER_BATCH_SETTING = "spark.panelcast.maxFilesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest, which could skip late arrivals.
ANY_FILE_AGE = f"{2**62}ms"


def consume_feed(
    data: RetailData,
    output: JobOutput,
    name: str,
    handler: Callable[[DataFrame, Stage], None],
) -> None:
    """Call `handler` on each micro-batch of reports received since stream `name` last ran.

    The handler also receives a function that stages reused DataFrames until the batch completes.
    """
    spark, path = data.spark, data.path("sales_feed")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark, "batch") as stage:
            handler(batch_df, stage)

    if not files.is_folder(spark, path):
        # The file source accepts a folder or a glob pattern, but not a single file.
        path = files.join(posixpath.dirname(path), f"{{{posixpath.basename(path)}}}")
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE
    )
    query = (
        reader.parquet(path)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", files.join(output.path("progress"), name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_winning_reports(
    data: RetailData,
    output: JobOutput,
    name: str,
    on_batch: Callable[[KeyedTable, DataFrame, Stage], None],
) -> None:
    """Maintain a table of the latest valid report per series and day.

    After each micro-batch, `on_batch` receives that table, the batch's series-day keys and the
    staging function. The keys are not filtered to those that changed: a replayed batch changes
    none, but must still complete its downstream update.
    """
    latest_reports = output.keyed_table(
        f"{name}_winners", reports.VALID_REPORT_SCHEMA, SERIES_DAY
    )

    def merge_batch(batch_df: DataFrame, stage: Stage) -> None:
        valid_df = stage(reports.valid_reports(batch_df), "valid")
        latest_reports.upsert(new_winners(latest_reports, valid_df))
        on_batch(latest_reports, valid_df.select(SERIES_DAY).distinct(), stage)

    consume_feed(data, output, name, merge_batch)
