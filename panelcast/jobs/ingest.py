"""Jobs that ingest the retailer's CSV exports into typed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from panelcast.functions.numeric import is_blank, parse_number
from panelcast.operators.cells import rejected_cells
from panelcast.operators.joins import join_shuffled, union_all
from panelcast.operators.wide import WideTable
from panelcast.runtime.session import map_concurrently
from panelcast.sources.outputs import JobOutput
from panelcast.sources.retail import DIMENSION_LAYOUTS, WIDE_LAYOUTS, RetailData


def ingest_wide_tables(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Unpivot wide exports into typed long tables and reconcile cell counts by source and date.

    Cells that are neither blank nor numeric are stored as null and quarantined with their raw text
    in `rejected_cells`. All headers are validated before anything is written, and every table is
    fully overwritten, so rerunning an interrupted job neither loses nor duplicates rows. The
    reconciliation counts are computed from the written tables.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    names = [name for name in WIDE_LAYOUTS if name == "train_wide" or data.has(name)]
    tables = dict(zip(names, map_concurrently(spark, data.wide, names)))

    def ingest_table(name: str) -> tuple[DataFrame, DataFrame]:
        table = tables[name]
        raw = table.raw()
        cells = replace(raw, frame=raw.frame.distinct()).staged().melt()
        stored = output.write_table(
            _cast_cells(cells, table), name.replace("_wide", "_long")
        )
        return cells, _count_values(stored, table, name)

    cells, counts = zip(*map_concurrently(spark, ingest_table, names))
    rejects = union_all(
        rejected_cells(df, name)
        for name, df in zip(names, cells)
        if tables[name].numeric
    )
    quarantine = output.write_table(rejects, "rejected_cells")

    reject_counts = quarantine.groupBy("source", "date").agg(
        count("*").alias("n_rejected")
    )
    audit = join_shuffled(union_all(counts), reject_counts, ["source", "date"]).fillna(
        0, "n_rejected"
    )
    n_blank = (col("n_cells") - col("n_values") - col("n_rejected")).alias("n_blank")
    columns = [
        "source",
        "date",
        "n_cells",
        "n_values",
        n_blank,
        "n_rejected",
        "value_sum",
    ]
    return output.write_table(audit.select(columns), "cell_account")


def ingest_dimensions(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write products and stores deduplicated by id, and report ids with conflicting labels."""
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)

    def ingest_dimension(name: str) -> DataFrame:
        dimension = data.dimension(name)
        return output.write_table(dimension.per_id(), name).select(
            lit(name).alias("dimension"),
            col(dimension.key).alias("id"),
            "n_rows",
            "labels",
            col(dimension.label).alias("label"),
            "is_ambiguous",
        )

    ids = union_all(map_concurrently(spark, ingest_dimension, DIMENSION_LAYOUTS))
    ambiguous = output.write_table(ids.filter("is_ambiguous"), "ambiguous_ids")
    output.report("ambiguous_ids", ambiguous.groupBy("dimension").count())
    return ids


def _cast_cells(cells: DataFrame, table: WideTable) -> DataFrame:
    cell = col("cell")
    value = parse_number(cell) if table.numeric else when(~is_blank(cell), cell)
    return cells.select(*table.ids, "date", value.alias(table.value))


def _count_values(df: DataFrame, table: WideTable, source: str) -> DataFrame:
    total = F.sum(table.value) if table.numeric else lit(None).cast("double")
    counts = df.groupBy("date").agg(
        count("*").alias("n_cells"),
        count(table.value).alias("n_values"),
        total.alias("value_sum"),
    )
    return counts.withColumn("source", lit(source))
