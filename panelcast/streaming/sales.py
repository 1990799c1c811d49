"""Streaming jobs for current sales, daily store aggregates and enriched reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, year
from pyspark.sql.types import StructType

from panelcast.days import DateRange
from panelcast.keys import SERIES, SERIES_DAY, STORE_DAY
from panelcast.operators import reports
from panelcast.operators.group_stats import daily_stats
from panelcast.operators.joins import join_lookup, join_skewed
from panelcast.operators.weather import with_weather
from panelcast.runtime import files
from panelcast.runtime.scratch import Stage
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import JobOutput
from panelcast.sources.report_tables import quarantine_table
from panelcast.sources.retail import RetailData
from panelcast.streaming.feed import consume_feed, stream_winning_reports

SALES_SCHEMA = (
    "store_id string, product_id string, date date, units_sold double, report_id bigint, "
    "n_reports bigint"
)
STORE_STATS_SCHEMA = (
    "store_id string, date date, store_total_sales double, store_avg_sales double, "
    "store_max_sales double, store_sales_count bigint"
)
ENRICHED_SCHEMA = (
    "report_id bigint, store_id string, product_id string, date date, units_sold double, "
    "price double, promotion double, weather string, category string, region string"
)


def stream_sales_upsert(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert the latest valid sales report per series and day, and quarantine invalid reports."""
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    report_history = output.keyed_table(
        "valid_reports", reports.VALID_REPORT_SCHEMA, ["report_id"]
    )
    sales = output.keyed_table("sales", SALES_SCHEMA, SERIES_DAY)
    quarantine = quarantine_table(output)

    def merge_batch(batch_df: DataFrame, stage: Stage) -> None:
        valid_df = stage(reports.valid_reports(batch_df).distinct(), "valid")
        quarantine.upsert(reports.invalid_reports(batch_df))
        report_history.upsert(valid_df)
        candidates_df = report_history.matching(valid_df.select(SERIES_DAY))
        sales.upsert(
            reports.winning_reports(candidates_df, F.count("*").alias("n_reports"))
        )

    consume_feed(data, output, "sales", merge_batch)
    return sales.read()


def stream_store_daily_stats(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Maintain daily store aggregates. Corrections replace values, so totals can decrease."""
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    stats = output.keyed_table("store_daily_stats", STORE_STATS_SCHEMA, STORE_DAY)

    def update_stats(latest_reports: KeyedTable, keys_df: DataFrame, _: Stage) -> None:
        stats.upsert(
            daily_stats(latest_reports.matching(keys_df.select(STORE_DAY)), "store_id")
        )

    stream_winning_reports(data, output, "store_daily_stats", update_stats)
    return stats.read()


def stream_enrich_reports(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Append each valid report once, enriched with price, promotion, weather, category and region.

    `enriched_reports` is a plain Parquet folder partitioned by `sale_month`. Each micro-batch is
    deduplicated against the reports already written, so redeliveries and replays are idempotent.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    path = output.path("enriched_reports")
    columns = StructType.fromDDL(ENRICHED_SCHEMA).names
    month = (100 * year("date") + F.month("date")).alias("sale_month")

    def read_output() -> DataFrame:
        reader = spark.read.schema(f"{ENRICHED_SCHEMA}, sale_month int")
        return (
            reader.parquet(path)
            if files.exists(spark, path)
            else reader.parquet().limit(0)
        )

    def append_batch(batch_df: DataFrame, stage: Stage) -> None:
        valid_df = stage(reports.valid_reports(batch_df).distinct(), "valid")
        count, months = valid_df.agg(F.count("*"), collect_set(month)).first()
        existing_df = (
            read_output().filter(col("sale_month").isin(months)).select("report_id")
        )
        duplicates_df = join_lookup(
            existing_df, valid_df, ["report_id"], "left_semi", rows=count
        )
        new_df = join_lookup(
            valid_df, duplicates_df, ["report_id"], "left_anti", rows=count
        )
        enriched_df = _enrich_reports(
            new_df, data, _reported_days(valid_df, data)
        ).select(*columns, month)
        enriched_df.hint("rebalance", "sale_month").write.parquet(
            path, "append", ["sale_month"]
        )

    consume_feed(data, output, "enriched_reports", append_batch)
    return read_output().select(columns)


def _reported_days(valid_df: DataFrame, data: RetailData) -> DateRange:
    """Return the date range of the reports within the wide tables' range, for column pruning."""
    date_ranges = [table.days for table in (data.prices, data.promotions, data.weather)]
    full_range = DateRange(
        min(days.first for days in date_ranges), max(days.last for days in date_ranges)
    )
    first, last = (
        valid_df.filter(full_range.covers()).agg(F.min("date"), F.max("date")).first()
    )
    return DateRange(first or full_range.last, last or full_range.last)


def _enrich_reports(rows: DataFrame, data: RetailData, days: DateRange) -> DataFrame:
    for signal in (data.prices, data.promotions):
        joined_df = join_skewed(rows, signal.pack(days).frame, SERIES)
        rows = joined_df.withColumn(signal.value, get(signal.value, days.position()))
    rows = with_weather(rows, data.weather, days)
    return data.stores.attach_first(data.products.attach_first(rows))
