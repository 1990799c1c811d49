"""Data quality profiles of the inputs, to review before relying on any model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from panelcast.days import DateRange
from panelcast.functions.numeric import (
    array_count,
    first_non_null_index,
    last_non_null_index,
)
from panelcast.keys import SERIES
from panelcast.operators.cells import rejected_cells
from panelcast.operators.joins import join_lookup, join_shuffled, union_all
from panelcast.operators.panel import summarise
from panelcast.operators.quantiles import column_medians
from panelcast.operators.submission import submission_id
from panelcast.operators.weather import CONDITIONS
from panelcast.operators.wide import WideTable
from panelcast.runtime.scratch import stage
from panelcast.sources.retail import SIGNAL_TABLES, RetailData

# Accuracy for percentile_approx: the relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def bad_cell_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales and signal cells whose raw values would silently be parsed as null.

    Deduplication runs after the filter, so only the few invalid cells are shuffled.
    """
    data = RetailData(spark, folder)
    table_names = filter(data.has, ("train_wide", *SIGNAL_TABLES))
    rejected_dfs = (
        rejected_cells(data.wide(name).raw().melt(), name) for name in table_names
    )
    return union_all(rejected_dfs).distinct()


def dimension_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each dimension column."""
    data = RetailData(spark, folder)
    dimensions = {"products": data.products, "stores": data.stores}
    return union_all(
        _describe_text(dimension.frame, name, column)
        for name, dimension in dimensions.items()
        for column in (dimension.key, dimension.label)
    )


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of the labelled history: size, dates, ids and sales range."""
    sales = RetailData(spark, folder).sales.melt()
    median = column_medians(sales, ["units_sold"]).get("units_sold")
    return summarise(sales).withColumn("median_units", lit(median).cast("double"))


def signal_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per store and input column across all historical series-days.

    Each wide row is reduced to a count before any join, which avoids building a long table.
    """
    data = RetailData(spark, folder)
    days = data.sales.days
    series_counts = _count_non_null_days(data.sales, days)
    for signal in data.signals:
        series_counts = join_shuffled(
            series_counts, _count_non_null_days(signal, days), SERIES
        )
    series_counts = data.stores.attach_first(data.products.attach_first(series_counts))

    daily_cols = [table.value for table in (data.sales, *data.signals)]
    dimension_cols = ["category", "region"]
    store_counts = series_counts.groupBy("store_id").agg(
        (count("*") * len(days)).alias("n_rows"),
        count("*").alias("n_series"),
        *(F.sum(name).alias(name) for name in daily_cols),
        *((count(name) * len(days)).alias(name) for name in dimension_cols),
    )
    store_counts = join_shuffled(
        store_counts, _count_non_null_days(data.weather, days), ["store_id"]
    )
    non_null_counts = store_counts.withColumn(
        "weather", col("weather") * col("n_series")
    ).unpivot(
        ["store_id", "n_rows"],
        [*daily_cols, "weather", *dimension_cols],
        "column_name",
        "n_filled",
    )
    n_null = col("n_rows") - coalesce("n_filled", lit(0))
    return non_null_counts.select(
        "store_id",
        "column_name",
        "n_rows",
        n_null.alias("n_null"),
        (n_null / col("n_rows")).alias("null_share"),
    )


def weather_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List every distinct reported weather value and the number of historical rows it joins to.

    Values where `is_encoded` is false set none of the weather indicators.
    """
    data = RetailData(spark, folder)
    weather_counts = (
        data.weather.melt()
        .dropna()
        .groupBy("store_id", "weather")
        .agg(
            count("*").alias("count"),
            count_if(data.sales.days.covers()).alias("history_days"),
        )
    )
    series_counts = (
        data.sales.grid().frame.groupBy("store_id").agg(count("*").alias("n_series"))
    )
    return (
        join_shuffled(weather_counts, series_counts, ["store_id"])
        .groupBy("weather")
        .agg(
            col("weather").isin(*CONDITIONS).alias("is_encoded"),
            F.sum("count").alias("n_store_days"),
            F.sum(col("history_days") * coalesce("n_series", lit(0))).alias("n_rows"),
        )
    )


def submission_template_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and unexpected ids in the submission template."""
    data = RetailData(spark, folder)
    required_ids = (
        data.horizon.grid().melt().select(submission_id(), lit(True).alias("required"))
    )
    template_ids = data.submission_template.select("id", lit(False).alias("required"))
    id_flags = (
        required_ids.union(template_ids)
        .groupBy("id")
        .agg(
            bool_or("required").alias("required"),
            bool_or(~col("required")).alias("listed"),
        )
    )
    problem = when(col("required"), "missing").otherwise("unexpected")
    return id_flags.filter(col("required") != col("listed")).select(
        "id", problem.alias("problem")
    )


def series_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report history coverage, future price coverage and unseen ids for each series to forecast."""
    data = RetailData(spark, folder)
    start_date = lit(data.sales.days.first)
    history_coverage = data.sales.summarise(
        lambda sales: {
            "n_labelled": array_count(sales),
            "first_labelled": date_add(start_date, first_non_null_index(sales)),
            "last_labelled": date_add(start_date, last_non_null_index(sales)),
        }
    )
    price_coverage = data.prices.summarise(
        lambda prices: {"n_priced_days": array_count(prices)}, data.horizon.days
    )
    series = join_shuffled(data.horizon.grid().frame, history_coverage, SERIES)
    series = join_shuffled(series, price_coverage, SERIES)

    for id_col, flag_col in (
        ("store_id", "store_is_new"),
        ("product_id", "product_is_new"),
    ):
        known_ids = data.sales.frame.select(
            id_col, lit(False).alias(flag_col)
        ).distinct()
        series = join_lookup(series, stage(known_ids, "known-ids"), [id_col])
    return series.fillna(0).fillna(True)


def approx_fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the medians used to impute missing sales and signals, in a single pass."""
    data = RetailData(spark, folder)
    panel = data.sales.pack().join(*data.signals)
    estimates = panel.melt().agg(
        *(
            struct(
                count(name).alias("n"),
                percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias("approx_median"),
            ).alias(name)
            for name in panel.daily
        )
    )
    unpivoted = estimates.unpivot([], list(panel.daily), "column_name", "estimate")
    return unpivoted.select("column_name", "estimate.*")


def _count_non_null_days(table: WideTable, days: DateRange) -> DataFrame:
    return table.summarise(lambda values: {table.value: array_count(values)}, days)


def _describe_text(df: DataFrame, table_name: str, column: str) -> DataFrame:
    counts = df.dropna(subset=column).groupBy(column).count()
    return counts.agg(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        coalesce(F.sum("count"), lit(0)).alias("n_values"),
        count("*").alias("n_unique"),
        min_by(column, struct(-col("count"), column)).alias("top_value"),
        F.max("count").alias("top_count"),
    )
