"""Jobs that write the long-format merged panel and sales history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators import reports
from panelcast.operators.panel import require_unique
from panelcast.plans.panel.shapes import series_with_dimensions, merged_panel
from panelcast.sources.outputs import JobOutput
from panelcast.sources.report_tables import new_winners, quarantine_table
from panelcast.sources.retail import RetailData

HISTORY_SCHEMA = (
    f"{reports.VALID_REPORT_SCHEMA}, in_history boolean, history_units double"
)


def merged_panel_build(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the history and forecast horizon joined with all inputs, partitioned by `is_test`."""
    output = JobOutput(spark, output_folder)
    data = RetailData(spark, folder)
    # Melting emits each date once per input row, so checking uniqueness beforehand is sufficient.
    require_unique(series_with_dimensions(data).frame, SERIES)
    if data.has("weather_wide"):
        require_unique(data.weather.pack().frame, ["store_id"])
    panel = merged_panel(data)
    stored = output.write_table(panel, "panel", partition_by=["is_test"])
    counts = dict(stored.groupBy("is_test").count().collect())
    output.report(
        "panel_rows", {"history": counts.get(False, 0), "forecast": counts.get(True, 0)}
    )
    return stored


def sales_history_upsert(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected store reports into the sales history table.

    The first run loads the initial history. Each run then atomically writes only the rows whose
    latest report is newer than the stored one, so replaying the same feed is idempotent.
    A row's `action` (inserted, updated or unchanged) is relative to the original history, however
    many runs have changed it since. Invalid reports are quarantined.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    history = output.keyed_table("sales_history", HISTORY_SCHEMA, SERIES_DAY)
    if not history.exists():
        initial_columns = {
            "report_id": lit(None).cast("bigint"),
            "reported_at": lit(None).cast("timestamp_ntz"),
            "in_history": lit(True),
            "history_units": col("units_sold"),
        }
        history.replace(data.sales.melt().withColumns(initial_columns))
    quarantine_table(output).upsert(reports.invalid_reports(data.feed))

    history_cols = {
        name: col("stored")[name] for name in ("in_history", "history_units")
    }
    history.upsert(
        new_winners(history, reports.valid_reports(data.feed)).withColumns(history_cols)
    )

    action = (
        when(col("in_history").isNull(), "inserted")
        .when(col("units_sold").eqNullSafe(col("history_units")), "unchanged")
        .otherwise("updated")
    )
    return history.read().select(
        *SERIES_DAY, "units_sold", "report_id", action.alias("action")
    )
