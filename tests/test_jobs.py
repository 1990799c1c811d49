"""Tests for the outputs, reports and rerun behaviour of the table-building jobs."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.jobs import exports, panels
from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators.wide import parquet_header
from tests.chain import (
    HISTORY,
    HORIZON,
    FORECAST_SERIES,
    HISTORY_SERIES,
    chain_tables,
    write_chain,
)
from tests.support import (
    as_pandas,
    assert_same_rows,
    read_csv_rows,
    read_report,
    select,
)


def write_history_and_feed(folder, start: int, stop: int) -> str:
    """Write the sales history and a slice of the sales feed, and return the folder path."""
    write_chain(folder, only=["train_wide"])
    pq.write_table(
        chain_tables()["sales_feed"][start:stop], folder / "sales_feed.parquet"
    )
    return str(folder)


def test_rerun_overwrites_merged_panel(spark, chain_folder, tmp_path):
    sales_only_folder = write_chain(
        tmp_path / "input", only=["train_wide", "test_wide"]
    )
    sales_only_panel = panels.merged_panel_build(
        spark, sales_only_folder, str(tmp_path)
    )
    assert sales_only_panel.columns == [*SERIES_DAY, "is_test", "units_sold"]

    panel = panels.merged_panel_build(spark, chain_folder, str(tmp_path))

    counts = {
        "history": len(HISTORY_SERIES) * len(HISTORY),
        "forecast": len(FORECAST_SERIES) * len(HORIZON),
    }
    assert read_report(tmp_path, "panel_rows") == counts
    assert panel.count() == sum(counts.values())
    assert (
        pq.read_table(tmp_path / "panel" / "is_test=true").num_rows
        == counts["forecast"]
    )


def test_submission_files_match_returned_rows(spark, chain_folder, tmp_path):
    exports.submission_export(spark, chain_folder, str(tmp_path))
    result = as_pandas(exports.submission_export(spark, chain_folder, str(tmp_path)))

    for model, rows in result.groupby("model_name"):
        csv_rows = read_csv_rows(
            tmp_path / f"submission_{model.lower().replace(' ', '_')}"
        )
        units = ["" if math.isnan(value) else str(value) for value in rows.units_sold]
        expected = [
            {"id": key, "units_sold": text} for key, text in zip(rows.id, units)
        ]
        assert sorted(csv_rows, key=lambda row: row["id"]) == expected

    missing_counts = result.units_sold.isna().groupby(result.model_name).sum().to_dict()
    report = read_report(tmp_path, "missing_predictions")
    assert {
        entry["model_name"]: entry["n_missing"] for entry in report
    } == missing_counts


def test_wide_export_matches_pivoted_submission(spark, chain_folder, tmp_path):
    wide_df = exports.forecast_wide_export(spark, chain_folder, str(tmp_path))

    day_exprs = (
        f"max(units_sold) FILTER (date = '{day}') AS {parquet_header(day)}"
        for day in HORIZON
    )
    pivot_sql = f"SELECT model_name, store_id, product_id, {', '.join(day_exprs)} FROM submitted_units"
    assert_same_rows(
        wide_df, select(chain_folder, "submitted_units", f"{pivot_sql} GROUP BY ALL")
    )
    csv_rows = read_csv_rows(tmp_path / "forecast_fir_tree")
    assert list(csv_rows[0]) == [*SERIES, *map(str, HORIZON)]
    assert sorted((row["store_id"], row["product_id"]) for row in csv_rows) == sorted(
        FORECAST_SERIES
    )
