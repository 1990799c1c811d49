"""Tests for ingesting CSV exports from external systems."""

from __future__ import annotations

import csv

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.jobs.ingest import ingest_dimensions, ingest_wide_tables
from panelcast.keys import SERIES
from panelcast.operators.wide import LayoutError, parse_day_header
from panelcast.plans.panel.shapes import merged_panel
from panelcast.sources.retail import (
    DIMENSION_LAYOUTS,
    WIDE_LAYOUTS,
    RetailData,
    csv_export_path,
)
from tests.chain import HISTORY, HISTORY_SERIES, chain_tables
from tests.support import as_pandas, assert_same_rows, expected_rows, read_report


def write_csv(path: str, rows, encoding: str = "utf-8") -> None:
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(rows)


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("exports"))
    for name in (*WIDE_LAYOUTS, *DIMENSION_LAYOUTS):
        table = chain_tables()[name]
        header = [
            parse_day_header(col) if col[:2] == "d_" else col
            for col in table.column_names
        ]
        rows = (row.values() for row in table.to_pylist())
        write_csv(csv_export_path(folder, name), [header, *rows])
    return folder


def test_csv_and_parquet_sources_produce_same_panel(spark, exports, chain_folder):
    panel = merged_panel(RetailData(spark, exports))
    assert_same_rows(panel, expected_rows(chain_folder, "merged_panel"))


def test_every_cell_is_stored_or_quarantined_once(
    spark, exports, chain_folder, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "train_long"))

    summary = as_pandas(ingest_wide_tables(spark, exports, str(tmp_path)))

    sales = expected_rows(chain_folder, "melt_sales")
    rejected = expected_rows(chain_folder, "bad_cell_quarantine")
    assert_same_rows(pq.read_table(tmp_path / "train_long"), sales)
    assert_same_rows(pq.read_table(tmp_path / "rejected_cells"), rejected)
    assert len(list(tmp_path.glob("*_long"))) == summary.source.nunique() == 7
    assert summary.n_rejected.sum() == rejected.num_rows

    sales_summary = summary[summary.source == "train_wide"]
    daily_sales = sales.to_pandas().groupby("date").units_sold
    assert sales_summary.n_cells.tolist() == [len(HISTORY_SERIES)] * len(HISTORY)
    assert sales_summary.n_values.tolist() == daily_sales.count().tolist()
    np.testing.assert_array_equal(sales_summary.value_sum, daily_sales.sum(min_count=1))


@pytest.mark.parametrize(
    "header", [["store_id", "2024-01-01"], [*SERIES, "2024-01-01", "sum"]]
)
def test_invalid_header_is_rejected_before_any_write(spark, tmp_path, header):
    write_csv(csv_export_path(str(tmp_path), "train_wide"), [[*SERIES, "2024-01-01"]])
    write_csv(csv_export_path(str(tmp_path), "prices_wide"), [header])

    with pytest.raises(LayoutError):
        ingest_wide_tables(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_special_characters_in_ids_are_preserved_in_csv_with_bom(spark, tmp_path):
    ids = ["#1", " padded ", 'a "b", c', "back\\slash\\", "two\nlines", "棚卸", ""]
    rows = [[*SERIES, "2024-01-01"], *([key, key, "1"] for key in ids)]
    write_csv(csv_export_path(str(tmp_path), "train_wide"), rows, encoding="utf-8-sig")

    melted = RetailData(spark, str(tmp_path)).sales.melt().collect()

    assert sorted(row.store_id for row in melted) == sorted(ids)
    assert all(row.store_id == row.product_id and row.units_sold == 1 for row in melted)


def test_crlf_in_quoted_id_is_normalised_to_lf(spark, tmp_path):
    rows = [[*SERIES, "2024-01-01"], ["s", "two\r\nlines", "1"]]
    write_csv(csv_export_path(str(tmp_path), "train_wide"), rows)

    melted = RetailData(spark, str(tmp_path)).sales.melt()

    assert melted.select("product_id", "units_sold").collect() == [("two\nlines", 1)]


def test_dimensions_are_deduplicated_by_id(spark, exports, tmp_path):
    rows = ingest_dimensions(spark, exports, str(tmp_path)).collect()

    rows_by_id = {row.id: tuple(row)[2:] for row in rows}
    assert rows_by_id["milk"] == (4, ["Dairy", "dairy"], "Dairy", True)
    assert rows_by_id["fad"] == (1, ["Dairy "], "Dairy ", False)
    assert rows_by_id["salt"] == (1, [], None, False)
    assert pq.read_table(tmp_path / "stores").num_rows == 3
    report = read_report(tmp_path, "ambiguous_ids")
    assert {row["dimension"]: row["count"] for row in report} == {
        "products": 3,
        "stores": 1,
    }
