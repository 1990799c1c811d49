"""Tests for wide tables, packed panels, dimensions and the train/validation time split."""

from __future__ import annotations

from datetime import date

import pytest

from panelcast.days import DateRange
from panelcast.keys import SERIES
from panelcast.operators import partitioning
from panelcast.operators.dimensions import Dimension
from panelcast.operators.panel import densify, require_unique
from panelcast.operators.split import TimeSplit, latest_labelled_date
from panelcast.operators.wide import LayoutError, WideTable
from tests.chain import HISTORY, LAST_LABELLED
from tests.support import assert_same_rows, column, expected_rows, physical_plan


def wide(spark, headers, *rows):
    schema = ", ".join(f"`{name}` string" for name in headers)
    return WideTable(spark.createDataFrame(list(rows), schema), SERIES, "units_sold")


def test_unordered_columns_with_date_gaps_melt_to_consecutive_days(spark):
    headers = ["2024-03-01", "product_id", "d_2024_02_28", "store_id"]
    melted = wide(spark, headers, ("3", "p", "1", "s"), ("3", "p", "1", "s")).melt()

    assert column(melted, "date") == list(
        DateRange(date(2024, 2, 28), date(2024, 3, 1))
    )
    assert column(melted, "units_sold") == [1, None, 3]


def test_column_order_is_preserved_across_multiple_scans(chain, monkeypatch):
    monkeypatch.setattr(partitioning, "MIN_BYTES_PER_COLUMN_SCAN", 1)
    panel = chain.sales.pack().join(chain.prices).melt()

    assert physical_plan(panel).count("FileScan") == 2 * partitioning.MAX_COLUMN_SCANS
    expected = expected_rows(chain.folder, "elasticity_features")
    assert_same_rows(panel, expected.select(panel.columns))


@pytest.mark.parametrize(
    "headers",
    [
        ["store_id", "2024-01-01"],
        SERIES,
        [*SERIES, "total"],
        [*SERIES, "2023-02-29"],
        [*SERIES, "2024-01-01", "d_2024_01_01"],
    ],
)
def test_malformed_layouts_are_rejected(spark, headers):
    with pytest.raises(LayoutError):
        wide(spark, headers)


def test_forecast_dates_must_follow_history(spark):
    table = wide(spark, [*SERIES, "2024-01-01"])
    with pytest.raises(LayoutError, match="do not follow"):
        table.followed_by(table)


def test_join_daily_rejects_lookup_with_missing_dates(chain):
    packed = chain.sales.pack(DateRange.ending(LAST_LABELLED, 3))
    lookup = (
        packed.melt().groupBy("product_id", "date").count().filter("day(date) <> 3")
    )

    with pytest.raises(Exception, match="for each of 3 days"):
        packed.join_daily(lookup, "product_id", key_count=10).melt().collect()


def test_time_split_ignores_empty_trailing_columns(chain):
    split = TimeSplit.of(chain.sales)

    assert split.validation == DateRange.ending(LAST_LABELLED, 30)
    assert split.training == DateRange(HISTORY.first, date(2024, 2, 3))


def test_latest_labelled_date_is_none_without_numeric_values(spark):
    assert (
        latest_labelled_date(wide(spark, [*SERIES, "2024-01-01"], ("s", "p", "n/a")))
        is None
    )


def test_strict_dimension_join_requires_unambiguous_values(spark):
    facts = spark.createDataFrame([("a",), ("b",)], "store_id string")

    def make_store_dim(*rows):
        return Dimension(
            spark.createDataFrame(rows, ["store_id", "region"]), "store_id", "region"
        )

    joined_df = make_store_dim(("a", "Coast"), ("a", "Coast"), ("a", None)).attach_only(
        facts
    )
    assert column(joined_df, "region", "store_id") == ["Coast", None]
    with pytest.raises(ValueError, match="more than one region"):
        make_store_dim(("a", "Coast"), ("a", "coast")).attach_only(facts)


def test_densify_fills_gaps_only_within_each_series_date_range(spark):
    rows = [("s", "p", date(2024, 1, 1), 1.0), ("s", "p", date(2024, 1, 4), 4.0)]
    rows.append(("s", "q", date(2024, 1, 9), 9.0))
    panel = spark.createDataFrame(rows, [*SERIES, "date", "units_sold"])

    assert column(densify(panel), "units_sold") == [1, None, None, 4, 9]


def test_require_unique_rejects_duplicate_keys(spark):
    panel = spark.createDataFrame([("s", "p", date(2024, 1, 1))], [*SERIES, "date"])
    require_unique(panel)
    with pytest.raises(ValueError, match="do not identify a row"):
        require_unique(panel.union(panel))
