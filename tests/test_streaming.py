"""Tests that streams match batch results across micro-batches, redeliveries and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from panelcast.streaming import monitors, sales
from panelcast.streaming.feed import FILES_PER_BATCH_SETTING, consume_feed
from tests.chain import chain_tables, write_chain
from tests.support import (
    Stopped,
    assert_same_rows,
    expected_rows,
    settings,
    stopped_before_commit_to,
)

FEED = chain_tables()["sales_feed"]

# Maps each streaming job to the last table it writes in a micro-batch.
STREAMS = {
    sales.stream_sales_upsert: "sales",
    sales.stream_store_daily_stats: "store_daily_stats",
    monitors.stream_outlier_alerts: "outlier_alerts",
    monitors.stream_forecast_error: "forecast_errors",
    monitors.stream_feed_quality: "feed_quality",
}


class FeedFolder:
    """An input directory that simulates sales feed files arriving one at a time."""

    def __init__(self, root):
        self.folder = write_chain(
            root / "input", only=chain_tables().keys() - {"sales_feed"}
        )
        self.output = str(root / "output")
        self._feed = root / "input" / "sales_feed.parquet"
        self._feed.mkdir()

    def deliver(self, reports: pa.Table) -> Path:
        path = self._feed / f"{len(list(self._feed.iterdir()))}.parquet"
        pq.write_table(reports, path)
        return path


@pytest.fixture
def inbox(tmp_path):
    return FeedFolder(tmp_path)


def reports(*entries) -> pa.Table:
    """Build reports for one series from (report ID, January day, units); higher IDs are newer."""
    rows = [
        {
            "report_id": report_id,
            "store_id": "north",
            "product_id": "milk",
            "sale_date": date(2024, 1, day),
            "units_sold": str(units),
            "reported_at": datetime(2024, 2, 1, 0, report_id),
        }
        for report_id, day, units in entries
    ]
    return pa.Table.from_pylist(rows, FEED.schema)


@pytest.mark.parametrize("stream", STREAMS, ids=STREAMS.values())
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(spark, inbox, stream):
    inbox.deliver(FEED[:450])
    stream(spark, inbox.folder, inbox.output)
    inbox.deliver(FEED[350:])
    with stopped_before_commit_to(STREAMS[stream]):
        stream(spark, inbox.folder, inbox.output)

    result_df = stream(spark, inbox.folder, inbox.output)

    assert_same_rows(result_df, expected_rows(inbox.folder, stream.__name__))


def test_parquet_output_contains_each_enriched_report_once_after_replay(
    spark, inbox, monkeypatch
):
    def consume_feed_with_failure(data, output, name, batch_handler):
        def process_batch_then_fail(*args):
            batch_handler(*args)
            raise Stopped

        consume_feed(data, output, name, process_batch_then_fail)

    inbox.deliver(FEED[:450])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(sales, "consume_feed", consume_feed_with_failure)
        sales.stream_enrich_reports(spark, inbox.folder, inbox.output)
    for offset in range(32):
        inbox.deliver(FEED[350 + offset :: 32])
    inbox.deliver(FEED[:10])
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        sales.stream_enrich_reports(spark, inbox.folder, inbox.output)

    actual = pq.read_table(Path(inbox.output) / "enriched_reports").drop_columns(
        "sale_month"
    )
    assert_same_rows(actual, expected_rows(inbox.folder, "stream_enrich_reports"))


def test_file_with_epoch_mtime_is_processed(spark, inbox):
    inbox.deliver(reports((1, 1, 5)))
    sales.stream_store_daily_stats(spark, inbox.folder, inbox.output)
    os.utime(inbox.deliver(reports((2, 2, 6))), (0, 0))

    assert (
        sales.stream_store_daily_stats(spark, inbox.folder, inbox.output).count() == 2
    )


@pytest.mark.parametrize(
    "stream", [sales.stream_store_daily_stats, monitors.stream_outlier_alerts]
)
def test_stream_handles_boundary_dates(spark, inbox, stream):
    boundary_dates = pa.array([date.min, date(1582, 10, 10), date.max])
    inbox.deliver(
        reports((1, 1, 5), (2, 1, 6), (3, 1, 7)).set_column(
            3, "sale_date", boundary_dates
        )
    )

    result_df = stream(spark, inbox.folder, inbox.output)

    assert_same_rows(result_df, expected_rows(inbox.folder, stream.__name__))


def test_late_report_for_earlier_date_retracts_alert(spark, inbox):
    inbox.deliver(reports(*((day, day, 10) for day in range(1, 12)), (12, 12, 90)))
    alerts_df = monitors.stream_outlier_alerts(spark, inbox.folder, inbox.output)
    assert alerts_df.select("date", "direction").collect() == [
        (date(2024, 1, 12), "high")
    ]

    inbox.deliver(reports((13, 1, 200)))
    assert monitors.stream_outlier_alerts(spark, inbox.folder, inbox.output).isEmpty()
