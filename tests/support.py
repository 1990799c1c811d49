"""Helpers shared by the tests."""

from __future__ import annotations

import csv
import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from panelcast.equivalent_sql import load_equivalent_sql, prepend_views
from panelcast.runtime import files


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def expected_rows(folder: str, query_name: str) -> pa.Table:
    return run_sql(folder, load_equivalent_sql(query_name))


def select(folder: str, views: str, statement: str) -> pa.Table:
    """Run a SQL statement with the named library queries available as views."""
    return run_sql(folder, prepend_views(f"-- uses: {views}\n{statement}\n"))


def as_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by all columns except floating-point and nested ones."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return (table.sort_by(sort_keys) if sort_keys else table).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    pd.testing.assert_frame_equal(
        as_pandas(actual), as_pandas(expected), rtol=tolerance, atol=tolerance
    )


def column(df: DataFrame, name: str, order: str = "date") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def read_report(output_dir: Path, name: str):
    return json.loads(
        (output_dir / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read a folder of CSV files without Spark."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_before_commit_to(table_name: str):
    """Simulate a crash after data is written to a keyed table but before it is committed."""
    original_write_text = files.write_text

    def fail_on_commit(spark, path, *args):
        if f"/{table_name}/commits/" in path:
            raise Stopped(table_name)
        original_write_text(spark, path, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", fail_on_commit)
        with pytest.raises((Stopped, StreamingQueryException), match=table_name):
            yield


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str | None]):
    """Temporarily override the Spark session config. A value of None unsets the key."""

    def apply_config(config):
        for name, value in config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_config = {name: spark.conf.get(name, None) for name in overrides}
    apply_config(overrides)
    try:
        yield
    finally:
        apply_config(original_config)
