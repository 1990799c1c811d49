"""Tests for keyed tables, scratch storage and job outputs."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.operators.joins import BROADCAST_ROWS_SETTING, join_lookup
from panelcast.runtime import files, scratch
from panelcast.sources import keyed_table
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import JobOutput
from tests.support import physical_plan, settings

SCHEMA = "name string, date date, units int"
JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name", "date"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def collect_sorted(df):
    return sorted(tuple(row) for row in df.collect())


def test_missing_table_reads_as_empty(table, rows):
    assert not table.exists()
    assert table.read().dtypes == rows().dtypes
    assert collect_sorted(table.read()) == []


def test_upsert_inserts_updates_deletes_and_reinserts_rows(table, rows):
    table.replace(rows(("a", JANUARY, 1), ("b", JANUARY, 2), ("c", MARCH, 3)))
    table.upsert(
        rows(("a", JANUARY, None), ("d", MARCH, 4)), deleted=rows(("b", JANUARY, 2))
    )
    table.upsert(rows())
    assert collect_sorted(table.read()) == [
        ("a", JANUARY, None),
        ("c", MARCH, 3),
        ("d", MARCH, 4),
    ]

    table.upsert(rows(("b", JANUARY, 5)), deleted=rows(("d", MARCH, 4)))
    assert collect_sorted(table.read()) == [
        ("a", JANUARY, None),
        ("b", JANUARY, 5),
        ("c", MARCH, 3),
    ]


def test_uncommitted_write_is_not_visible(table, rows, monkeypatch):
    table.replace(rows(("a", JANUARY, 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        table.upsert(rows(("a", JANUARY, 2), ("b", MARCH, 2)))

    assert collect_sorted(table.read()) == [("a", JANUARY, 1)]
    table.upsert(rows(("a", JANUARY, 3)))
    assert collect_sorted(table.read()) == [("a", JANUARY, 3)]
    assert len(table.obsolete_folders()) == 1


def test_small_upserts_skip_unchanged_partitions_and_bound_file_count(
    table, rows, tmp_path
):
    table.replace(rows(("a", JANUARY, 1), ("b", MARCH, -1), ("c", MARCH, -1)))
    january_files = table.read([JANUARY]).inputFiles()
    table.upsert(rows(), deleted=rows(("c", MARCH, -1)))
    update_df = scratch.stage(rows(("b", MARCH, 0)), "change")
    for units in range(40):
        table.upsert(update_df.withColumn("units", lit(units)))

    assert collect_sorted(table.read()) == [("a", JANUARY, 1), ("b", MARCH, 39)]
    assert table.read([JANUARY]).inputFiles() == january_files
    assert len(list(tmp_path.rglob("*.parquet"))) <= keyed_table.MAX_LAYERS + 4


def test_empty_upsert_writes_nothing(table, rows, tmp_path):
    table.replace(rows(("a", JANUARY, 1)))
    paths_before = sorted(tmp_path.rglob("*"))
    table.upsert(rows())
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_previous_run_directories_are_listed_as_obsolete_but_retained(
    spark, table, rows, tmp_path
):
    table.replace(rows(("a", JANUARY, 1)))
    (first_run_dir,) = (tmp_path / "table" / "data").iterdir()
    reopened_table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, table.key)
    for units in range(3):
        reopened_table.replace(rows(("a", MARCH, units)))

    assert collect_sorted(table.read()) == [("a", MARCH, 2)]
    assert str(first_run_dir) in table.obsolete_folders()


def test_lookup_prunes_partitions_and_buckets(spark, table, rows):
    with settings(spark, {keyed_table.BUCKETS_SETTING: "4"}):
        table.replace(
            rows(*((f"n{n}", day, n) for n in range(40) for day in (JANUARY, MARCH)))
        )
    probe_df = rows(("n7", MARCH, 0))
    one_day_df, all_days_df = (
        table.matching(probe_df.select(keys)) for keys in (["name", "date"], ["name"])
    )

    assert collect_sorted(one_day_df) == [("n7", MARCH, 7)] and all_days_df.count() == 2
    assert [len(df.inputFiles()) for df in (one_day_df, all_days_df, table.read())] == [
        1,
        2,
        8,
    ]


def test_merge_on_read_joins_only_changed_partitions(spark, table, rows, monkeypatch):
    table.replace(rows(("a", JANUARY, 1), ("a", MARCH, 2)))
    table.upsert(rows(("a", MARCH, 3)))
    joined_rows = []

    def spy_join_lookup(base_df, *args, **kwargs):
        joined_rows.extend(collect_sorted(base_df.select(table.columns)))
        return join_lookup(base_df, *args, **kwargs)

    monkeypatch.setattr(keyed_table, "join_lookup", spy_join_lookup)
    assert collect_sorted(table.read()) == [("a", JANUARY, 1), ("a", MARCH, 3)]
    assert joined_rows == [("a", MARCH, 2)]


def test_workspace_is_removed_on_context_exit(spark):
    with scratch.workspace(spark, "steps") as stage:
        path, *_ = stage(spark.range(3), "numbers").inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_small_lookup_with_wide_rows_is_not_broadcast(spark):
    facts_df = spark.range(10)
    lookup_df = spark.range(50)
    with settings(spark, {BROADCAST_ROWS_SETTING: "100"}):
        narrow_plan, wide_plan = (
            physical_plan(
                join_lookup(
                    facts_df, lookup_df.withColumn("label", lit("x" * size)), ["id"]
                )
            )
            for size in (10, 300)
        )
    assert "Broadcast" in narrow_plan and "Broadcast" not in wide_plan


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    output = JobOutput(spark, str(tmp_path))
    output.write_table(spark.range(5), "numbers")

    assert (
        output.write_table(spark.range(2), "numbers").agg(F.max("id")).first()[0] == 1
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("name", ["", ".", "..", "../sibling", "/absolute"])
def test_output_path_must_be_inside_output_dir(spark, tmp_path, name):
    with pytest.raises(ValueError):
        JobOutput(spark, str(tmp_path)).path(name)


def test_write_draft_deletes_staged_files_incrementally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "SLICE_BYTES_PER_CORE", 1)
    output = JobOutput(spark, str(tmp_path))
    observed_states = []
    output.write_table(spark.range(100, 110), "even")

    with scratch.draft(spark.range(30, numPartitions=3), "numbers") as draft:
        staged_paths = draft.rows.inputFiles()

        def filter_even_ids(df):
            remaining_files = sum(files.exists(spark, path) for path in staged_paths)
            observed_states.append(
                (remaining_files, (tmp_path / "even" / "_SUCCESS").exists())
            )
            return df.filter("id % 2 = 0")

        written_df = output.write_draft(draft, filter_even_ids, "even")

    # The first _SUCCESS marker belongs to the table being overwritten.
    assert observed_states == [(3, True), (2, False), (1, False), (0, True)]
    assert collect_sorted(written_df) == [(i,) for i in range(0, 30, 2)]
