from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from panelcast import catalog, cli
from tests.support import read_csv_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_every_task_is_listed_with_a_summary(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()

    assert [line.split()[0] for line in lines] == list(catalog.discover_tasks())
    assert all(line.endswith(".") for line in lines)


def test_query_output_is_written_under_query_name(chain_folder, tmp_path):
    cli.main(
        ["run", "dimension_describe", chain_folder, str(tmp_path), "--format", "csv"]
    )
    assert len(read_csv_rows(tmp_path / "dimension_describe")) == 4


def test_job_writes_its_own_outputs(chain_folder, tmp_path):
    cli.main(["run", "ingest_dimensions", chain_folder, str(tmp_path)])

    assert pq.read_table(tmp_path / "products").num_rows == 6
    assert not (tmp_path / "ingest_dimensions").exists()


def test_unknown_task_name_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_query", "input", "output"])
