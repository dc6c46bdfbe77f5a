"""The command line: listing jobs and running one to Parquet."""

from __future__ import annotations

import os

import pytest

from cabline import cli
from cabline.plans import exploration


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"fare_by_hour", "curate_silver", "train_fare_models", "latest_runs"} <= names
    assert "train" not in names


def test_run_writes_the_whole_result(spark, small_tables, tmp_path):
    out = os.path.join(tmp_path, "fare_by_hour")
    assert cli.main(["run", "fare_by_hour", small_tables, out]) == 0
    stored = spark.read.parquet(out)
    direct = exploration.fare_by_hour(spark, small_tables)
    assert stored.columns == direct.columns
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_unknown_job_is_refused(small_tables):
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", small_tables, "/unused"])
