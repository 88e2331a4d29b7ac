"""The command line runs a job and writes its result."""

import os
import tempfile

import pytest

from reelspark import jobs
from reelspark.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    out = os.path.join(work, "out")
    assert main(["--checkpoint-dir", os.path.join(work, "ck"), "top_genre_by_decade", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "movies_by_year" in job_names() and "collaborators" in job_names()


def test_jobs_go_on_from_a_store(spark, sf0001, tmp_path, monkeypatch):
    common = ["--checkpoint-dir", str(tmp_path / "ck"), "--store", str(tmp_path / "store")]
    out = str(tmp_path / "out")
    assert main([*common, "title_catalogue", sf0001, out]) == 0
    # Neither builds the catalogue again.
    monkeypatch.setattr(jobs, "_catalogue", None)
    assert main([*common, "movies_by_year", sf0001, out]) == 0
    years = spark.read.parquet(out).count()
    assert main([*common, "export_yearly_json", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == years > 0
    with pytest.raises(SystemExit):
        main([*common, "top_genre_by_decade", sf0001])
