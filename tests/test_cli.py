"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

from conftest import data_dir

from shoplens import cli


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["top_customers_by_spend", "--base", data_dir("sf0.001"), "--param", "n=5", "--out", out])
    assert spark.read.parquet(out).count() == 5
