"""The command-line runner lists the jobs and stores a job's result."""

import os

from tallyfs.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "traffic_route_totals:" in out and "directory_usage:" in out and "flows:" not in out
    assert len(jobs()) > 40


def test_runs_a_job(spark, sf001, scratch):
    out = os.path.join(scratch, "route_summary")
    assert main(["route_summary", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 2
