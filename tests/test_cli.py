"""The command-line runner: job lookup, own outputs, generic Parquet output."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from farebox.__main__ import available_jobs, main, run
from farebox.plans import cab, market
from tests.conftest import rows_of


def test_every_plan_job_is_available():
    jobs = available_jobs()
    assert {"cab_monthly_metrics", "tip_trend", "stream_tip_trend", "airport_trip_trends"} <= set(jobs)
    assert len(jobs) >= 90


def test_job_with_own_outputs_writes_its_reports(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["cab_monthly_metrics", small, "--out", out])
    assert len(glob.glob(f"{out}/final/service=*/*.csv")) == 2


def test_other_jobs_write_their_result_as_parquet(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    run(spark, "airport_trip_trends", small, out)
    assert rows_of(spark.read.parquet(out)) == rows_of(market.airport_trip_trends(spark, small))


def test_unknown_job_names_the_known_ones(spark, small):
    with pytest.raises(SystemExit, match="cab_monthly_metrics"):
        run(spark, "no_such_job", small)


def test_show_without_out(spark, small, capsys):
    run(spark, "cab_rate_code_metrics", small, rows=3)
    assert "RatecodeID" in capsys.readouterr().out
    assert cab.cab_rate_code_metrics(spark, small).count() > 3


def test_list_prints_job_names(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "cab_monthly_metrics" in names and names == sorted(names)
    with pytest.raises(SystemExit):
        main(["cab_monthly_metrics"])
