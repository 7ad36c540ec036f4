"""The command line lists every job and runs one over landed tables."""

import os
import tempfile

from tables import data_root

from panelkit.__main__ import jobs, main


def test_jobs_are_listed():
    names = jobs()
    assert {"state_extract", "county_extract", "respiratory_extract", "weekly_deaths"} <= set(names)
    assert "dir" not in names


def test_job_runs_and_writes(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="panelkit-cli-"), "weekly_deaths")
    main(["weekly_deaths", "--root", data_root("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["date", "jurisdiction_residence", "weekly_covid_deaths", "covid_pct_of_total"]
    assert written.count() > 0
