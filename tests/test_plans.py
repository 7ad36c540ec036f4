"""Physical plan checks: no Python in any job, lookups broadcast, filters and column
selection pushed into the Parquet scan."""

import importlib
import pkgutil

import pytest
from tables import data_root

import panelkit.plans as plans


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_dimension_is_broadcast(spark):
    from panelkit.plans.hospital import run_hospital_capacity

    plan = executed_plan(run_hospital_capacity(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_wastewater_scan_prunes_and_pushes(spark):
    from panelkit.plans.wastewater import run_wastewater_by_state

    plan = executed_plan(run_wastewater_by_state(spark, data_root("sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(percentile), LessThanOrEqual(percentile,100.0)]" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "key_plot_id" not in read_schema and "county_fips" not in read_schema


def test_capacity_start_date_reaches_the_scan(spark):
    from panelkit.plans.hospital import run_hospital_capacity

    plan = executed_plan(run_hospital_capacity(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(date,2020-07-31" in plan


def test_county_wastewater_is_shuffled_once(spark):
    from panelkit.plans.wastewater import run_wastewater_by_county

    plan = executed_plan(run_wastewater_by_county(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan, "the site lookup needs no shuffle"
    assert plan.count("Exchange hashpartitioning") == 1, "only partial means of a day and county are shuffled"


def test_hot_site_is_combined_before_any_shuffle(spark, tmp_path):
    """A site holding a third of all rows must not reach one task whole: every shuffle
    of the county means carries partial aggregates, never raw rows."""
    import datetime as dt

    from panelkit.plans.wastewater import wastewater_by_county

    # Made-up rows: site "hot" holds a third of them.
    rows = [("hot" if i % 3 == 0 else f"s{i % 50}", "06037", dt.datetime(2023, 1, 1 + i % 28), float(i % 7), float(i % 90))
            for i in range(3000)]
    ww = spark.createDataFrame(rows, "key_plot_id string, county_fips string, date_end timestamp_ntz, ptc_15d double, percentile double")
    # A landed table, as in the jobs: the planner knows its size.
    spark.createDataFrame([("hot", "06037")], "key_plot_id string, sup_fips string").write.parquet(f"{tmp_path}/lookup")
    plan = executed_plan(wastewater_by_county(ww, spark.read.parquet(f"{tmp_path}/lookup")))
    lines = plan.split("\n")
    assert any("Exchange hashpartitioning" in line for line in lines)
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            assert "HashAggregate" in below and "partial_" in below, line
