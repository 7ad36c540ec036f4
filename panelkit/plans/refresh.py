"""The whole dashboard refresh: build the state, county and
respiratory extracts and write them as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.county import build_county_panel, county_extract
from panelkit.plans.respiratory import STRATA, respiratory_extract
from panelkit.plans.state import build_state_panel, state_extract
from panelkit.sources import read_table, run_dir, write_extract

EXTRACT_FILES = {
    "states": "covid_dashboard_states",
    "counties": "covid_dashboard_counties",
    "respiratory": "covid_dashboard_resp_illnesses",
}


def build_extracts(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, list]]:
    """The three extracts with the order each is written in."""
    states = state_extract(build_state_panel(spark, root), read_table(spark, root, "wastewater"))
    panel, county_ww = build_county_panel(spark, root)
    counties = county_extract(panel, county_ww)
    resp = respiratory_extract(read_table(spark, root, "respiratory"))
    return {
        "states": (states, [F.col("date"), F.col("State").asc_nulls_last()]),
        "counties": (counties, [F.col("date"), F.col("fips_code")]),
        "respiratory": (resp, [F.col(c).asc_nulls_last() for c in STRATA]),
    }


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the three extracts under ``out_dir`` and return one row per extract with
    its path and the number of data rows read back from the written files."""
    summary = None
    for name, (df, order) in build_extracts(spark, root).items():
        path = f"{out_dir.rstrip('/')}/{EXTRACT_FILES[name]}"
        write_extract(df, path, order)
        written = spark.read.csv(path, header=True, multiLine=True, escape='"')
        row = written.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("extract"), F.lit(path).alias("path"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


def run_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_refresh(spark, root, run_dir(spark, "dashboard_refresh"))
