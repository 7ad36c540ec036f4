"""Data-quality reports over the raw feeds: repeated and conflicting reports, and
reporting gaps.  They run before any job resolves the problems they count, so a
data team can see what the cleaning rules are absorbing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import to_day, value_key
from panelkit.operators.windows import series_window
from panelkit.sources import read_table

# Natural key of each raw feed.
FEED_KEYS = {
    "hospital_daily": ["state", "date"],
    "death_counts": ["jurisdiction_residence", "group", "data_period_end"],
    "state_cases": ["state", "end_date"],
    "county_admissions": ["fips_code", "week_end_date"],
    "county_admissions_legacy": ["county_fips", "date_updated"],
    "respiratory": ["week_ending_date", "age_group", "sex", "race_ethnicity", "site", "surveillance_network", "rate_type"],
    "wastewater": ["key_plot_id", "date_end"],
    "site_county": ["key_plot_id"],
}


def duplicate_profile(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct whole rows, distinct keys and keys held by two or more
    different whole rows.

    Whole rows are grouped first (copies collapse in the map-side partial aggregate,
    so a hot group of copies never reaches one task whole), then per key, then once.
    Rows and keys are each held as 128 bits, so a task needs little memory however wide a feed is.
    """
    key, row = value_key(keys, "__key"), value_key(df.columns, "__row")
    whole = df.select(*[c.alias(name) for name, c in (key | row).items()]).groupBy(*key, *row).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = whole.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("__versions"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("__versions") >= 2, F.lit(1))).alias("n_conflicts"),
    )


def duplicate_reports(feeds: dict[str, DataFrame], keys: dict[str, Sequence[str]] = FEED_KEYS) -> DataFrame:
    """:func:`duplicate_profile` of every feed, one row per feed."""
    out = None
    for name, df in feeds.items():
        part = duplicate_profile(df, name, keys[name])
        out = part if out is None else out.unionByName(part)
    return out


def reporting_gaps(hospital: DataFrame) -> DataFrame:
    """Runs of consecutive days without a report between a code's first and last report."""
    days = hospital.select("state", to_day("date").alias("date")).distinct()
    w = series_window(["state"], ["date"])
    nxt = days.withColumn("next", F.lead("date", 1).over(w))
    gaps = nxt.where(F.datediff("next", "date") > 1)
    return gaps.select(
        "state",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", "date") - 1).cast("bigint").alias("gap_days"),
    )


def run_duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_reports({name: read_table(spark, root, name) for name in FEED_KEYS})


def run_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reporting_gaps(read_table(spark, root, "hospital_daily"))


def _profile_sql(table: str, keys: Sequence[str]) -> str:
    k = ", ".join(f'"{c}"' for c in keys)
    return f"""
SELECT '{table}' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(v), 0) AS BIGINT) AS n_distinct, count(*) AS n_keys,
  count(CASE WHEN v >= 2 THEN 1 END) AS n_conflicts
FROM (SELECT {k}, count(*) AS v, sum(c) AS r FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY {k})
"""


DUPLICATE_REPORTS_SQL = "\nUNION ALL\n".join(_profile_sql(t, k) for t, k in FEED_KEYS.items())

REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT state, CAST(date AS DATE) AS date FROM hospital_daily),
n AS (SELECT state, date, lead(date) OVER (PARTITION BY state ORDER BY date) AS nxt FROM d)
SELECT state, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
  CAST(datediff('day', date, nxt) - 1 AS BIGINT) AS gap_days
FROM n WHERE datediff('day', date, nxt) > 1
"""
