"""Weekly test positivity, a feed that is re-published at every posting.

Each posting repeats all earlier weeks and revises the latest ones, so a job must
choose its vintage: one fixed posting (the state extract), the latest posting known on
a day (as-of view), or the spread between first and latest publication (revisions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import to_day
from panelkit.operators.filters import at_vintage, date_range
from panelkit.sources import read_table

EXTRACT_POSTING = "2023-08-09"
NATIONAL_LEVEL = "National"
ASOF_DAY = "2023-08-20"


def posting_rows(testing: DataFrame, posted: str = EXTRACT_POSTING) -> DataFrame:
    """All levels as published in one posting (by date part), not the latest before it."""
    return at_vintage(testing, "posted", posted).select(
        "level", to_day("mmwrweek_end").alias("date"), "percent_pos", "number_tested"
    )


def national_testing(testing: DataFrame, posted: str = EXTRACT_POSTING, place: str = "United States") -> DataFrame:
    """National positivity and test counts of one posting, dated by week end."""
    rows = at_vintage(testing.where(F.col("level") == F.lit(NATIONAL_LEVEL)), "posted", posted)
    return rows.select(
        to_day("mmwrweek_end").alias("date"),
        F.lit(place).alias("State"),
        F.col("percent_pos").alias("weekly_test_positivity"),
        F.col("number_tested").alias("weekly_tests"),
    )


def as_of(testing: DataFrame, day: str | dt.date = ASOF_DAY) -> DataFrame:
    """Positivity per level and week as known on ``day``: the latest posting on or
    before it.  A NULL value of that posting stays NULL (no older value is used)."""
    known = date_range(testing, "posted", end=day)
    latest = known.groupBy("level", to_day("mmwrweek_end").alias("date")).agg(
        F.max_by(F.struct("posted", "percent_pos", "number_tested"), F.col("posted")).alias("v")
    )
    return latest.select(
        "level", "date", to_day("v.posted").alias("posted"), "v.percent_pos", "v.number_tested"
    )


def revisions(testing: DataFrame) -> DataFrame:
    """How much each week's value moved between its first and its latest posting."""
    per_week = testing.groupBy("level", to_day("mmwrweek_end").alias("date")).agg(
        F.countDistinct("posted").alias("n_postings"),
        F.min_by(F.struct("posted", "percent_pos"), F.col("posted")).alias("f"),
        F.max_by(F.struct("posted", "percent_pos"), F.col("posted")).alias("l"),
    )
    return per_week.select(
        "level",
        "date",
        "n_postings",
        to_day("f.posted").alias("first_posted"),
        to_day("l.posted").alias("last_posted"),
        F.col("f.percent_pos").alias("first_percent_pos"),
        F.col("l.percent_pos").alias("last_percent_pos"),
        (F.col("l.percent_pos") - F.col("f.percent_pos")).alias("revision"),
    )


def run_national_testing(spark: SparkSession, root: str) -> DataFrame:
    return national_testing(read_table(spark, root, "test_positivity"))


def run_filter_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return posting_rows(read_table(spark, root, "test_positivity"))


def run_testing_asof(spark: SparkSession, root: str) -> DataFrame:
    return as_of(read_table(spark, root, "test_positivity"))


def run_testing_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions(read_table(spark, root, "test_positivity"))


NATIONAL_TESTING_SQL = """
SELECT CAST(mmwrweek_end AS DATE) AS date, 'United States' AS State,
  percent_pos AS weekly_test_positivity, number_tested AS weekly_tests
FROM test_positivity
WHERE level = 'National' AND CAST(posted AS DATE) = DATE '2023-08-09'
"""

FILTER_SNAPSHOT_SQL = """
SELECT level, CAST(mmwrweek_end AS DATE) AS date, percent_pos, number_tested
FROM test_positivity WHERE CAST(posted AS DATE) = DATE '2023-08-09'
"""

TESTING_ASOF_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY level, CAST(mmwrweek_end AS DATE) ORDER BY posted DESC) AS rn
  FROM test_positivity WHERE CAST(posted AS DATE) <= DATE '2023-08-20'
)
SELECT level, CAST(mmwrweek_end AS DATE) AS date, CAST(posted AS DATE) AS posted, percent_pos, number_tested
FROM k WHERE rn = 1
"""

TESTING_REVISIONS_SQL = """
WITH r AS (
  SELECT level, CAST(mmwrweek_end AS DATE) AS date, posted, percent_pos,
    row_number() OVER (PARTITION BY level, CAST(mmwrweek_end AS DATE) ORDER BY posted) AS rf,
    row_number() OVER (PARTITION BY level, CAST(mmwrweek_end AS DATE) ORDER BY posted DESC) AS rl
  FROM test_positivity
)
SELECT level, date, count(DISTINCT posted) AS n_postings,
  CAST(min(posted) AS DATE) AS first_posted, CAST(max(posted) AS DATE) AS last_posted,
  max(CASE WHEN rf = 1 THEN percent_pos END) AS first_percent_pos,
  max(CASE WHEN rl = 1 THEN percent_pos END) AS last_percent_pos,
  max(CASE WHEN rl = 1 THEN percent_pos END) - max(CASE WHEN rf = 1 THEN percent_pos END) AS revision
FROM r GROUP BY level, date
"""


def national_rows(testing: DataFrame) -> DataFrame:
    """Every posting of the national level (exact, case-sensitive match), with the
    posting reduced to its date."""
    rows = testing.where(F.col("level") == F.lit(NATIONAL_LEVEL))
    return rows.select(
        to_day("mmwrweek_end").alias("date"), to_day("posted").alias("posted"), "percent_pos", "number_tested"
    )


def run_filter_equals(spark: SparkSession, root: str) -> DataFrame:
    return national_rows(read_table(spark, root, "test_positivity"))


def run_cast_to_date(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "test_positivity").select(F.col("posted"), to_day("posted").alias("posted_date")).distinct()


def run_constant_column(spark: SparkSession, root: str) -> DataFrame:
    return national_testing(read_table(spark, root, "test_positivity")).select("date", "State")


FILTER_EQUALS_SQL = """
SELECT CAST(mmwrweek_end AS DATE) AS date, CAST(posted AS DATE) AS posted, percent_pos, number_tested
FROM test_positivity WHERE level = 'National'
"""

CAST_TO_DATE_SQL = "SELECT DISTINCT posted, CAST(posted AS DATE) AS posted_date FROM test_positivity"

CONSTANT_COLUMN_SQL = "SELECT date, State FROM (" + NATIONAL_TESTING_SQL + ")"
