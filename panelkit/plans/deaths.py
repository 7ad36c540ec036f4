"""Provisional death counts: the weekly series of the state extract and a check of
national counts against their parts.

The feed mixes period types (weekly, monthly, total) and overlapping places: New York
appears as the state without the city, the city alone, and the two combined; ten HHS
regions and the nation appear as rows of their own.  Counts of 1-9 are suppressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import recode, to_day
from panelkit.operators.filters import exclude_pattern, exclude_values
from panelkit.sources import read_table

# Components that the combined "New York and New York City" row already covers.
NEW_YORK_PARTS = ["New York", "New York City"]
NEW_YORK_COMBINED = {"New York and New York City": "New York"}
NATION = "United States"
REGION_PATTERN = "Region"


def weekly_deaths(deaths: DataFrame) -> DataFrame:
    """Weekly COVID deaths per jurisdiction dated by period end, New York counted once.

    The components are dropped before the combined row is renamed, so the renamed row
    survives.  Regions and the nation pass through; no total is computed.
    """
    weekly = deaths.where(F.col("group") == F.lit("weekly"))
    kept = exclude_values(weekly, "jurisdiction_residence", NEW_YORK_PARTS)
    return kept.select(
        to_day("data_period_end").alias("date"),
        recode("jurisdiction_residence", NEW_YORK_COMBINED).alias("jurisdiction_residence"),
        F.col("covid_deaths").alias("weekly_covid_deaths"),
        "covid_pct_of_total",
    )


def _death_rows(deaths: DataFrame) -> DataFrame:
    return deaths.select(
        "jurisdiction_residence", "group", to_day("data_period_end").alias("date"), "covid_deaths"
    )


def without_new_york_parts(deaths: DataFrame) -> DataFrame:
    """All death rows except the two New York components; unlabeled rows stay."""
    return _death_rows(exclude_values(deaths, "jurisdiction_residence", NEW_YORK_PARTS))


def without_regions(deaths: DataFrame) -> DataFrame:
    """All death rows except regional aggregates ("Region" in the name); unlabeled rows stay."""
    return _death_rows(exclude_pattern(deaths, "jurisdiction_residence", REGION_PATTERN))


def national_consistency(deaths: DataFrame, states: DataFrame) -> DataFrame:
    """Per week, the national count against the sum of its state-level parts.

    Parts are the 50 states and DC as named in the state dimension (New York without
    the city) plus New York City.  Suppressed parts are counted, not guessed.
    """
    weekly = deaths.where(F.col("group") == F.lit("weekly")).distinct()
    names = states.select(F.col("state_name").alias("__part")).distinct()
    tagged = weekly.join(names, weekly["jurisdiction_residence"] == F.col("__part"), "left")
    is_part = F.col("__part").isNotNull() | (F.col("jurisdiction_residence") == F.lit("New York City"))
    per_week = tagged.groupBy(to_day("data_period_end").alias("date")).agg(
        F.max(F.when(F.col("jurisdiction_residence") == F.lit(NATION), F.col("covid_deaths"))).alias("us_deaths"),
        F.coalesce(F.sum(F.when(is_part, F.col("covid_deaths"))), F.lit(0)).cast("bigint").alias("parts_sum"),
        F.count(F.when(is_part & F.col("covid_deaths").isNull(), F.lit(1))).alias("n_suppressed"),
    )
    return per_week.select(
        "date",
        "us_deaths",
        "parts_sum",
        "n_suppressed",
        (F.col("us_deaths") - F.col("parts_sum")).alias("difference"),
    )


def run_weekly_deaths(spark: SparkSession, root: str) -> DataFrame:
    return weekly_deaths(read_table(spark, root, "death_counts"))


def run_filter_exclude_values(spark: SparkSession, root: str) -> DataFrame:
    return without_new_york_parts(read_table(spark, root, "death_counts"))


def run_filter_exclude_pattern(spark: SparkSession, root: str) -> DataFrame:
    return without_regions(read_table(spark, root, "death_counts"))


def run_death_counts_consistency(spark: SparkSession, root: str) -> DataFrame:
    return national_consistency(read_table(spark, root, "death_counts"), read_table(spark, root, "state_names"))


WEEKLY_DEATHS_SQL = """
SELECT CAST(data_period_end AS DATE) AS date,
  CASE WHEN jurisdiction_residence = 'New York and New York City' THEN 'New York'
       ELSE jurisdiction_residence END AS jurisdiction_residence,
  covid_deaths AS weekly_covid_deaths, covid_pct_of_total
FROM death_counts
WHERE "group" = 'weekly'
  AND NOT coalesce(jurisdiction_residence IN ('New York', 'New York City'), false)
"""

FILTER_EXCLUDE_VALUES_SQL = """
SELECT jurisdiction_residence, "group", CAST(data_period_end AS DATE) AS date, covid_deaths
FROM death_counts
WHERE NOT coalesce(jurisdiction_residence IN ('New York', 'New York City'), false)
"""

FILTER_EXCLUDE_PATTERN_SQL = """
SELECT jurisdiction_residence, "group", CAST(data_period_end AS DATE) AS date, covid_deaths
FROM death_counts
WHERE NOT coalesce(contains(jurisdiction_residence, 'Region'), false)
"""

DEATH_COUNTS_CONSISTENCY_SQL = """
WITH w AS (SELECT DISTINCT * FROM death_counts WHERE "group" = 'weekly'),
parts AS (SELECT state_name AS p FROM state_names UNION SELECT 'New York City'),
t AS (SELECT w.*, parts.p IS NOT NULL AS is_part FROM w LEFT JOIN parts ON w.jurisdiction_residence = parts.p),
g AS (
  SELECT CAST(data_period_end AS DATE) AS date,
    max(CASE WHEN jurisdiction_residence = 'United States' THEN covid_deaths END) AS us_deaths,
    CAST(coalesce(sum(CASE WHEN is_part THEN covid_deaths END), 0) AS BIGINT) AS parts_sum,
    count(CASE WHEN is_part AND covid_deaths IS NULL THEN 1 END) AS n_suppressed
  FROM t GROUP BY 1
)
SELECT date, us_deaths, parts_sum, n_suppressed, us_deaths - parts_sum AS difference FROM g
"""


def shared_names(deaths: DataFrame) -> DataFrame:
    """The death feed's columns under the names the state panel shares."""
    return deaths.select(
        to_day("data_period_end").alias("date"), "jurisdiction_residence", "group", "covid_deaths", "covid_pct_of_total"
    ).withColumnsRenamed({"jurisdiction_residence": "place", "covid_deaths": "weekly_covid_deaths"})


def run_rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return shared_names(read_table(spark, root, "death_counts"))


RENAME_COLUMNS_SQL = """
SELECT CAST(data_period_end AS DATE) AS date, jurisdiction_residence AS place, "group",
  covid_deaths AS weekly_covid_deaths, covid_pct_of_total
FROM death_counts
"""
