"""Weekly case counts per jurisdiction code.

The feed reports New York City apart from New York state, plus territories and freely
associated states that the state dimension lacks.  State rows keep only the 50 states
and DC; the national total counts every code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import recode, shift_date, strict_sum, to_day
from panelkit.operators.aggregates import merge_regions, with_total
from panelkit.operators.joins import name_codes
from panelkit.sources import read_table

# City programmes folded into their state before summing (exact match).
CITY_CODES = {"NYC": "NY"}
NATION = "United States"
REPORT_SHIFT_DAYS = 3


def merged_cases(cases: DataFrame) -> DataFrame:
    """Weekly cases and deaths per code with New York City folded into New York."""
    rows = cases.select(to_day("end_date").alias("date"), "state", "new_cases", "new_deaths")
    out = merge_regions(
        rows,
        "state",
        CITY_CODES,
        ["date", "state"],
        [strict_sum("new_cases").cast("bigint").alias("new_cases"), strict_sum("new_deaths").cast("bigint").alias("new_deaths")],
    )
    return out


def weekly_state_cases(cases: DataFrame, states: DataFrame, shift_days: int = REPORT_SHIFT_DAYS) -> DataFrame:
    """Weekly new cases per state plus a national row, dated ``shift_days`` after the
    reporting week ends.

    One grouping-set pass gives both levels.  Strict sums compose, so the national
    value (NULL if any code's sum is NULL) equals the strict sum over all rows of the
    date.  State rows then keep only codes of the state dimension.
    """
    rows = cases.select(
        to_day("end_date").alias("date"), recode("state", CITY_CODES).alias("code"), "new_cases"
    )
    both = with_total(
        rows, ["date"], "code", [strict_sum("new_cases").cast("bigint").alias("new_cases")], flag_col="is_total"
    )
    # One pass over the aggregate: totals keep their rows, codes keep theirs only when
    # the state dimension names them.
    named = name_codes(both, "code", states, "state_code", "state_name", "State")
    kept = named.where(F.col("is_total") | F.col("State").isNotNull())
    return kept.select(
        shift_date("date", shift_days).alias("date"),
        F.when(F.col("is_total"), F.lit(NATION)).otherwise(F.col("State")).alias("State"),
        "new_cases",
    )


def known_code_rows(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Case rows whose code is a state or DC, named; every other code is dropped."""
    named = name_codes(cases, "state", states, "state_code", "state_name", "state_name", drop_unknown=True)
    return named.select("state", "state_name", to_day("end_date").alias("date"), "new_cases")


def national_two_stage(cases: DataFrame) -> DataFrame:
    """National weekly cases re-summed from per-code sums (New York City folded into New
    York first); strict sums compose, so NULL anywhere below gives NULL."""
    per_code = merged_cases(cases)
    return per_code.groupBy("date").agg(strict_sum("new_cases").cast("bigint").alias("new_cases"))


def recoded_codes(cases: DataFrame) -> DataFrame:
    """Every distinct jurisdiction code with the code it is counted under."""
    codes = cases.select("state").distinct()
    return codes.select("state", recode("state", CITY_CODES).alias("counted_as"))


def run_agg_two_stage(spark: SparkSession, root: str) -> DataFrame:
    return national_two_stage(read_table(spark, root, "state_cases"))


def run_recode_values(spark: SparkSession, root: str) -> DataFrame:
    return recoded_codes(read_table(spark, root, "state_cases"))


def run_weekly_state_cases(spark: SparkSession, root: str) -> DataFrame:
    return weekly_state_cases(read_table(spark, root, "state_cases"), read_table(spark, root, "state_names"))


def run_agg_merge_regions(spark: SparkSession, root: str) -> DataFrame:
    return merged_cases(read_table(spark, root, "state_cases"))


def run_join_known_codes(spark: SparkSession, root: str) -> DataFrame:
    return known_code_rows(read_table(spark, root, "state_cases"), read_table(spark, root, "state_names"))


AGG_MERGE_REGIONS_SQL = """
SELECT CAST(end_date AS DATE) AS date,
  CASE WHEN state = 'NYC' THEN 'NY' ELSE state END AS state,
  CAST(CASE WHEN count(new_cases) = count(*) THEN sum(new_cases) END AS BIGINT) AS new_cases,
  CAST(CASE WHEN count(new_deaths) = count(*) THEN sum(new_deaths) END AS BIGINT) AS new_deaths
FROM state_cases GROUP BY 1, 2
"""

WEEKLY_STATE_CASES_SQL = """
WITH c AS (
  SELECT CAST(end_date AS DATE) AS date, CASE WHEN state = 'NYC' THEN 'NY' ELSE state END AS code,
    CAST(CASE WHEN count(new_cases) = count(*) THEN sum(new_cases) END AS BIGINT) AS new_cases
  FROM state_cases GROUP BY 1, 2
)
SELECT CAST(c.date + 3 AS DATE) AS date, s.state_name AS State, c.new_cases
FROM c JOIN state_names s ON upper(c.code) = upper(s.state_code)
UNION ALL
SELECT CAST(date + 3 AS DATE), 'United States',
  CAST(CASE WHEN count(new_cases) = count(*) THEN sum(new_cases) END AS BIGINT)
FROM c GROUP BY date
"""

JOIN_KNOWN_CODES_SQL = """
SELECT c.state, s.state_name, CAST(c.end_date AS DATE) AS date, c.new_cases
FROM state_cases c JOIN state_names s ON upper(c.state) = upper(s.state_code)
"""

AGG_TWO_STAGE_SQL = (
    "SELECT date, CAST(CASE WHEN count(new_cases) = count(*) THEN sum(new_cases) END AS BIGINT) AS new_cases FROM ("
    + AGG_MERGE_REGIONS_SQL
    + ") GROUP BY date"
)

RECODE_VALUES_SQL = """
SELECT state, CASE WHEN state = 'NYC' THEN 'NY' ELSE state END AS counted_as FROM (SELECT DISTINCT state FROM state_cases)
"""


def reported_weeks(cases: DataFrame, shift_days: int = REPORT_SHIFT_DAYS) -> DataFrame:
    """Each distinct reporting week end with the date the reports are dated by: a fixed
    shift, not a snap to a weekday."""
    weeks = cases.select(to_day("end_date").alias("end_date")).distinct()
    return weeks.select("end_date", shift_date("end_date", shift_days).alias("reported"))


def run_shift_date(spark: SparkSession, root: str) -> DataFrame:
    return reported_weeks(read_table(spark, root, "state_cases"))


SHIFT_DATE_SQL = "SELECT end_date, CAST(end_date + 3 AS DATE) AS reported FROM (SELECT DISTINCT CAST(end_date AS DATE) AS end_date FROM state_cases)"
