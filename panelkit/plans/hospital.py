"""Daily hospital capacity jobs: the capacity table with a national row per date, its
national totals, and the smoothed admissions trend that the state extract reports.

Input is the daily hospital feed (one row per jurisdiction code and day).  Measures
are counts; national totals use the strict rule (NULL if any jurisdiction's value is
missing) except COVID inpatient beds, which skip missing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import add_measures, lenient_sum, saturday_on_or_after, strict_sum, to_day
from panelkit.operators.aggregates import latest_date, with_total
from panelkit.operators.filters import date_range, on_weekday, weekly_plus_latest
from panelkit.operators.joins import name_codes
from panelkit.operators.windows import lagged_pct_change, over_blocks, rolling_mean, rolling_sum
from panelkit.sources import read_table

# Jurisdiction codes the state dimension lacks, named in the reports (exact match).
STATE_OVERRIDES = {
    "AS": "American Samoa",
    "VI": "US Virgin Islands",
    "PR": "Puerto Rico",
    "US": "United States",
}
NATIONAL_CODE = "US"
CAPACITY_START = "2020-07-31"
# A 7-row mean and the mean 7 rows earlier reach back this many rows.
TREND_ROWS = 13

CAPACITY_MEASURES = [
    "inpatient_beds",
    "inpatient_beds_used",
    "inpatient_beds_used_covid",
    "total_staffed_adult_icu_beds",
    "staffed_adult_icu_bed_occupancy",
    "staffed_icu_adult_patients_confirmed_covid",
    "previous_day_hospitalizations",
]
LENIENT_MEASURES = {"inpatient_beds_used_covid"}
ADULT = "previous_day_admission_adult_covid_confirmed"
PEDIATRIC = "previous_day_admission_pediatric_covid_confirmed"


def daily_rows(hospital: DataFrame, start: str | None = CAPACITY_START) -> DataFrame:
    """Hospital rows from ``start`` on, with date parts and total admissions
    (adult + pediatric, NULL if either is missing)."""
    if start is not None:
        hospital = date_range(hospital, "date", start=start)
    return hospital.select(
        to_day("date").alias("date"),
        F.col("state").alias("abbr"),
        *[F.col(c) for c in CAPACITY_MEASURES[:-1]],
        add_measures(ADULT, PEDIATRIC).alias("previous_day_hospitalizations"),
    )


def national_totals(rows: DataFrame) -> DataFrame:
    """One national row per date from :func:`daily_rows` output."""
    aggs = [
        (lenient_sum(c) if c in LENIENT_MEASURES else strict_sum(c)).cast("bigint").alias(c)
        for c in CAPACITY_MEASURES
    ]
    return rows.groupBy("date").agg(*aggs)


def hospital_capacity(
    hospital: DataFrame, states: DataFrame, start: str | None = CAPACITY_START
) -> DataFrame:
    """Daily capacity per jurisdiction plus a national row per date, named by state.

    State rows pass through unaggregated (repeats included); unmapped codes keep their
    rows with a NULL name.
    """
    rows = daily_rows(hospital, start)
    nation = national_totals(rows).withColumn("abbr", F.lit(NATIONAL_CODE))
    both = rows.unionByName(nation)
    named = name_codes(
        both, "abbr", states, "state_code", "state_name", "State", overrides=STATE_OVERRIDES
    )
    return named.select("date", "abbr", "State", *CAPACITY_MEASURES)


def admissions_trend(capacity: DataFrame, saturdays_only: bool = True) -> DataFrame:
    """7-row mean of total admissions per place and its change from 7 rows earlier.

    Windows run over every date (rows, not days) and only then is the series thinned
    to Saturdays.  NULL place names form one series, ordered by date then code.
    """
    rows = capacity.select("date", "abbr", "State", "previous_day_hospitalizations")
    trend = smoothed_trend("previous_day_hospitalizations", "admissions_7day_avg", "weekly_change")
    out = over_blocks(rows, ["State"], [F.col("date"), F.col("abbr").asc_nulls_last()], trend, TREND_ROWS)
    out = out.drop("previous_day_hospitalizations")
    if saturdays_only:
        out = on_weekday(out, "date")
    return out


def admission_surges(capacity: DataFrame) -> DataFrame:
    """Every surge of admissions per state: the longest runs of weeks whose level lies above the state's
    usual one, with their peak.

    A level is the mean of a week's known values and the usual level the median of all weeks.  Weeks
    without a value are passed over.  Days are reduced to weeks before any window, so a window over a
    state holds one row per week.
    """
    rows = capacity.where(F.col("State").isNotNull()).distinct()
    week = saturday_on_or_after("date").alias("week")
    weeks = rows.groupBy("State", week).agg(F.avg("previous_day_hospitalizations").alias("level")).where(F.col("level").isNotNull())
    usual = F.median("level").over(Window.partitionBy("State"))
    weeks = weeks.withColumn("usual_level", usual).withColumn("above", F.col("level") > F.col("usual_level"))
    # All weeks of a surge have seen the same number of ordinary weeks.
    ordinary = F.count(F.when(~F.col("above"), 1)).over(Window.partitionBy("State").orderBy("week"))
    surges = weeks.withColumn("ordinary", ordinary).where("above").groupBy("State", "ordinary", "usual_level")
    peak = F.max_by(F.struct("week", "level"), F.struct("level", -F.unix_date("week")))
    found = surges.agg(F.min("week").alias("start_week"), F.max("week").alias("end_week"), F.count(F.lit(1)).alias("n_weeks"), peak.alias("peak"))
    return found.select(
        "State", "start_week", "end_week", "n_weeks", F.col("peak.week").alias("peak_week"), F.col("peak.level").alias("peak_level"), "usual_level"
    )


def smoothed_trend(measure: str, mean: str, change: str) -> dict:
    """Window columns: the 7-row mean of ``measure`` and its change from the mean 7 rows earlier."""
    return {mean: lambda w: rolling_mean(measure, w), change: lambda w: lagged_pct_change(mean, w, 7)}


def strict_total(hospital: DataFrame, col: str) -> DataFrame:
    """National daily total of ``col`` that is NULL whenever any row is NULL."""
    return (
        hospital.groupBy(to_day("date").alias("date"))
        .agg(strict_sum(col).cast("bigint").alias(col), F.count(F.lit(1)).alias("n_rows"))
    )


def lenient_total(hospital: DataFrame, col: str) -> DataFrame:
    """National daily total of ``col`` skipping missing reports, 0 when all are missing."""
    return (
        hospital.groupBy(to_day("date").alias("date"))
        .agg(lenient_sum(col).cast("bigint").alias(col), F.count(col).alias("n_reported"))
    )


def admissions_with_total(hospital: DataFrame) -> DataFrame:
    """Daily admissions per code plus a national row per date, from one grouping-set
    aggregation over the underlying rows."""
    rows = hospital.select(
        to_day("date").alias("date"), "state", add_measures(ADULT, PEDIATRIC).alias("admissions")
    )
    out = with_total(
        rows,
        ["date"],
        "state",
        [strict_sum("admissions").cast("bigint").alias("admissions"), F.count(F.lit(1)).alias("n_rows")],
        flag_col="is_total",
    )
    return out.select("date", "state", "is_total", "admissions", "n_rows")


def admissions_series(hospital: DataFrame, columns: dict) -> DataFrame:
    """Adult admissions per code and day with window columns of the series."""
    rows = hospital.select("state", to_day("date").alias("date"), F.col(ADULT).alias("value"))
    return over_blocks(rows, ["state"], ["date"], columns, TREND_ROWS)


def rolling_admissions_mean(hospital: DataFrame) -> DataFrame:
    """Trailing 7-row mean of adult admissions per code."""
    return admissions_series(hospital, {"mean_7": lambda w: rolling_mean("value", w)})


def rolling_admissions_sum(hospital: DataFrame) -> DataFrame:
    """Trailing 7-row sum of adult admissions per code: daily counts to weekly counts."""
    return admissions_series(hospital, {"sum_7": lambda w: rolling_sum("value", w).cast("bigint")})


def smoothed_admissions_change(hospital: DataFrame) -> DataFrame:
    """Percent change of the 7-row mean against the mean 7 rows earlier, per code."""
    out = admissions_series(hospital, smoothed_trend("value", "mean_7", "pct_change"))
    return out.select("state", "date", "mean_7", "pct_change")


def saturday_rows(hospital: DataFrame) -> DataFrame:
    """Hospital rows dated on a Saturday, by selection."""
    rows = hospital.select("state", to_day("date").alias("date"), ADULT)
    return on_weekday(rows, "date")


def saturday_or_latest_rows(hospital: DataFrame, wastewater: DataFrame) -> DataFrame:
    """Hospital rows dated on a Saturday or on the latest wastewater sample date."""
    latest = latest_date(wastewater.select(to_day("date_end").alias("d")), "d").scalar()
    rows = hospital.select("state", to_day("date").alias("date"), ADULT)
    return weekly_plus_latest(rows, "date", latest)


def code_names(hospital: DataFrame, states: DataFrame) -> DataFrame:
    """Every distinct jurisdiction code of the feed with its place name (or NULL)."""
    codes = hospital.select(F.col("state").alias("abbr")).distinct()
    named = name_codes(
        codes, "abbr", states, "state_code", "state_name", "State", overrides=STATE_OVERRIDES
    )
    return named.select("abbr", "State")


# ---- jobs over landed tables -------------------------------------------------------


def run_hospital_capacity(spark: SparkSession, root: str) -> DataFrame:
    return hospital_capacity(read_table(spark, root, "hospital_daily"), read_table(spark, root, "state_names"))


def run_state_admissions_trend(spark: SparkSession, root: str) -> DataFrame:
    return admissions_trend(run_hospital_capacity(spark, root))


def run_agg_strict_sum(spark: SparkSession, root: str) -> DataFrame:
    return strict_total(read_table(spark, root, "hospital_daily"), "inpatient_beds")


def run_agg_lenient_sum(spark: SparkSession, root: str) -> DataFrame:
    return lenient_total(read_table(spark, root, "hospital_daily"), "inpatient_beds_used_covid")


def run_agg_with_total(spark: SparkSession, root: str) -> DataFrame:
    return admissions_with_total(read_table(spark, root, "hospital_daily"))


def run_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return rolling_admissions_mean(read_table(spark, root, "hospital_daily"))


def run_rolling_sum(spark: SparkSession, root: str) -> DataFrame:
    return rolling_admissions_sum(read_table(spark, root, "hospital_daily"))


def run_pct_change_smoothed(spark: SparkSession, root: str) -> DataFrame:
    return smoothed_admissions_change(read_table(spark, root, "hospital_daily"))


def run_sample_weekday(spark: SparkSession, root: str) -> DataFrame:
    return saturday_rows(read_table(spark, root, "hospital_daily"))


def run_sample_weekday_or_latest(spark: SparkSession, root: str) -> DataFrame:
    return saturday_or_latest_rows(read_table(spark, root, "hospital_daily"), read_table(spark, root, "wastewater"))


def run_join_code_to_name(spark: SparkSession, root: str) -> DataFrame:
    return code_names(read_table(spark, root, "hospital_daily"), read_table(spark, root, "state_names"))


# ---- reference SQL (DuckDB) stating what the jobs return ---------------------------

HOSPITAL_CAPACITY_SQL = """
WITH h AS (
  SELECT CAST(date AS DATE) AS date, state AS abbr,
         inpatient_beds, inpatient_beds_used, inpatient_beds_used_covid,
         total_staffed_adult_icu_beds, staffed_adult_icu_bed_occupancy,
         staffed_icu_adult_patients_confirmed_covid,
         previous_day_admission_adult_covid_confirmed
           + previous_day_admission_pediatric_covid_confirmed AS previous_day_hospitalizations
  FROM hospital_daily
  WHERE CAST(date AS DATE) >= DATE '2020-07-31'
), nat AS (
  SELECT date, 'US' AS abbr,
    CAST(CASE WHEN count(inpatient_beds) = count(*) THEN sum(inpatient_beds) END AS BIGINT),
    CAST(CASE WHEN count(inpatient_beds_used) = count(*) THEN sum(inpatient_beds_used) END AS BIGINT),
    CAST(coalesce(sum(inpatient_beds_used_covid), 0) AS BIGINT),
    CAST(CASE WHEN count(total_staffed_adult_icu_beds) = count(*) THEN sum(total_staffed_adult_icu_beds) END AS BIGINT),
    CAST(CASE WHEN count(staffed_adult_icu_bed_occupancy) = count(*) THEN sum(staffed_adult_icu_bed_occupancy) END AS BIGINT),
    CAST(CASE WHEN count(staffed_icu_adult_patients_confirmed_covid) = count(*) THEN sum(staffed_icu_adult_patients_confirmed_covid) END AS BIGINT),
    CAST(CASE WHEN count(previous_day_hospitalizations) = count(*) THEN sum(previous_day_hospitalizations) END AS BIGINT)
  FROM h GROUP BY date
), u AS (
  SELECT * FROM h UNION ALL SELECT * FROM nat
)
SELECT u.date, u.abbr,
  CASE u.abbr WHEN 'AS' THEN 'American Samoa' WHEN 'VI' THEN 'US Virgin Islands'
              WHEN 'PR' THEN 'Puerto Rico' WHEN 'US' THEN 'United States'
              ELSE s.state_name END AS State,
  u.inpatient_beds, u.inpatient_beds_used, u.inpatient_beds_used_covid,
  u.total_staffed_adult_icu_beds, u.staffed_adult_icu_bed_occupancy,
  u.staffed_icu_adult_patients_confirmed_covid, u.previous_day_hospitalizations
FROM u LEFT JOIN state_names s ON upper(u.abbr) = upper(s.state_code)
"""

# Copies of a row share date and code, so the lag is taken by row position: both
# windows order by one row number, as a single sorted pass does.
STATE_ADMISSIONS_TREND_SQL = (
    "WITH cap AS (" + HOSPITAL_CAPACITY_SQL + """),
n AS (
  SELECT *, row_number() OVER (PARTITION BY State ORDER BY date, abbr NULLS LAST) AS rn FROM cap
), m AS (
  SELECT date, abbr, State, rn,
    CASE WHEN count(previous_day_hospitalizations) OVER w7 = 7
         THEN avg(previous_day_hospitalizations) OVER w7 END AS admissions_7day_avg
  FROM n
  WINDOW w7 AS (PARTITION BY State ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), c AS (
  SELECT *, lag(admissions_7day_avg, 7) OVER (PARTITION BY State ORDER BY rn) AS prev
  FROM m
)
SELECT date, abbr, State, admissions_7day_avg,
  CASE WHEN prev <> 0 THEN 100.0 * (admissions_7day_avg - prev) / prev END AS weekly_change
FROM c WHERE dayofweek(date) = 6
"""
)

AGG_STRICT_SUM_SQL = """
SELECT CAST(date AS DATE) AS date,
  CAST(CASE WHEN count(inpatient_beds) = count(*) THEN sum(inpatient_beds) END AS BIGINT) AS inpatient_beds,
  count(*) AS n_rows
FROM hospital_daily GROUP BY 1
"""

AGG_LENIENT_SUM_SQL = """
SELECT CAST(date AS DATE) AS date,
  CAST(coalesce(sum(inpatient_beds_used_covid), 0) AS BIGINT) AS inpatient_beds_used_covid,
  count(inpatient_beds_used_covid) AS n_reported
FROM hospital_daily GROUP BY 1
"""

AGG_WITH_TOTAL_SQL = """
WITH r AS (
  SELECT CAST(date AS DATE) AS date, state,
    previous_day_admission_adult_covid_confirmed + previous_day_admission_pediatric_covid_confirmed AS a
  FROM hospital_daily
)
SELECT date, state, false AS is_total,
  CAST(CASE WHEN count(a) = count(*) THEN sum(a) END AS BIGINT) AS admissions, count(*) AS n_rows
FROM r GROUP BY date, state
UNION ALL
SELECT date, CAST(NULL AS VARCHAR), true,
  CAST(CASE WHEN count(a) = count(*) THEN sum(a) END AS BIGINT), count(*)
FROM r GROUP BY date
"""

_ADMISSIONS_ROWS = """
  SELECT state, CAST(date AS DATE) AS date, previous_day_admission_adult_covid_confirmed AS value
  FROM hospital_daily
"""

ROLLING_MEAN_SQL = (
    "SELECT state, date, value, CASE WHEN count(value) OVER w = 7 THEN avg(value) OVER w END AS mean_7 FROM ("
    + _ADMISSIONS_ROWS
    + ") WINDOW w AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
)

ROLLING_SUM_SQL = (
    "SELECT state, date, value, CAST(CASE WHEN count(value) OVER w = 7 THEN sum(value) OVER w END AS BIGINT) AS sum_7 FROM ("
    + _ADMISSIONS_ROWS
    + ") WINDOW w AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
)

PCT_CHANGE_SMOOTHED_SQL = (
    "WITH n AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY date) AS rn FROM ("
    + _ADMISSIONS_ROWS
    + """)), m AS (SELECT state, date, rn, CASE WHEN count(value) OVER w = 7 THEN avg(value) OVER w END AS mean_7
  FROM n WINDOW w AS (PARTITION BY state ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
l AS (SELECT *, lag(mean_7, 7) OVER (PARTITION BY state ORDER BY rn) AS prev FROM m)
SELECT state, date, mean_7, CASE WHEN prev <> 0 THEN 100.0 * (mean_7 - prev) / prev END AS pct_change FROM l
"""
)

SAMPLE_WEEKDAY_SQL = """
SELECT state, CAST(date AS DATE) AS date, previous_day_admission_adult_covid_confirmed
FROM hospital_daily WHERE dayofweek(CAST(date AS DATE)) = 6
"""

SAMPLE_WEEKDAY_OR_LATEST_SQL = """
SELECT state, CAST(date AS DATE) AS date, previous_day_admission_adult_covid_confirmed
FROM hospital_daily
WHERE dayofweek(CAST(date AS DATE)) = 6
   OR CAST(date AS DATE) = (SELECT max(CAST(date_end AS DATE)) FROM wastewater)
"""

JOIN_CODE_TO_NAME_SQL = """
SELECT c.abbr,
  CASE c.abbr WHEN 'AS' THEN 'American Samoa' WHEN 'VI' THEN 'US Virgin Islands'
              WHEN 'PR' THEN 'Puerto Rico' WHEN 'US' THEN 'United States'
              ELSE s.state_name END AS State
FROM (SELECT DISTINCT state AS abbr FROM hospital_daily) c
LEFT JOIN state_names s ON upper(c.abbr) = upper(s.state_code)
"""

NATIONAL_TOTALS_SQL = (
    "SELECT date, " + ", ".join(CAPACITY_MEASURES) + " FROM (" + HOSPITAL_CAPACITY_SQL + ") WHERE abbr = 'US'"
)


def capacity_with_cases(capacity: DataFrame, cases: DataFrame) -> DataFrame:
    """Capacity rows with the week's new cases attached where a case row has the same
    date and place; adds no rows."""
    from panelkit.operators.joins import enrich

    return enrich(capacity, cases, [("date", "date"), ("State", "State")])


def rows_with_national(hospital: DataFrame) -> DataFrame:
    """Jurisdiction rows and national rows stacked by column name (the national frame
    lists its columns in another order)."""
    rows = daily_rows(hospital)
    nation = national_totals(rows).withColumn("abbr", F.lit(NATIONAL_CODE))
    return rows.unionByName(nation.select("abbr", *reversed(nation.columns[:-1])))


def capacity_keys(capacity: DataFrame) -> DataFrame:
    """Distinct (date, place) of the capacity table with their text key ('NA' for a
    missing place), the key the published dashboard joins on."""
    from panelkit.functions import composite_key

    keys = capacity.select("date", "State").distinct()
    return keys.select("date", "State", composite_key("date", "State").alias("key"))


def run_union_by_name(spark: SparkSession, root: str) -> DataFrame:
    return rows_with_national(read_table(spark, root, "hospital_daily"))


def run_composite_key(spark: SparkSession, root: str) -> DataFrame:
    return capacity_keys(run_hospital_capacity(spark, root))


def run_filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    return daily_rows(read_table(spark, root, "hospital_daily")).select("date", "abbr", "previous_day_hospitalizations")


UNION_BY_NAME_SQL = (
    HOSPITAL_CAPACITY_SQL.split("), u AS (")[0]
    + """)
SELECT * FROM h UNION ALL SELECT * FROM nat
"""
)

COMPOSITE_KEY_SQL = (
    "SELECT date, State, strftime(date, '%Y-%m-%d') || ' ' || coalesce(State, 'NA') AS key FROM (SELECT DISTINCT date, State FROM ("
    + HOSPITAL_CAPACITY_SQL
    + "))"
)

FILTER_DATE_RANGE_SQL = """
SELECT CAST(date AS DATE) AS date, state AS abbr,
  previous_day_admission_adult_covid_confirmed + previous_day_admission_pediatric_covid_confirmed AS previous_day_hospitalizations
FROM hospital_daily WHERE CAST(date AS DATE) >= DATE '2020-07-31'
"""


def capacity_columns(hospital: DataFrame) -> DataFrame:
    """The capacity feed narrowed to the columns the state extract uses, in its order."""
    return hospital.select("state", to_day("date").alias("date"), *CAPACITY_MEASURES[:-1], ADULT, PEDIATRIC)


def derived_measures(hospital: DataFrame) -> DataFrame:
    """Per hospital row: total admissions (adult + pediatric, NULL if either is missing),
    free inpatient and ICU beds (may be negative), and the weekday (Sunday = 1)."""
    from panelkit.functions import available_capacity

    return hospital.select(
        "state",
        to_day("date").alias("date"),
        add_measures(ADULT, PEDIATRIC).alias("admissions"),
        available_capacity("inpatient_beds", "inpatient_beds_used").alias("inpatient_beds_available"),
        available_capacity("total_staffed_adult_icu_beds", "staffed_adult_icu_bed_occupancy").alias("icu_beds_available"),
        F.dayofweek(to_day("date")).alias("weekday"),
    )


def run_project_columns(spark: SparkSession, root: str) -> DataFrame:
    return capacity_columns(read_table(spark, root, "hospital_daily"))


def run_add_measures(spark: SparkSession, root: str) -> DataFrame:
    return derived_measures(read_table(spark, root, "hospital_daily")).select("state", "date", "admissions")


def run_available_capacity(spark: SparkSession, root: str) -> DataFrame:
    return derived_measures(read_table(spark, root, "hospital_daily")).select(
        "state", "date", "inpatient_beds_available", "icu_beds_available"
    )


def run_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    return derived_measures(read_table(spark, root, "hospital_daily")).select("date", "weekday").distinct()


PROJECT_COLUMNS_SQL = (
    "SELECT state, CAST(date AS DATE) AS date, "
    + ", ".join(CAPACITY_MEASURES[:-1] + [ADULT, PEDIATRIC])
    + " FROM hospital_daily"
)

ADD_MEASURES_SQL = f"SELECT state, CAST(date AS DATE) AS date, {ADULT} + {PEDIATRIC} AS admissions FROM hospital_daily"

AVAILABLE_CAPACITY_SQL = """
SELECT state, CAST(date AS DATE) AS date, inpatient_beds - inpatient_beds_used AS inpatient_beds_available,
  total_staffed_adult_icu_beds - staffed_adult_icu_bed_occupancy AS icu_beds_available
FROM hospital_daily
"""

DAY_OF_WEEK_SQL = """
SELECT DISTINCT CAST(date AS DATE) AS date, CAST(dayofweek(CAST(date AS DATE)) + 1 AS INTEGER) AS weekday FROM hospital_daily
"""


def run_admission_surges(spark: SparkSession, root: str) -> DataFrame:
    return admission_surges(run_hospital_capacity(spark, root))


ADMISSION_SURGES_SQL = (
    "WITH h AS (" + HOSPITAL_CAPACITY_SQL + """), w AS (
  SELECT State, CAST(date + CAST(6 - dayofweek(date) AS INTEGER) AS DATE) AS week, avg(previous_day_hospitalizations) AS level
  FROM (SELECT DISTINCT * FROM h WHERE State IS NOT NULL) GROUP BY ALL HAVING avg(previous_day_hospitalizations) IS NOT NULL
), u AS (SELECT State, median(level) AS usual_level FROM w GROUP BY 1),
n AS (SELECT w.*, usual_level, row_number() OVER (PARTITION BY w.State ORDER BY week) AS i FROM w JOIN u ON w.State = u.State),
a AS (SELECT *, i - row_number() OVER (PARTITION BY State ORDER BY week) AS surge FROM n WHERE level > usual_level)
SELECT State, min(week) AS start_week, max(week) AS end_week, count(*) AS n_weeks, min(week) FILTER (level = top) AS peak_week,
  max(level) AS peak_level, any_value(usual_level) AS usual_level
FROM (SELECT *, max(level) OVER (PARTITION BY State, surge) AS top FROM a) GROUP BY State, surge
"""
)
