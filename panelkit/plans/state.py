"""The state panel and extract: five state-level feeds aligned on (date, place).

Hospital capacity is daily, deaths and cases weekly, wastewater daily per sample
date and testing weekly for the nation only.  The feeds are aggregated to
(date, place) first, then full-joined (daily capacity, weekly deaths, daily
wastewater) and left-joined (testing, cases), so every join input is bounded by the
calendar times the number of places, whatever the raw feeds' sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import available_capacity, to_day
from panelkit.operators.aggregates import latest_date
from panelkit.operators.filters import exclude_pattern, weekly_plus_latest
from panelkit.operators.joins import align, enrich
from panelkit.operators.windows import over_blocks
from panelkit.plans.cases import WEEKLY_STATE_CASES_SQL, weekly_state_cases
from panelkit.plans.deaths import WEEKLY_DEATHS_SQL, weekly_deaths
from panelkit.plans.hospital import HOSPITAL_CAPACITY_SQL, TREND_ROWS, hospital_capacity, smoothed_trend
from panelkit.plans.testing import NATIONAL_TESTING_SQL, national_testing
from panelkit.plans.wastewater import WASTEWATER_BY_STATE_SQL, wastewater_by_state
from panelkit.sources import read_table, write_table

REGION_PATTERN = "Region"
LOOK_BACK_DAYS = 7
TOLERANCE = 1e-9

PANEL_COLUMNS = [
    "date",
    "State",
    "inpatient_beds",
    "inpatient_beds_used",
    "inpatient_beds_available",
    "inpatient_beds_used_covid",
    "total_staffed_adult_icu_beds",
    "staffed_adult_icu_bed_occupancy",
    "icu_beds_available",
    "staffed_icu_adult_patients_confirmed_covid",
    "weekly_covid_deaths",
    "covid_pct_of_total",
    "cdc_wastewater_percentchange",
    "cdc_wastewater_percentile",
    "weekly_test_positivity",
    "weekly_tests",
    "new_cases",
    "new_daily_average_admissions",
    "admissions_pctchange",
]

# Presentation headers of the state extract, in column order.
STATE_EXTRACT_LABELS = {
    "date": "date",
    "State": "State",
    "inpatient_beds": "Total Inpatient Beds",
    "inpatient_beds_used": "Inpatient Beds Used",
    "inpatient_beds_available": "Inpatient Beds Available",
    "inpatient_beds_used_covid": "Inpatient Beds Used by COVID Patients",
    "total_staffed_adult_icu_beds": "Total Adult ICU Beds",
    "staffed_adult_icu_bed_occupancy": "Adult ICU Beds Used",
    "icu_beds_available": "Adult ICU Beds Available",
    "staffed_icu_adult_patients_confirmed_covid": "Adult ICU Beds Used by COVID Patients",
    "weekly_covid_deaths": "Weekly COVID Deaths",
    "covid_pct_of_total": "Percent of Total Deaths that are COVID",
    "cdc_wastewater_percentchange": "Wastewater 15-day Percent Change",
    "cdc_wastewater_percentile": "Wastewater Percentile of Maximum",
    "weekly_test_positivity": "Weekly Test Positivity",
    "weekly_tests": "Weekly Tests",
    "new_cases": "Weekly New Cases",
    "new_daily_average_admissions": "New COVID Admissions (7-day average)",
    "admissions_pctchange": "Weekly Change in COVID Hospital Admissions",
}


def deaths_wastewater_panel(deaths: DataFrame, wastewater: DataFrame) -> DataFrame:
    """Weekly deaths and daily state wastewater aligned on date and place (full join,
    a missing place meeting a missing place)."""
    return align(
        deaths, wastewater, [("date", "date"), ("jurisdiction_residence", "reporting_jurisdiction")], ["date", "place"]
    )


def state_panel(
    capacity: DataFrame, deaths: DataFrame, wastewater: DataFrame, testing: DataFrame, cases: DataFrame
) -> DataFrame:
    """Align the five state feeds into one daily panel per place and derive free beds
    and the smoothed admissions trend.

    The 7-row mean runs over the joined daily rows, so a row contributed only by
    deaths or wastewater (no admissions) blanks the means whose frames hold it.
    """
    hd = align(capacity, deaths, [("date", "date"), ("State", "jurisdiction_residence")], ["date", "State"])
    hd = exclude_pattern(hd, "State", REGION_PATTERN)
    hdw = align(hd, wastewater, [("date", "date"), ("State", "reporting_jurisdiction")], ["date", "State"])
    panel = enrich(hdw, testing, [("date", "date"), ("State", "State")])
    panel = enrich(panel, cases, [("date", "date"), ("State", "State")])
    panel = panel.withColumns(
        {
            "inpatient_beds_available": available_capacity("inpatient_beds", "inpatient_beds_used"),
            "icu_beds_available": available_capacity("total_staffed_adult_icu_beds", "staffed_adult_icu_bed_occupancy"),
        }
    )
    trend = smoothed_trend("previous_day_hospitalizations", "new_daily_average_admissions", "admissions_pctchange")
    panel = over_blocks(panel, ["State"], [F.col("date"), F.col("abbr").asc_nulls_last()], trend, TREND_ROWS)
    return panel.select(*PANEL_COLUMNS)


def state_extract(panel: DataFrame, wastewater_raw: DataFrame, labels: bool = True) -> DataFrame:
    """Saturdays plus the latest sample date of the unfiltered wastewater feed."""
    latest = latest_date(wastewater_raw.select(to_day("date_end").alias("d")), "d").scalar()
    out = weekly_plus_latest(panel, "date", latest)
    if labels:
        out = out.select(*[F.col(c).alias(label) for c, label in STATE_EXTRACT_LABELS.items()])
    return out


def latest_indicators(panel: DataFrame, look_back: int = LOOK_BACK_DAYS) -> DataFrame:
    """The latest known value of every indicator per state, and the last one known at least
    ``look_back`` days before it.

    Rows are reduced to the largest value per state and day first.  What is then gathered for an
    indicator is one value per day, however many rows the panel has, so one pass serves all
    indicators, and a later row without a value never hides an earlier one.
    """
    indicators = PANEL_COLUMNS[2:]
    days = panel.where(F.col("State").isNotNull() & F.col("date").isNotNull()).groupBy("State", "date")
    daily = days.agg(*[F.max(c).cast("double").alias(c) for c in indicators])
    known = [F.when(F.col(c).isNotNull(), F.struct("date", F.col(c).alias("value"))) for c in indicators]
    states = daily.groupBy("State").agg(*[F.collect_list(k).alias(c) for k, c in zip(known, indicators)])
    each = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("known"), F.array_max(c).alias("latest")) for c in indicators])
    rows = states.select("State", F.inline(each)).where(F.col("latest").isNotNull())
    earlier = F.array_max(F.filter("known", lambda k: k["date"] <= F.date_sub(F.col("latest.date"), look_back)))
    rows = rows.withColumn("earlier", earlier)
    return rows.select(
        "State",
        "indicator",
        F.col("latest.date").alias("latest_date"),
        F.col("latest.value").alias("value"),
        F.col("earlier.date").alias("previous_date"),
        F.col("earlier.value").alias("previous_value"),
    )


def store_panel(panel: DataFrame, store: str, version: str) -> None:
    """Keep a refresh's panel as ``version`` in the folder ``store``, for later refreshes to compare with."""
    write_table(panel, f"{store.rstrip('/')}/{version}")


def refresh_changes(spark: SparkSession, store: str, old: str, new: str) -> DataFrame:
    """Every figure that version ``new`` of the panel added, revised or removed since version ``old``.

    Both versions are reduced together to the largest value per state, day and indicator, so one
    aggregation takes the place of a full join.
    """
    rows = [spark.read.parquet(f"{store.rstrip('/')}/{version}").withColumn("new", F.lit(version == new)) for version in (old, new)]
    indicators = PANEL_COLUMNS[2:]
    sides = [F.max(F.when(F.col("new") == side, F.col(c))).cast("double").alias(f"{c}_{side}") for c in indicators for side in (False, True)]
    days = rows[0].unionByName(rows[1]).where(F.col("State").isNotNull()).groupBy("date", "State").agg(*sides)
    each = [F.struct(F.lit(c).alias("indicator"), F.col(f"{c}_False").alias("old_value"), F.col(f"{c}_True").alias("new_value")) for c in indicators]
    figures = days.select("date", "State", F.inline(F.array(*each)))
    before, after = F.col("old_value"), F.col("new_value")
    change = (
        F.when(before.isNull() & after.isNotNull(), F.lit("added"))
        .when(before.isNotNull() & after.isNull(), F.lit("removed"))
        .when(F.abs(after - before) > TOLERANCE * F.greatest(F.abs(before), F.abs(after)), F.lit("revised"))
    )
    return figures.select("date", "State", "indicator", change.alias("change"), before, after).where(F.col("change").isNotNull())


def sort_positions(panel: DataFrame) -> DataFrame:
    """Where each (date, State) starts in the panel sorted by date, then State with
    NULL last, and how many rows it has.

    Positions come from counts instead of a global sort: a running sum within each
    date, plus a running sum over the per-date totals (one row per calendar day).
    """
    counts = panel.groupBy("date", "State").agg(F.count(F.lit(1)).alias("n_rows"))
    within = Window.partitionBy("date").orderBy(F.col("State").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.withColumn("before_in_date", F.coalesce(F.sum("n_rows").over(within), F.lit(0)))
    per_date = counts.groupBy("date").agg(F.sum("n_rows").alias("n_date"))
    across = Window.orderBy(F.col("date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    per_date = per_date.withColumn("before_date", F.coalesce(F.sum("n_date").over(across), F.lit(0)))
    out = counts.join(per_date, "date")
    return out.select(
        "date",
        "State",
        (F.col("before_date") + F.col("before_in_date") + F.lit(1)).cast("bigint").alias("first_pos"),
        "n_rows",
    )


def build_state_panel(spark: SparkSession, root: str, hospital: DataFrame | None = None, wastewater: DataFrame | None = None) -> DataFrame:
    """The state panel from the landed tables, or from other deliveries of the daily feeds."""
    states = read_table(spark, root, "state_names")
    ww = wastewater or read_table(spark, root, "wastewater")
    return state_panel(
        hospital_capacity(hospital or read_table(spark, root, "hospital_daily"), states),
        weekly_deaths(read_table(spark, root, "death_counts")),
        wastewater_by_state(ww),
        national_testing(read_table(spark, root, "test_positivity")),
        weekly_state_cases(read_table(spark, root, "state_cases"), states),
    )


def run_state_panel(spark: SparkSession, root: str) -> DataFrame:
    return build_state_panel(spark, root)


def run_state_extract(spark: SparkSession, root: str) -> DataFrame:
    return state_extract(build_state_panel(spark, root), read_table(spark, root, "wastewater"))


def run_latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return latest_indicators(build_state_panel(spark, root))


def run_sort_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    return sort_positions(build_state_panel(spark, root))


def run_join_full_panel(spark: SparkSession, root: str) -> DataFrame:
    return deaths_wastewater_panel(
        weekly_deaths(read_table(spark, root, "death_counts")),
        wastewater_by_state(read_table(spark, root, "wastewater")),
    )


# ---- reference SQL (DuckDB) stating what the jobs return ---------------------------

JOIN_FULL_PANEL_SQL = (
    "WITH d AS (" + WEEKLY_DEATHS_SQL + "), w AS (" + WASTEWATER_BY_STATE_SQL + """)
SELECT coalesce(d.date, w.date) AS date, coalesce(d.jurisdiction_residence, w.reporting_jurisdiction) AS place,
  d.weekly_covid_deaths, d.covid_pct_of_total, w.cdc_wastewater_percentchange, w.cdc_wastewater_percentile
FROM d FULL JOIN w ON d.date = w.date AND d.jurisdiction_residence IS NOT DISTINCT FROM w.reporting_jurisdiction
"""
)

STATE_PANEL_SQL = (
    "WITH h AS (" + HOSPITAL_CAPACITY_SQL + "), d AS (" + WEEKLY_DEATHS_SQL + "), w AS (" + WASTEWATER_BY_STATE_SQL
    + "), t AS (" + NATIONAL_TESTING_SQL + "), c AS (" + WEEKLY_STATE_CASES_SQL + """),
hd AS (
  SELECT coalesce(h.date, d.date) AS date, coalesce(h.State, d.jurisdiction_residence) AS State, h.abbr,
    h.inpatient_beds, h.inpatient_beds_used, h.inpatient_beds_used_covid, h.total_staffed_adult_icu_beds,
    h.staffed_adult_icu_bed_occupancy, h.staffed_icu_adult_patients_confirmed_covid, h.previous_day_hospitalizations,
    d.weekly_covid_deaths, d.covid_pct_of_total
  FROM h FULL JOIN d ON h.date = d.date AND h.State IS NOT DISTINCT FROM d.jurisdiction_residence
), hdr AS (
  SELECT * FROM hd WHERE NOT coalesce(contains(State, 'Region'), false)
), hdw AS (
  SELECT coalesce(hdr.date, w.date) AS date, coalesce(hdr.State, w.reporting_jurisdiction) AS State,
    hdr.* EXCLUDE (date, State), w.cdc_wastewater_percentchange, w.cdc_wastewater_percentile
  FROM hdr FULL JOIN w ON hdr.date = w.date AND hdr.State IS NOT DISTINCT FROM w.reporting_jurisdiction
), p AS (
  SELECT hdw.*, t.weekly_test_positivity, t.weekly_tests, c.new_cases
  FROM hdw LEFT JOIN t ON hdw.date = t.date AND hdw.State = t.State
  LEFT JOIN c ON hdw.date = c.date AND hdw.State = c.State
), n AS (
  SELECT *, row_number() OVER (PARTITION BY State ORDER BY date, abbr NULLS LAST) AS rn FROM p
), m AS (
  SELECT *, CASE WHEN count(previous_day_hospitalizations) OVER w7 = 7 THEN avg(previous_day_hospitalizations) OVER w7 END AS mean7
  FROM n WINDOW w7 AS (PARTITION BY State ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), l AS (
  SELECT *, lag(mean7, 7) OVER (PARTITION BY State ORDER BY rn) AS prev FROM m
)
SELECT date, State, inpatient_beds, inpatient_beds_used, inpatient_beds - inpatient_beds_used AS inpatient_beds_available,
  inpatient_beds_used_covid, total_staffed_adult_icu_beds, staffed_adult_icu_bed_occupancy,
  total_staffed_adult_icu_beds - staffed_adult_icu_bed_occupancy AS icu_beds_available,
  staffed_icu_adult_patients_confirmed_covid, weekly_covid_deaths, covid_pct_of_total,
  cdc_wastewater_percentchange, cdc_wastewater_percentile, weekly_test_positivity, weekly_tests, new_cases,
  mean7 AS new_daily_average_admissions,
  CASE WHEN prev <> 0 THEN 100.0 * (mean7 - prev) / prev END AS admissions_pctchange
FROM l
"""
)

LATEST_INDICATORS_SQL = (
    "WITH p AS (" + STATE_PANEL_SQL + "), v AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT State, '{c}' AS indicator, date, CAST(max({c}) AS DOUBLE) AS value FROM p WHERE State IS NOT NULL AND {c} IS NOT NULL GROUP BY ALL"
        for c in PANEL_COLUMNS[2:]
    )
    + """), l AS (SELECT State, indicator, max(date) AS latest_date FROM v GROUP BY ALL),
e AS (SELECT State, indicator, max(date) AS previous_date FROM v JOIN l USING (State, indicator) WHERE date <= latest_date - 7 GROUP BY ALL)
SELECT l.State, l.indicator, latest_date, v.value, previous_date, w.value AS previous_value
FROM l JOIN v ON v.State = l.State AND v.indicator = l.indicator AND v.date = latest_date
LEFT JOIN e ON e.State = l.State AND e.indicator = l.indicator
LEFT JOIN v w ON w.State = l.State AND w.indicator = l.indicator AND w.date = previous_date
"""
)

SORT_NULLS_LAST_SQL = (
    "WITH p AS (" + STATE_PANEL_SQL + """),
g AS (SELECT date, State, count(*) AS n_rows FROM p GROUP BY ALL)
SELECT date, State,
  CAST(coalesce(sum(n_rows) OVER (ORDER BY date NULLS LAST, State NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS BIGINT) AS first_pos,
  n_rows
FROM g
"""
)

STATE_EXTRACT_SQL = (
    "WITH p AS (" + STATE_PANEL_SQL + ")\nSELECT date, State, "
    + ", ".join(f'{c} AS "{label}"' for c, label in list(STATE_EXTRACT_LABELS.items())[2:])
    + "\nFROM p WHERE dayofweek(date) = 6 OR date = (SELECT max(CAST(date_end AS DATE)) FROM wastewater)"
)

JOIN_LEFT_ENRICH_SQL = (
    "WITH h AS (" + HOSPITAL_CAPACITY_SQL + "), c AS (" + WEEKLY_STATE_CASES_SQL + """)
SELECT h.*, c.new_cases FROM h LEFT JOIN c ON h.date = c.date AND h.State = c.State
"""
)


def run_join_left_enrich(spark: SparkSession, root: str) -> DataFrame:
    from panelkit.plans.hospital import capacity_with_cases, run_hospital_capacity

    states = read_table(spark, root, "state_names")
    capacity = run_hospital_capacity(spark, root)
    return capacity_with_cases(capacity, weekly_state_cases(read_table(spark, root, "state_cases"), states))


def labelled_panel(panel: DataFrame) -> DataFrame:
    """Every state panel row under its presentation headers."""
    return panel.select(*[F.col(c).alias(label) for c, label in STATE_EXTRACT_LABELS.items()])


def run_display_labels(spark: SparkSession, root: str) -> DataFrame:
    return labelled_panel(build_state_panel(spark, root))


def run_coalesce_columns(spark: SparkSession, root: str) -> DataFrame:
    return run_join_full_panel(spark, root).select("date", "place")


DISPLAY_LABELS_SQL = (
    "WITH p AS (" + STATE_PANEL_SQL + ")\nSELECT date, State, "
    + ", ".join(f'{c} AS "{label}"' for c, label in list(STATE_EXTRACT_LABELS.items())[2:])
    + "\nFROM p"
)

COALESCE_COLUMNS_SQL = "SELECT date, place FROM (" + JOIN_FULL_PANEL_SQL + ")"
