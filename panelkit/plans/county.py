"""County jobs: weekly admissions from two successive feeds, weekly cases from the
wide cumulative-case file, and the county panel and extract that align them with
county wastewater.

County codes arrive in several spellings (``6037``, ``6037.0``, ``06037``); they are
normalised with :func:`panelkit.functions.pad_code` where feeds are matched on them,
and kept as read where the reports publish them as read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import (
    concat_label,
    header_day,
    pad_code,
    parse_day_header,
    rate_to_count,
    recode,
    saturday_on_or_after,
    shift_date,
    strict_sum,
    to_day,
)
from panelkit.operators.aggregates import latest_date, with_total
from panelkit.operators.filters import weekly_plus_latest
from panelkit.operators.geo import nearest_places
from panelkit.operators.joins import name_codes
from panelkit.operators.reshape import day_columns, sql_text, unpivot_dates
from panelkit.operators.windows import fill_backward, fill_forward, increments, lagged_pct_change, rolling_sum, series_window
from panelkit.plans.cases import CITY_CODES
from panelkit.plans.wastewater import WASTEWATER_BY_COUNTY_SQL, wastewater_by_county
from panelkit.sources import cut_lineage, read_table, run_dir, write_table

CUTOVER = "2023-05-05"
LEGACY_SHIFT_DAYS = 2
CASES_AS_OF = "2023-09-30"
WIDE_LAST_ID = "combined_key"
NATION = "United States"
TOP_K = 10

ADMISSIONS_COLUMNS = [
    "week_end_date",
    "county",
    "state",
    "fips_code",
    "weekly_admissions",
    "admissions_pctchange",
    "weekly_admissions_100k",
    "county_state",
]

# Presentation headers of the county extract, in column order.
COUNTY_EXTRACT_LABELS = {
    "date": "date",
    "fips_code": "fips_code",
    "County": "County",
    "weekly_admissions": "New Weekly COVID-19 Hospital Admissions",
    "weekly_admissions_100k": "New Weekly COVID-19 Hospital Admissions per 100,000",
    "admissions_pctchange": "Weekly Change in COVID-19 Hospital Admissions",
    "cdc_wastewater_percentchange": "Wastewater 15-day Percent Change",
    "cdc_wastewater_percentile": "Wastewater Percentile of Maximum",
    "new_cases": "Weekly New Cases",
}


# ---- admissions ---------------------------------------------------------------------


def current_admissions(current: DataFrame) -> DataFrame:
    """The current weekly feed in the shared admissions layout; codes padded, the
    published week-over-week change taken as is."""
    return current.select(
        to_day("week_end_date").alias("week_end_date"),
        "county",
        "state",
        pad_code("fips_code").alias("fips_code"),
        F.col("total_adm_all_covid_confirmed").alias("weekly_admissions"),
        F.col("admissions_covid_confirmed").alias("admissions_pctchange"),
        F.col("total_adm_all_covid_confirmed_per_100k").alias("weekly_admissions_100k"),
        concat_label("county", "state").alias("county_state"),
    )


def legacy_admissions(legacy: DataFrame, cutover: str | None = CUTOVER) -> DataFrame:
    """The retired feed in the shared layout: dated 2 days after its update, counts
    estimated from the rate, change computed against the county's previous report,
    weeks after ``cutover`` cut.

    The cut keeps a prefix of every county's series and the change looks backwards
    only, so filtering before the window gives the same values while sorting less.
    """
    week = shift_date(to_day("date_updated"), LEGACY_SHIFT_DAYS)
    rows = legacy.select(
        week.alias("week_end_date"),
        "county",
        "state",
        F.col("county_fips").alias("fips_code"),
        rate_to_count("covid_hospital_admissions_per_100k", "county_population").alias("weekly_admissions"),
        F.col("covid_hospital_admissions_per_100k").alias("weekly_admissions_100k"),
        concat_label("county", "state").alias("county_state"),
    )
    if cutover is not None:
        rows = rows.where(F.col("week_end_date") <= F.lit(dt.date.fromisoformat(cutover)))
    w = series_window(["fips_code"], ["week_end_date"])
    rows = rows.withColumn("admissions_pctchange", lagged_pct_change("weekly_admissions", w, 1))
    return rows.select(*ADMISSIONS_COLUMNS)


def county_admissions(current: DataFrame, legacy: DataFrame, cutover: str = CUTOVER) -> DataFrame:
    """Current feed spliced with the retired feed up to ``cutover``; overlapping weeks
    appear twice and the change is not recomputed across the splice."""
    return current_admissions(current).select(*ADMISSIONS_COLUMNS).unionByName(legacy_admissions(legacy, cutover))


def spliced_rates(current: DataFrame, legacy: DataFrame, cutover: str = CUTOVER) -> DataFrame:
    """Weekly admission rates from both feeds, only the retired side cut at ``cutover``."""
    cur = current.select(
        F.lit("current").alias("source"),
        to_day("week_end_date").alias("week_end_date"),
        "fips_code",
        F.col("total_adm_all_covid_confirmed_per_100k").alias("rate_100k"),
    )
    old = legacy.select(
        F.lit("legacy").alias("source"),
        shift_date(to_day("date_updated"), LEGACY_SHIFT_DAYS).alias("week_end_date"),
        F.col("county_fips").alias("fips_code"),
        F.col("covid_hospital_admissions_per_100k").alias("rate_100k"),
    )
    old = old.where(F.col("week_end_date") <= F.lit(dt.date.fromisoformat(cutover)))
    return cur.unionByName(old)


def estimated_counts(legacy: DataFrame) -> DataFrame:
    """Weekly admissions estimated from the retired feed's rate and population."""
    return legacy.select(
        "county_fips",
        to_day("date_updated").alias("date"),
        F.col("covid_hospital_admissions_per_100k").alias("rate"),
        F.col("county_population").alias("population"),
        rate_to_count("covid_hospital_admissions_per_100k", "county_population").alias("estimated_admissions"),
    )


def legacy_rate_change(legacy: DataFrame) -> DataFrame:
    """Percent change of each retired-feed rate against the county's previous report."""
    rows = legacy.select(
        "county_fips", "date_updated", F.col("covid_hospital_admissions_per_100k").alias("rate")
    )
    w = series_window(["county_fips"], ["date_updated"])
    return rows.select(
        "county_fips", to_day("date_updated").alias("date"), "rate", lagged_pct_change("rate", w, 1).alias("pct_change")
    )


def county_labels(current: DataFrame) -> DataFrame:
    """Distinct (county, state) pairs with their 'county, state' label."""
    pairs = current.select("county", "state").distinct()
    return pairs.select("county", "state", concat_label("county", "state").alias("county_state"))


# ---- wide cumulative cases ---------------------------------------------------------


def wide_day_columns(wide: DataFrame) -> list[str]:
    """The day columns of the wide case file: every column after ``combined_key``."""
    return day_columns(wide, WIDE_LAST_ID)


def unpivoted_cases(wide: DataFrame) -> DataFrame:
    """(uid, day_header, cases) per place and day column, NULL cells kept."""
    return unpivot_dates(wide, ["uid"], wide_day_columns(wide), "day_header", "cases")


def header_dates(wide: DataFrame) -> DataFrame:
    """One row per day column of the file: its header and the date it names.

    Built from the file's schema, so it has one row per column whatever the number of
    places; it is the small side of the header join in :func:`long_cases`.
    """
    headers = wide_day_columns(wide)
    listed = "array(" + ", ".join(sql_text(h) for h in headers) + ")"
    table = wide.sparkSession.range(len(headers)).selectExpr(f"element_at({listed}, CAST(id + 1 AS INT)) AS day_header")
    return table.select("day_header", parse_day_header("day_header").alias("date"))


def long_cases(wide: DataFrame, spread_by: str = "fips_code") -> DataFrame:
    """The wide file as a long typed table: uid, normalised fips_code, date, cases.

    Each place row becomes one row per day column, so the output is over a thousand
    times the input.  The place rows are therefore hash-partitioned by ``spread_by``
    before the reshape: the reshape runs in parallel, and a later per-place window on
    that column reuses the partitioning instead of shuffling the long rows.  Codes are
    normalised once per place, and each header is parsed once and attached by a
    broadcast join.
    """
    places = wide.withColumn("fips_code", pad_code("fips"))
    parts = int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = places.repartition(parts, spread_by)
    rows = unpivot_dates(places, ["uid", "fips_code"], wide_day_columns(wide), "day_header", "cases")
    dated = rows.join(F.broadcast(header_dates(wide)), "day_header", "left")
    return dated.select("uid", "fips_code", "date", F.col("cases").cast("bigint").alias("cases"))


def day_headers(wide: DataFrame) -> DataFrame:
    """Every day header of the file with the date it names, also for a file without places."""
    return header_dates(wide).withColumnRenamed("day_header", "header")


def daily_increments(wide: DataFrame) -> DataFrame:
    """Daily new cases per place: first difference of the cumulative series."""
    rows = long_cases(wide, spread_by="uid").select("uid", "date", "cases")
    w = series_window(["uid"], ["date"])
    return rows.withColumn("increment", increments("cases", w))


def weekly_county_cases(wide: DataFrame, as_of: str = CASES_AS_OF) -> DataFrame:
    """Weekly new cases per county on every Saturday up to ``as_of``: the county spine.

    Per county, daily increments and their 7-row sums are computed over every day, then the series
    is thinned to Saturdays.  Every county has the file's days, so the Saturdays that are missing
    up to ``as_of`` are known from the header and appended to each county without a join.
    """
    rows = long_cases(wide).where(F.col("fips_code").isNotNull())
    w = series_window(["fips_code"], ["date", "uid"])
    daily = rows.select("fips_code", "date", "uid", increments("cases", w).alias("increment"))
    weekly = daily.select("fips_code", "date", rolling_sum("increment", w).alias("new_cases"))
    saturdays = weekly.where(F.dayofweek("date") == F.lit(7))
    out = saturdays.select("date", "fips_code", F.col("new_cases").cast("bigint").alias("new_cases"))
    days = {day for day in map(header_day, wide_day_columns(wide)) if day}
    span = range((dt.date.fromisoformat(as_of) - min(days)).days + 1) if days else ()
    missing = [day for day in (min(days) + dt.timedelta(n) for n in span) if day.isoweekday() == 6 and day not in days]
    if not missing:
        return out
    places = wide.select(pad_code("fips").alias("fips_code")).where(F.col("fips_code").isNotNull()).distinct()
    return out.unionByName(places.select(F.explode(F.lit(missing)).alias("date"), "fips_code", F.lit(None).cast("bigint").alias("new_cases")))


def weekly_growth(wide: DataFrame, days: int = 7) -> DataFrame:
    """Growth of each place's cumulative cases over the ``days`` days up to each day: province_state,
    date, growth, without days whose growth is unknown.

    Each difference is taken between two columns of a row, before the file is made long, so no series
    is sorted and only pairs of days that the file has become rows.
    """
    column = {header_day(c): c for c in wide_day_columns(wide)}
    pairs = [(day, column[day], column.get(day - dt.timedelta(days))) for day in column if day]
    cells = [f"named_struct('date', DATE'{day}', 'growth', CAST(`{now}` - `{then}` AS BIGINT))" for day, now, then in pairs if then]
    if not cells:
        return wide.selectExpr("province_state", "DATE(NULL) AS date", "0L AS growth").limit(0)
    return wide.selectExpr("province_state", f"inline(array({', '.join(cells)}))").where(F.col("growth").isNotNull())


def cases_reconciliation(cases: DataFrame, states: DataFrame, wide: DataFrame) -> DataFrame:
    """Each state's published weekly new cases beside the growth of the county file over the same week.

    ``n_places`` counts the state's rows in the county file and ``n_missing`` those without a growth for
    the week.  The difference is county minus state, and missing if either count is.
    """
    published = name_codes(
        cases.distinct().withColumn("state", recode("state", CITY_CODES)), "state", states, "state_code", "state_name", "state_name", drop_unknown=True
    )
    weeks = published.groupBy(to_day("end_date").alias("date"), "state_name").agg(strict_sum("new_cases").cast("bigint").alias("state_new_cases"))
    growth = weekly_growth(wide).groupBy("date", F.col("province_state").alias("state_name")).agg(
        F.sum("growth").alias("county_new_cases"), F.count("growth").alias("known")
    )
    places = wide.groupBy(F.col("province_state").alias("state_name")).agg(F.count(F.lit(1)).alias("places"))
    rows = weeks.join(growth, ["date", "state_name"], "left").join(places, "state_name", "left")
    n_places = F.coalesce("places", F.lit(0))
    return rows.select(
        "date",
        "state_name",
        "state_new_cases",
        "county_new_cases",
        n_places.alias("n_places"),
        (n_places - F.coalesce("known", F.lit(0))).alias("n_missing"),
        (F.col("county_new_cases") - F.col("state_new_cases")).alias("difference"),
    )


def county_places(wide: DataFrame) -> DataFrame:
    """Every county of the wide case file with its location: fips_code, lat, lon.  A code with several
    rows lies where the row with the smallest uid does; pseudo-places are left out."""
    rows = wide.select(pad_code("fips").alias("fips_code"), "uid", "lat", "lon")
    rows = rows.where(F.col("fips_code").isNotNull() & ~F.substring("fips_code", 1, 2).isin("80", "90"))
    first = rows.groupBy("fips_code").agg(F.min(F.struct("uid", "lat", "lon")).alias("first"))
    return first.select("fips_code", "first.lat", "first.lon")


def filled_wastewater(wide: DataFrame, county_ww: DataFrame) -> DataFrame:
    """A weekly wastewater level for every county: its own, or else that of the nearest county with one.

    Weeks end on Saturday, and a county's level is the mean of its daily means.  Every county has a row
    for each week in which any county has a level.
    """
    places = county_places(wide)
    week = saturday_on_or_after("date").alias("week_end")
    levels = county_ww.groupBy(week, F.col("countyfips_wastewater").alias("fips_code")).agg(F.avg("cdc_wastewater_percentile").alias("wastewater_percentile"))
    levels = cut_lineage(levels.join(places, "fips_code"))
    weeks = levels.agg(F.collect_set("week_end")).scalar()
    missing = places.withColumn("week_end", F.explode(weeks)).join(levels.select("week_end", "fips_code"), ["week_end", "fips_code"], "left_anti")
    near = nearest_places(missing, levels, "fips_code", "week_end")
    own = levels.select("week_end", "fips_code", F.col("fips_code").alias("source_fips"), F.lit(0.0).alias("distance_km"), "wastewater_percentile")
    source = levels.select("week_end", F.col("fips_code").alias("source_fips"), "wastewater_percentile")
    filled = near.withColumnRenamed("nearest", "source_fips").join(source, ["week_end", "source_fips"], "left")
    return own.unionByName(filled)


def land_county_cases(wide: DataFrame, out_path: str) -> DataFrame:
    """Write the long typed case table to ``out_path`` and return it read back."""
    write_table(long_cases(wide), out_path)
    return wide.sparkSession.read.parquet(out_path)


def county_state_rollup(weekly: DataFrame, states: DataFrame) -> DataFrame:
    """Weekly county cases rolled up to states (by the code's state part) and the
    nation; pseudo-places and territories without a state are left out."""
    lk = states.select(F.col("state_fips").alias("__sf"), "state_name")
    rows = weekly.join(lk, F.substring("fips_code", 1, 2) == lk["__sf"], "inner")
    out = with_total(
        rows,
        ["date"],
        "state_name",
        [
            F.count(F.lit(1)).alias("n_counties"),
            F.count("new_cases").alias("n_reporting"),
            F.sum("new_cases").cast("bigint").alias("new_cases"),
        ],
        total_label=NATION,
    )
    return out.select("date", "state_name", "n_counties", "n_reporting", "new_cases")


def county_top_cases(weekly: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` counties with most weekly new cases per Saturday, ties kept.

    ``rank() <= k`` lets Spark insert a per-partition group limit before the shuffle,
    so each date ships only its local top rows.
    """
    rows = weekly.where(F.col("new_cases").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("new_cases").desc())
    ranked = rows.withColumn("rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= F.lit(k)).select("date", "fips_code", "new_cases", "rank")


def county_feed_coverage(
    wide: DataFrame, current: DataFrame, legacy: DataFrame, wastewater: DataFrame
) -> DataFrame:
    """Which county feeds carry each normalised county code."""
    feeds = [
        (wide, "fips", "in_cases"),
        (current, "fips_code", "in_admissions"),
        (legacy, "county_fips", "in_legacy"),
        (wastewater, "county_fips", "in_wastewater"),
    ]
    flags = [f for _, _, f in feeds]
    parts = []
    for df, col, flag in feeds:
        published = df.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct()
        codes = published.select(pad_code("raw").alias("fips_code")).distinct()
        parts.append(codes.select("fips_code", *[F.lit(f == flag).alias(f) for f in flags]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("fips_code").agg(*[F.max(f).alias(f) for f in flags])


# ---- panel and extract -------------------------------------------------------------


def county_panel(spine: DataFrame, county_ww: DataFrame, admissions: DataFrame) -> DataFrame:
    """Align weekly cases, county wastewater and admissions per county and date.

    (spine FULL JOIN wastewater) LEFT JOIN admissions: admissions rows matching
    neither are lost.  Rows without a county code can never be kept, so wastewater
    rows without one are dropped before the join.  County names come from
    admissions; among spine rows a missing name takes the next later one, then any
    row takes the last earlier one.
    """
    s = spine.select(
        F.col("date").alias("s_date"), F.col("fips_code").alias("s_fips"), "new_cases", F.lit(True).alias("in_spine")
    )
    w = county_ww.where(F.col("countyfips_wastewater").isNotNull()).select(
        F.col("date").alias("w_date"),
        F.col("countyfips_wastewater").alias("w_fips"),
        "cdc_wastewater_percentchange",
        "cdc_wastewater_percentile",
    )
    sw = s.join(w, (s["s_date"] == w["w_date"]) & (s["s_fips"] == w["w_fips"]), "full").select(
        F.coalesce("s_date", "w_date").alias("date"),
        F.coalesce("s_fips", "w_fips").alias("fips_code"),
        F.coalesce("in_spine", F.lit(False)).alias("in_spine"),
        "new_cases",
        "cdc_wastewater_percentchange",
        "cdc_wastewater_percentile",
    )
    a = admissions.select(
        F.col("week_end_date").alias("a_date"),
        F.col("fips_code").alias("a_fips"),
        F.col("county_state").alias("County"),
        "weekly_admissions",
        "weekly_admissions_100k",
        "admissions_pctchange",
    )
    panel = sw.join(a, (sw["date"] == a["a_date"]) & (sw["fips_code"] == a["a_fips"]), "left")
    panel = panel.where(F.col("fips_code").isNotNull())
    spine_name = F.when(F.col("in_spine"), F.col("County"))
    up = fill_backward(spine_name, ["fips_code"], [F.col("date").desc()])
    panel = panel.withColumn(
        "County", F.when(F.col("in_spine"), F.coalesce(F.col("County"), up)).otherwise(F.col("County"))
    )
    panel = panel.withColumn("County", fill_forward("County", ["fips_code"], [F.col("date")]))
    return panel.select(
        "date",
        "fips_code",
        "County",
        "weekly_admissions",
        "weekly_admissions_100k",
        "admissions_pctchange",
        "cdc_wastewater_percentchange",
        "cdc_wastewater_percentile",
        "new_cases",
    )


def county_extract(panel: DataFrame, county_ww: DataFrame, labels: bool = True) -> DataFrame:
    """Saturdays plus the latest county-wastewater date, named counties only."""
    latest = latest_date(county_ww, "date").scalar()
    out = weekly_plus_latest(panel, "date", latest).where(F.col("County").isNotNull())
    if labels:
        out = out.select(*[F.col(c).alias(label) for c, label in COUNTY_EXTRACT_LABELS.items()])
    return out


def build_county_panel(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(county panel, county wastewater) from the landed tables."""
    spine = weekly_county_cases(read_table(spark, root, "county_cases_wide"))
    ww = wastewater_by_county(read_table(spark, root, "wastewater"), read_table(spark, root, "site_county"))
    adm = county_admissions(read_table(spark, root, "county_admissions"), read_table(spark, root, "county_admissions_legacy"))
    return county_panel(spine, ww, adm), ww


# ---- jobs over landed tables -------------------------------------------------------


def run_county_admissions(spark: SparkSession, root: str) -> DataFrame:
    return county_admissions(read_table(spark, root, "county_admissions"), read_table(spark, root, "county_admissions_legacy"))


def run_splice_at_cutover(spark: SparkSession, root: str) -> DataFrame:
    return spliced_rates(read_table(spark, root, "county_admissions"), read_table(spark, root, "county_admissions_legacy"))


def run_rate_to_count(spark: SparkSession, root: str) -> DataFrame:
    return estimated_counts(read_table(spark, root, "county_admissions_legacy"))


def run_pct_change_period(spark: SparkSession, root: str) -> DataFrame:
    return legacy_rate_change(read_table(spark, root, "county_admissions_legacy"))


def run_concat_label(spark: SparkSession, root: str) -> DataFrame:
    return county_labels(read_table(spark, root, "county_admissions"))


def run_unpivot_dates(spark: SparkSession, root: str) -> DataFrame:
    return unpivoted_cases(read_table(spark, root, "county_cases_wide"))


def run_parse_date_format(spark: SparkSession, root: str) -> DataFrame:
    return day_headers(read_table(spark, root, "county_cases_wide"))


def run_cumulative_to_increment(spark: SparkSession, root: str) -> DataFrame:
    return daily_increments(read_table(spark, root, "county_cases_wide"))


def run_land_county_cases(spark: SparkSession, root: str) -> DataFrame:
    return land_county_cases(read_table(spark, root, "county_cases_wide"), run_dir(spark, "land_county_cases"))


def run_weekly_county_cases(spark: SparkSession, root: str) -> DataFrame:
    return weekly_county_cases(read_table(spark, root, "county_cases_wide"))


def run_cases_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return cases_reconciliation(read_table(spark, root, "state_cases"), read_table(spark, root, "state_names"), read_table(spark, root, "county_cases_wide"))


def run_county_wastewater_filled(spark: SparkSession, root: str) -> DataFrame:
    ww = wastewater_by_county(read_table(spark, root, "wastewater"), read_table(spark, root, "site_county"))
    return filled_wastewater(read_table(spark, root, "county_cases_wide"), ww)


def run_county_state_rollup(spark: SparkSession, root: str) -> DataFrame:
    return county_state_rollup(run_weekly_county_cases(spark, root), read_table(spark, root, "state_names"))


def run_county_top_cases(spark: SparkSession, root: str) -> DataFrame:
    return county_top_cases(run_weekly_county_cases(spark, root))


def run_county_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    return county_feed_coverage(
        read_table(spark, root, "county_cases_wide"),
        read_table(spark, root, "county_admissions"),
        read_table(spark, root, "county_admissions_legacy"),
        read_table(spark, root, "wastewater"),
    )


def run_county_panel(spark: SparkSession, root: str) -> DataFrame:
    return build_county_panel(spark, root)[0]


def run_county_extract(spark: SparkSession, root: str) -> DataFrame:
    panel, ww = build_county_panel(spark, root)
    return county_extract(panel, ww)


# ---- reference SQL (DuckDB) stating what the jobs return ---------------------------

_PAD = (
    "CASE WHEN length(regexp_replace({c}, '\\.0$', '')) < 5 "
    "THEN lpad(regexp_replace({c}, '\\.0$', ''), 5, '0') ELSE regexp_replace({c}, '\\.0$', '') END"
)
_WIDE_IDS = "uid, iso2, iso3, code3, fips, admin2, province_state, country_region, lat, lon, combined_key"
_HEADER_DATE = (
    "CASE WHEN regexp_matches({h}, '^d_[0-9]{{1,2}}_[0-9]{{1,2}}_[0-9]{{2}}$') THEN "
    "try_strptime(split_part({h}, '_', 2) || '/' || split_part({h}, '_', 3) || '/20' || split_part({h}, '_', 4), '%m/%d/%Y')::DATE END"
)

_CURRENT_ADM = (
    "SELECT CAST(week_end_date AS DATE) AS week_end_date, county, state, "
    + _PAD.format(c="fips_code")
    + """ AS fips_code, total_adm_all_covid_confirmed AS weekly_admissions,
  admissions_covid_confirmed AS admissions_pctchange,
  total_adm_all_covid_confirmed_per_100k AS weekly_admissions_100k,
  coalesce(county, 'NA') || ', ' || coalesce(state, 'NA') AS county_state
FROM county_admissions"""
)

_LEGACY_ADM = """
SELECT week_end_date, county, state, fips_code, weekly_admissions,
  CASE WHEN prev <> 0 THEN 100.0 * (weekly_admissions - prev) / prev END AS admissions_pctchange,
  weekly_admissions_100k, county_state
FROM (
  SELECT *, lag(weekly_admissions) OVER (PARTITION BY fips_code ORDER BY week_end_date) AS prev FROM (
    SELECT CAST(CAST(date_updated AS DATE) + 2 AS DATE) AS week_end_date, county, state, county_fips AS fips_code,
      covid_hospital_admissions_per_100k / 100000.0 * county_population AS weekly_admissions,
      covid_hospital_admissions_per_100k AS weekly_admissions_100k,
      coalesce(county, 'NA') || ', ' || coalesce(state, 'NA') AS county_state
    FROM county_admissions_legacy
  )
) WHERE week_end_date <= DATE '2023-05-05'
"""

COUNTY_ADMISSIONS_SQL = _CURRENT_ADM + "\nUNION ALL\n" + _LEGACY_ADM

SPLICE_AT_CUTOVER_SQL = """
SELECT 'current' AS source, CAST(week_end_date AS DATE) AS week_end_date, fips_code,
  total_adm_all_covid_confirmed_per_100k AS rate_100k FROM county_admissions
UNION ALL
SELECT 'legacy', CAST(CAST(date_updated AS DATE) + 2 AS DATE), county_fips, covid_hospital_admissions_per_100k
FROM county_admissions_legacy WHERE CAST(date_updated AS DATE) + 2 <= DATE '2023-05-05'
"""

RATE_TO_COUNT_SQL = """
SELECT county_fips, CAST(date_updated AS DATE) AS date, covid_hospital_admissions_per_100k AS rate,
  county_population AS population,
  covid_hospital_admissions_per_100k / 100000.0 * county_population AS estimated_admissions
FROM county_admissions_legacy
"""

PCT_CHANGE_PERIOD_SQL = """
SELECT county_fips, CAST(date_updated AS DATE) AS date, rate,
  CASE WHEN prev <> 0 THEN 100.0 * (rate - prev) / prev END AS pct_change
FROM (
  SELECT county_fips, date_updated, covid_hospital_admissions_per_100k AS rate,
    lag(covid_hospital_admissions_per_100k) OVER (PARTITION BY county_fips ORDER BY date_updated) AS prev
  FROM county_admissions_legacy
)
"""

CONCAT_LABEL_SQL = """
SELECT county, state, coalesce(county, 'NA') || ', ' || coalesce(state, 'NA') AS county_state
FROM (SELECT DISTINCT county, state FROM county_admissions)
"""

_UNPIVOT = (
    "(SELECT * FROM county_cases_wide UNPIVOT INCLUDE NULLS (cases FOR day_header IN (COLUMNS(* EXCLUDE ("
    + _WIDE_IDS
    + ")))))"
)

UNPIVOT_DATES_SQL = "SELECT uid, day_header, CAST(cases AS BIGINT) AS cases FROM (SELECT uid, fips, day_header, cases FROM " + _UNPIVOT + ")"

PARSE_DATE_FORMAT_SQL = (
    "SELECT header, "
    + _HEADER_DATE.format(h="header")
    + " AS date FROM (SELECT DISTINCT day_header AS header FROM "
    + _UNPIVOT
    + ")"
)

_LONG = (
    "SELECT uid, "
    + _PAD.format(c="fips")
    + " AS fips_code, "
    + _HEADER_DATE.format(h="day_header")
    + " AS date, CAST(cases AS BIGINT) AS cases FROM "
    + _UNPIVOT
)

CUMULATIVE_TO_INCREMENT_SQL = (
    "SELECT uid, date, cases, cases - lag(cases) OVER (PARTITION BY uid ORDER BY date) AS increment FROM ("
    + _LONG
    + ")"
)

LAND_COUNTY_CASES_SQL = _LONG

WEEKLY_COUNTY_CASES_SQL = (
    "WITH l AS (" + _LONG + """ ), k AS (SELECT * FROM l WHERE fips_code IS NOT NULL),
i AS (SELECT fips_code, date, uid, cases - lag(cases) OVER (PARTITION BY fips_code ORDER BY date, uid) AS inc FROM k),
s AS (
  SELECT fips_code, date,
    CASE WHEN count(inc) OVER w = 7 THEN sum(inc) OVER w END AS new_cases
  FROM i WINDOW w AS (PARTITION BY fips_code ORDER BY date, uid ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
sat AS (SELECT * FROM s WHERE dayofweek(date) = 6),
f AS (SELECT fips_code, min(date) AS f FROM k GROUP BY 1),
cal AS (
  SELECT fips_code, CAST(unnest(generate_series(CAST(f + CAST((6 - dayofweek(f) + 7) % 7 AS INTEGER) AS TIMESTAMP),
      TIMESTAMP '2023-09-30', INTERVAL 7 DAY)) AS DATE) AS date
  FROM f WHERE f + CAST((6 - dayofweek(f) + 7) % 7 AS INTEGER) <= DATE '2023-09-30'
)
SELECT coalesce(cal.date, sat.date) AS date, coalesce(cal.fips_code, sat.fips_code) AS fips_code,
  CAST(sat.new_cases AS BIGINT) AS new_cases
FROM cal FULL JOIN sat ON cal.fips_code = sat.fips_code AND cal.date = sat.date
"""
)

CASES_RECONCILIATION_SQL = (
    "WITH l AS (SELECT uid, " + _HEADER_DATE.format(h="day_header") + """ AS date, CAST(cases AS BIGINT) AS cases, province_state
  FROM (SELECT * FROM county_cases_wide UNPIVOT INCLUDE NULLS (cases FOR day_header IN (COLUMNS(* EXCLUDE (""" + _WIDE_IDS + """)))))),
s AS (
  SELECT CAST(c.end_date AS DATE) AS date, n.state_name,
    CASE WHEN count(new_cases) = count(*) THEN CAST(sum(new_cases) AS BIGINT) END AS state_new_cases
  FROM (SELECT DISTINCT * FROM state_cases) c
  JOIN state_names n ON upper(n.state_code) = upper(CASE WHEN c.state = 'NYC' THEN 'NY' ELSE c.state END)
  GROUP BY ALL
), g AS (
  SELECT a.date, a.province_state, CAST(sum(a.cases - b.cases) AS BIGINT) AS grown, count(a.cases - b.cases) AS known
  FROM l a JOIN l b ON a.uid = b.uid AND b.date = a.date - 7 GROUP BY ALL
), p AS (SELECT province_state, count(*) AS places FROM county_cases_wide GROUP BY ALL)
SELECT s.date, s.state_name, state_new_cases, grown AS county_new_cases, coalesce(places, 0) AS n_places,
  coalesce(places, 0) - coalesce(known, 0) AS n_missing, grown - state_new_cases AS difference
FROM s LEFT JOIN g ON g.date = s.date AND g.province_state = s.state_name LEFT JOIN p ON p.province_state = s.state_name
"""
)

COUNTY_WASTEWATER_FILLED_SQL = (
    "WITH ww AS (" + WASTEWATER_BY_COUNTY_SQL + "), r AS (SELECT " + _PAD.format(c="fips") + """ AS fips_code, uid, lat, lon FROM county_cases_wide),
p AS (
  SELECT fips_code, arg_min(lat, uid) AS lat, arg_min(lon, uid) AS lon FROM r
  WHERE fips_code IS NOT NULL AND substr(fips_code, 1, 2) NOT IN ('80', '90') GROUP BY 1
), l AS (
  SELECT CAST(ww.date + CAST(6 - dayofweek(ww.date) AS INTEGER) AS DATE) AS week_end, p.*, avg(cdc_wastewater_percentile) AS level
  FROM ww JOIN p ON ww.countyfips_wastewater = p.fips_code GROUP BY ALL
), w AS (SELECT DISTINCT week_end FROM l),
d AS (
  SELECT w.week_end, p.fips_code, l.fips_code AS source_fips, l.level, CASE WHEN l.fips_code = p.fips_code THEN 0.0 ELSE
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(l.lat - p.lat) / 2), 2)
      + cos(radians(l.lat)) * cos(radians(p.lat)) * pow(sin(radians(l.lon - p.lon) / 2), 2)))) END AS distance_km
  FROM w CROSS JOIN p JOIN l ON l.week_end = w.week_end
)
SELECT week_end, fips_code, source_fips, distance_km, level AS wastewater_percentile FROM d
QUALIFY row_number() OVER (PARTITION BY week_end, fips_code ORDER BY source_fips <> fips_code, distance_km, source_fips) = 1
"""
)

COUNTY_STATE_ROLLUP_SQL = (
    "WITH wc AS (" + WEEKLY_COUNTY_CASES_SQL + """),
r AS (SELECT wc.*, s.state_name FROM wc JOIN state_names s ON substr(wc.fips_code, 1, 2) = s.state_fips)
SELECT date, state_name, count(*) AS n_counties, count(new_cases) AS n_reporting, CAST(sum(new_cases) AS BIGINT) AS new_cases
FROM r GROUP BY date, state_name
UNION ALL
SELECT date, 'United States', count(*), count(new_cases), CAST(sum(new_cases) AS BIGINT) FROM r GROUP BY date
"""
)

COUNTY_TOP_CASES_SQL = (
    "WITH wc AS (" + WEEKLY_COUNTY_CASES_SQL + """),
r AS (SELECT date, fips_code, new_cases, rank() OVER (PARTITION BY date ORDER BY new_cases DESC) AS rank
      FROM wc WHERE new_cases IS NOT NULL)
SELECT date, fips_code, new_cases, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= 10
"""
)

COUNTY_FEED_COVERAGE_SQL = (
    "WITH c AS (SELECT DISTINCT " + _PAD.format(c="fips") + " AS f FROM county_cases_wide),"
    " a AS (SELECT DISTINCT " + _PAD.format(c="fips_code") + " AS f FROM county_admissions),"
    " l AS (SELECT DISTINCT " + _PAD.format(c="county_fips") + " AS f FROM county_admissions_legacy),"
    " w AS (SELECT DISTINCT " + _PAD.format(c="county_fips") + " AS f FROM wastewater),"
    """ u AS (SELECT f FROM c UNION SELECT f FROM a UNION SELECT f FROM l UNION SELECT f FROM w)
SELECT u.f AS fips_code,
  u.f IN (SELECT f FROM c WHERE f IS NOT NULL) AS in_cases,
  u.f IN (SELECT f FROM a WHERE f IS NOT NULL) AS in_admissions,
  u.f IN (SELECT f FROM l WHERE f IS NOT NULL) AS in_legacy,
  u.f IN (SELECT f FROM w WHERE f IS NOT NULL) AS in_wastewater
FROM u WHERE u.f IS NOT NULL
"""
)

COUNTY_PANEL_SQL = (
    "WITH s AS ("
    + WEEKLY_COUNTY_CASES_SQL
    + "), w AS ("
    + WASTEWATER_BY_COUNTY_SQL
    + "), a AS ("
    + COUNTY_ADMISSIONS_SQL
    + """),
sw AS (
  SELECT coalesce(s.date, w.date) AS date, coalesce(s.fips_code, w.countyfips_wastewater) AS fips_code,
    s.fips_code IS NOT NULL AS in_spine, s.new_cases, w.cdc_wastewater_percentchange, w.cdc_wastewater_percentile
  FROM s FULL JOIN w ON s.date = w.date AND s.fips_code = w.countyfips_wastewater
),
p AS (
  SELECT sw.*, a.county_state AS county0, a.weekly_admissions, a.weekly_admissions_100k, a.admissions_pctchange
  FROM sw LEFT JOIN a ON sw.date = a.week_end_date AND sw.fips_code = a.fips_code
  WHERE sw.fips_code IS NOT NULL
),
u AS (
  SELECT *, CASE WHEN in_spine THEN coalesce(county0, first_value(CASE WHEN in_spine THEN county0 END IGNORE NULLS)
      OVER (PARTITION BY fips_code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) ELSE county0 END AS county1
  FROM p
)
SELECT date, fips_code,
  last_value(county1 IGNORE NULLS) OVER (PARTITION BY fips_code ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS County,
  weekly_admissions, weekly_admissions_100k, admissions_pctchange,
  cdc_wastewater_percentchange, cdc_wastewater_percentile, CAST(new_cases AS BIGINT) AS new_cases
FROM u
"""
)

COUNTY_EXTRACT_SQL = (
    "WITH p AS ("
    + COUNTY_PANEL_SQL
    + "), w AS ("
    + WASTEWATER_BY_COUNTY_SQL
    + """)
SELECT date, fips_code, County,
  weekly_admissions AS "New Weekly COVID-19 Hospital Admissions",
  weekly_admissions_100k AS "New Weekly COVID-19 Hospital Admissions per 100,000",
  admissions_pctchange AS "Weekly Change in COVID-19 Hospital Admissions",
  cdc_wastewater_percentchange AS "Wastewater 15-day Percent Change",
  cdc_wastewater_percentile AS "Wastewater Percentile of Maximum",
  new_cases AS "Weekly New Cases"
FROM p
WHERE (dayofweek(date) = 6 OR date = (SELECT max(date) FROM w)) AND County IS NOT NULL
"""
)
