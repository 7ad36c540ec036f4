"""Wastewater surveillance jobs: state and county means, site calendars and fills,
validity quarantine, coverage and catchment areas.

The wastewater feed is the largest input and grows with the number of sampling
sites.  It is skewed (one county serves about a tenth of all rows), repeated (exact
repeats and revised repeats of a site and date) and late.  Jobs therefore filter at
the scan, pre-aggregate before any join, and reduce to one row per site and day before
any per-site window, so no task ever holds more than one site-calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import let, pad_code, recode, saturday_on_or_after, sorted_median, to_day
from panelkit.operators.aggregates import with_total
from panelkit.operators.calendar import complete_dates
from panelkit.operators.filters import is_valid_percentile, valid_range
from panelkit.operators.graph import bipartite_components
from panelkit.operators.joins import repair_key
from panelkit.operators.windows import fill_backward, fill_forward
from panelkit.sources import limit_rows, read_table, run_dir, write_table

PERCENTILE_MAX = 100.0
# City programmes that report apart from their state (exact match).
CITY_PROGRAMMES = {"New York City": "New York", "Houston": "Texas"}
NATION = "United States"
CALENDAR_AS_OF = "2023-09-30"
FEED_ROW_CAP = 1_000_000
TREND_DAYS = 28
FLAT = 1e-9
OUTLIER_DAYS = 30
OUTLIER_NEIGHBOURS = 10
OUTLIER_TIMES = 3.0
# Turns a median distance from the median into the standard deviation of normally spread values.
MAD_TO_DEVIATION = 1.4826


def valid_rows(wastewater: DataFrame) -> DataFrame:
    """Rows whose percentile is at most 100: drops the 999 sentinel and NULLs."""
    return valid_range(wastewater, "percentile", PERCENTILE_MAX)


def _mean_aggs() -> list[Column]:
    return [
        F.avg("ptc_15d").alias("cdc_wastewater_percentchange"),
        F.avg("percentile").alias("cdc_wastewater_percentile"),
    ]


def wastewater_by_state(wastewater: DataFrame) -> DataFrame:
    """Daily mean percent change and percentile per state, city programmes folded in,
    plus a national row that averages all site rows (not the state means)."""
    rows = valid_rows(wastewater).select(
        to_day("date_end").alias("date"),
        recode("reporting_jurisdiction", CITY_PROGRAMMES).alias("reporting_jurisdiction"),
        "ptc_15d",
        "percentile",
    )
    out = with_total(rows, ["date"], "reporting_jurisdiction", _mean_aggs(), total_label=NATION)
    return out.select("date", "reporting_jurisdiction", "cdc_wastewater_percentchange", "cdc_wastewater_percentile")


def jurisdiction_means(wastewater: DataFrame) -> DataFrame:
    """Unweighted mean of valid site rows per day and jurisdiction as published."""
    rows = valid_rows(wastewater)
    return rows.groupBy(to_day("date_end").alias("date"), "reporting_jurisdiction").agg(
        F.avg("ptc_15d").alias("mean_ptc_15d"),
        F.avg("percentile").alias("mean_percentile"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def valid_range_rows(wastewater: DataFrame) -> DataFrame:
    return valid_rows(wastewater).select("key_plot_id", to_day("date_end").alias("date"), "percentile", "ptc_15d")


def latest_dates(wastewater: DataFrame) -> DataFrame:
    """The latest sample date over all rows and over valid rows, in one pass."""
    day = to_day("date_end")
    return wastewater.agg(
        F.max(day).alias("latest_all"),
        F.max(F.when(is_valid_percentile(), day)).alias("latest_valid"),
    )


def site_spans(wastewater: DataFrame) -> DataFrame:
    """First and last sample date of each site, with its row and date counts."""
    day = to_day("date_end")
    return wastewater.groupBy("key_plot_id").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(day).alias("n_dates"),
    )


def padded_codes(wastewater: DataFrame) -> DataFrame:
    """Every distinct published county code with its leading zeros restored."""
    codes = wastewater.where(F.col("county_fips").isNotNull()).select("county_fips").distinct()
    return codes.select("county_fips", pad_code("county_fips").alias("padded"))


def repaired_counties(wastewater: DataFrame, site_county: DataFrame) -> DataFrame:
    """Wastewater rows with their county code normalised and, when missing, filled from
    the hand-kept site lookup.  Each matching lookup row yields its own row."""
    rows = wastewater.select("key_plot_id", to_day("date_end").alias("date"), pad_code("county_fips").alias("county_fips"))
    repaired = repair_key(rows, site_county, "key_plot_id", "county_fips", "sup_fips", out="county_repaired")
    return repaired.select("key_plot_id", "date", "county_fips", "county_repaired")


def wastewater_by_county(wastewater: DataFrame, site_county: DataFrame) -> DataFrame:
    """Daily mean percent change and percentile per county, with missing site counties
    repaired from the site lookup (the replacement as read).  Unrepaired rows form one
    NULL-county group.

    The lookup is joined first, which needs no shuffle while the lookup is small, and rows are
    then aggregated once, combined before the shuffle.  A site listed twice in the lookup counts for
    both counties.
    """
    rows = valid_rows(wastewater).select("key_plot_id", to_day("date_end").alias("date"), pad_code("county_fips").alias("code"), "ptc_15d", "percentile")
    repaired = repair_key(rows, site_county, "key_plot_id", "code", "sup_fips", out="countyfips_wastewater")
    return repaired.groupBy("date", "countyfips_wastewater").agg(*_mean_aggs())


def site_calendar(wastewater: DataFrame, as_of: str = CALENDAR_AS_OF) -> DataFrame:
    """Every site gets a row for each day from its first sample to ``as_of``; days
    without a sample get one row with NULL percentile."""
    rows = wastewater.select("key_plot_id", to_day("date_end").alias("date"), "percentile")
    return complete_dates(rows, ["key_plot_id"], "date", as_of)


def site_daily_change(wastewater: DataFrame) -> DataFrame:
    """One row per site and day holding the largest non-NULL percent change."""
    return wastewater.groupBy("key_plot_id", to_day("date_end").alias("date")).agg(F.max("ptc_15d").alias("ptc_15d"))


def filled_change(wastewater: DataFrame, direction: str) -> DataFrame:
    """Per site, missing daily percent change filled with the last earlier (``down``)
    or next later (``up``) known value."""
    daily = site_daily_change(wastewater)
    if direction == "down":
        filled = fill_forward("ptc_15d", ["key_plot_id"], [F.col("date")])
    elif direction == "up":
        filled = fill_backward("ptc_15d", ["key_plot_id"], [F.col("date").desc()])
    else:
        raise ValueError("direction must be 'up' or 'down'")
    return daily.select("key_plot_id", "date", "ptc_15d", filled.alias("filled"))


def site_trends(wastewater: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Whether each site's levels rose or fell over the ``days`` days that end on its own last valid day.

    Rows are summed per site and day first, so a window over a site holds one row per day.  Sites
    without valid rows stay, with nothing but a count of 0.
    """
    valid = F.coalesce(F.col("percentile") <= PERCENTILE_MAX, F.lit(False))
    change = F.when(valid, F.col("ptc_15d"))
    daily = wastewater.groupBy("key_plot_id", to_day("date_end").alias("date")).agg(
        F.max(valid).alias("valid"), F.sum(change).alias("total"), F.count(change).alias("n")
    )
    latest = F.max(F.when(F.col("valid"), F.col("date"))).over(Window.partitionBy("key_plot_id"))
    recent = F.col("date") > F.date_sub("latest_date", days)
    sites = daily.withColumn("latest_date", latest).groupBy("key_plot_id", "latest_date").agg(
        F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("n_values"), F.sum(F.when(recent, F.col("total"))).alias("total")
    )
    mean = F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values"))
    rows = sites.select("key_plot_id", "latest_date", "n_values", mean.alias("mean_change"))
    flat = F.abs("mean_change") <= FLAT
    direction = F.when(flat, F.lit("flat")).when(F.col("mean_change") > 0, F.lit("up")).when(F.col("mean_change") < 0, F.lit("down"))
    return rows.withColumn("direction", direction)


def change_outliers(wastewater: DataFrame, days: int = OUTLIER_DAYS, least: int = OUTLIER_NEIGHBOURS, times: float = OUTLIER_TIMES) -> DataFrame:
    """Changes that lie far outside what the same site measured on other days up to ``days`` days away.

    ``usual`` is the median of at least ``least`` such values and ``spread`` their scaled median distance
    from it; a value more than ``times`` the spread away is returned.  Repeats count once.
    """
    rows = valid_rows(wastewater).where(F.col("ptc_15d").isNotNull())
    values = rows.select("key_plot_id", to_day("date_end").alias("date"), "ptc_15d").distinct()
    site = Window.partitionBy("key_plot_id").orderBy(F.unix_date("date"))
    near = F.concat(*[F.collect_list("ptc_15d").over(site.rangeBetween(*ends)) for ends in ((-days, -1), (1, days))])

    def spread(near: Column, usual: Column) -> Column:
        return F.lit(MAD_TO_DEVIATION) * sorted_median(F.sort_array(F.transform(near, lambda x: F.abs(x - usual))))

    def measures(near: Column) -> Column:
        return let(sorted_median(near), lambda usual: F.struct(usual.alias("usual"), spread(near, usual).alias("spread")))

    found = values.withColumn("near", near).where(F.size("near") >= least)
    found = found.withColumn("m", let(F.sort_array("near"), measures))
    away = F.abs(F.col("ptc_15d") - F.col("m.usual")) > times * F.col("m.spread")
    return found.where(away).select("key_plot_id", "date", "ptc_15d", F.size("near").cast("bigint").alias("n_neighbours"), "m.usual", "m.spread")


def county_worklist(wastewater: DataFrame, site_county: DataFrame) -> DataFrame:
    """Sites whose hand-kept county repair is ``missing``, ``conflicting``, ``unneeded`` or for an ``unknown``
    site.

    Both tables are reduced to one row per site and county code before they meet, so repeats cost
    nothing and no join is needed.
    """
    none = F.lit(None).cast("date").alias("last_date")
    reported = wastewater.groupBy("key_plot_id", pad_code("county_fips").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(0).alias("listed"), F.max(to_day("date_end")).alias("last_date")
    )
    listed = site_county.select("key_plot_id", pad_code("sup_fips").alias("code"), F.lit(0).cast("bigint").alias("n_rows"), F.lit(1).alias("listed"), none)
    codes = reported.unionAll(listed.distinct()).groupBy("key_plot_id", "code").agg(
        F.sum("n_rows").alias("n_rows"), F.max("listed").alias("listed"), F.max("last_date").alias("last_date")
    )
    known = F.col("code").isNotNull()
    own = F.when(known & (F.col("n_rows") > 0), F.col("code"))
    sites = codes.groupBy("key_plot_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n_rows"))), F.lit(0)).alias("n_without_county"),
        F.count(F.when(known & (F.col("listed") == 1), 1)).alias("n_listed"),
        F.when(F.count(own) == 1, F.max(own)).alias("reported_county"),
        F.max("last_date").alias("last_date"),
        F.count("code").alias("n_codes"),
    )
    lacking, has_list = F.col("n_without_county") > 0, F.col("n_listed") > 0
    problem = (
        F.when(F.col("n_rows") == 0, F.lit("unknown"))
        .when(~lacking & has_list, F.lit("unneeded"))
        .when(lacking & ~has_list, F.lit("missing"))
        .when(lacking & has_list & (F.col("n_codes") > 1), F.lit("conflicting"))
    )
    rows = sites.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return rows.select("key_plot_id", "problem", "n_rows", "n_without_county", "n_listed", "reported_county", "last_date")


def capped_rows(wastewater: DataFrame, n: int = FEED_ROW_CAP) -> DataFrame:
    """The first ``n`` rows by site, sample date and percentile (NULL last)."""
    rows = wastewater.select("key_plot_id", "date_end", "percentile")
    order = [
        F.col("key_plot_id").asc_nulls_last(),
        F.col("date_end").asc_nulls_last(),
        F.col("percentile").asc_nulls_last(),
    ]
    return limit_rows(rows, n, order).select("key_plot_id", to_day("date_end").alias("date"), "percentile")


def quarantine_reason() -> Column:
    """Why a wastewater row fails the validity check, NULL when it passes."""
    pct = F.col("percentile")
    return F.when(pct.isNull(), F.lit("percentile_null")).when(pct > F.lit(PERCENTILE_MAX), F.lit("percentile_out_of_range"))


def split_valid(wastewater: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): clean rows unchanged; failing rows with a ``reason``."""
    reason = quarantine_reason()
    clean = wastewater.where(reason.isNull())
    quarantined = wastewater.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return clean, quarantined


def write_quarantine(wastewater: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean and quarantine tables under ``out_dir``; return their paths."""
    clean, quarantined = split_valid(wastewater)
    clean_path, bad_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    write_table(clean, clean_path)
    write_table(quarantined, bad_path)
    return clean_path, bad_path


def site_coverage(wastewater: DataFrame) -> DataFrame:
    """Weekly coverage per state: active sites, sites with valid values and the
    population they serve (each site counted once with its largest population)."""
    per_site = wastewater.groupBy(
        "wwtp_jurisdiction", saturday_on_or_after(to_day("date_end")).alias("week_end"), "key_plot_id"
    ).agg(
        F.max(is_valid_percentile().cast("int")).alias("valid"),
        F.max("population_served").alias("pop"),
    )
    return per_site.groupBy("wwtp_jurisdiction", "week_end").agg(
        F.count("key_plot_id").alias("n_sites"),
        F.count(F.when(F.col("valid") == 1, F.col("key_plot_id"))).alias("n_valid_sites"),
        F.sum("pop").cast("bigint").alias("population_served"),
    )


def monthly_sites(wastewater: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct sites reporting per jurisdiction and month, with the row count.

    By default the count is exact: rows are first reduced to distinct (jurisdiction,
    month, site) triples with a map-side partial aggregate, so the shuffle carries at
    most sites x months rows however many samples there are.  A HyperLogLog++ sketch
    (``rsd`` given) saves that shuffle only when sites per group run into the
    millions, and with few sites per group a single register collision already moves
    the estimate by more than 5%.
    """
    month = F.trunc(to_day("date_end"), "month").alias("month")
    if rsd is not None:
        return wastewater.groupBy("reporting_jurisdiction", month).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("key_plot_id", rsd=rsd).alias("n_sites"),
        )
    per_site = wastewater.groupBy("reporting_jurisdiction", month, "key_plot_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_site.groupBy("reporting_jurisdiction", "month").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_sites"),
    )


def monthly_median(wastewater: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly median of valid percentiles per state (rank error 1/accuracy)."""
    return valid_rows(wastewater).groupBy(
        "wwtp_jurisdiction", F.trunc(to_day("date_end"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("percentile", 0.5, accuracy).alias("median_percentile"),
    )


def site_county_links(wastewater: DataFrame) -> DataFrame:
    """Distinct (county, site) links: every county named in a site's code list."""
    published = wastewater.where(F.col("county_fips").isNotNull()).select("key_plot_id", "county_fips").distinct()
    parts = published.select("key_plot_id", F.explode(F.split("county_fips", ",")).alias("part"))
    parts = parts.select("key_plot_id", F.trim(F.col("part")).alias("part")).where(F.length("part") > 0)
    return parts.select(pad_code("part").alias("county_fips"), "key_plot_id").distinct()


def sewershed_components(wastewater: DataFrame) -> DataFrame:
    """Counties grouped into connected catchment areas through shared sites."""
    links = site_county_links(wastewater)
    comp = bipartite_components(links, "county_fips", "key_plot_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_counties"))
    sites = (
        links.join(comp, "county_fips")
        .groupBy("component")
        .agg(F.countDistinct("key_plot_id").alias("n_sites"))
    )
    return comp.join(sizes, "component").join(sites, "component").select(
        "county_fips", "component", "n_counties", "n_sites"
    )


# ---- jobs over landed tables -------------------------------------------------------


def run_wastewater_by_state(spark: SparkSession, root: str) -> DataFrame:
    return wastewater_by_state(read_table(spark, root, "wastewater"))


def run_agg_mean(spark: SparkSession, root: str) -> DataFrame:
    return jurisdiction_means(read_table(spark, root, "wastewater"))


def run_filter_valid_range(spark: SparkSession, root: str) -> DataFrame:
    return valid_range_rows(read_table(spark, root, "wastewater"))


def run_agg_latest_date(spark: SparkSession, root: str) -> DataFrame:
    return latest_dates(read_table(spark, root, "wastewater"))


def run_agg_first_date(spark: SparkSession, root: str) -> DataFrame:
    return site_spans(read_table(spark, root, "wastewater"))


def run_pad_code(spark: SparkSession, root: str) -> DataFrame:
    return padded_codes(read_table(spark, root, "wastewater"))


def run_join_lookup_repair(spark: SparkSession, root: str) -> DataFrame:
    return repaired_counties(read_table(spark, root, "wastewater"), read_table(spark, root, "site_county"))


def run_wastewater_by_county(spark: SparkSession, root: str) -> DataFrame:
    return wastewater_by_county(read_table(spark, root, "wastewater"), read_table(spark, root, "site_county"))


def run_complete_calendar(spark: SparkSession, root: str) -> DataFrame:
    return site_calendar(read_table(spark, root, "wastewater"))


def run_fill_forward(spark: SparkSession, root: str) -> DataFrame:
    return filled_change(read_table(spark, root, "wastewater"), "down")


def run_fill_backward(spark: SparkSession, root: str) -> DataFrame:
    return filled_change(read_table(spark, root, "wastewater"), "up")


def run_wastewater_site_trend(spark: SparkSession, root: str) -> DataFrame:
    return site_trends(read_table(spark, root, "wastewater"))


def run_limit_rows(spark: SparkSession, root: str) -> DataFrame:
    return capped_rows(read_table(spark, root, "wastewater"))


def run_quarantine_wastewater(spark: SparkSession, root: str) -> DataFrame:
    _, bad_path = write_quarantine(read_table(spark, root, "wastewater"), run_dir(spark, "quarantine_wastewater"))
    bad = spark.read.parquet(bad_path)
    return bad.select("key_plot_id", to_day("date_end").alias("date"), "percentile", "reason")


def run_site_coverage(spark: SparkSession, root: str) -> DataFrame:
    return site_coverage(read_table(spark, root, "wastewater"))


def run_approx_distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sites(read_table(spark, root, "wastewater"))


def run_approx_percentile_state(spark: SparkSession, root: str) -> DataFrame:
    return monthly_median(read_table(spark, root, "wastewater"))


def run_sewershed_components(spark: SparkSession, root: str) -> DataFrame:
    return sewershed_components(read_table(spark, root, "wastewater"))


# ---- reference SQL (DuckDB) stating what the jobs return ---------------------------

_PAD = (
    "CASE WHEN length(regexp_replace({c}, '\\.0$', '')) < 5 "
    "THEN lpad(regexp_replace({c}, '\\.0$', ''), 5, '0') ELSE regexp_replace({c}, '\\.0$', '') END"
)

WASTEWATER_BY_STATE_SQL = """
WITH v AS (
  SELECT CAST(date_end AS DATE) AS date,
    CASE reporting_jurisdiction WHEN 'New York City' THEN 'New York' WHEN 'Houston' THEN 'Texas'
         ELSE reporting_jurisdiction END AS j, ptc_15d, percentile
  FROM wastewater WHERE percentile <= 100
)
SELECT date, j AS reporting_jurisdiction, avg(ptc_15d) AS cdc_wastewater_percentchange,
  avg(percentile) AS cdc_wastewater_percentile FROM v GROUP BY date, j
UNION ALL
SELECT date, 'United States', avg(ptc_15d), avg(percentile) FROM v GROUP BY date
"""

AGG_MEAN_SQL = """
SELECT CAST(date_end AS DATE) AS date, reporting_jurisdiction,
  avg(ptc_15d) AS mean_ptc_15d, avg(percentile) AS mean_percentile, count(*) AS n_rows
FROM wastewater WHERE percentile <= 100 GROUP BY 1, 2
"""

FILTER_VALID_RANGE_SQL = """
SELECT key_plot_id, CAST(date_end AS DATE) AS date, percentile, ptc_15d
FROM wastewater WHERE percentile <= 100
"""

AGG_LATEST_DATE_SQL = """
SELECT max(CAST(date_end AS DATE)) AS latest_all,
  max(CASE WHEN percentile <= 100 THEN CAST(date_end AS DATE) END) AS latest_valid
FROM wastewater
"""

AGG_FIRST_DATE_SQL = """
SELECT key_plot_id, min(CAST(date_end AS DATE)) AS first_date, max(CAST(date_end AS DATE)) AS last_date,
  count(*) AS n_rows, count(DISTINCT CAST(date_end AS DATE)) AS n_dates
FROM wastewater GROUP BY key_plot_id
"""

PAD_CODE_SQL = (
    "SELECT county_fips, "
    + _PAD.format(c="county_fips")
    + " AS padded FROM (SELECT DISTINCT county_fips FROM wastewater WHERE county_fips IS NOT NULL)"
)

JOIN_LOOKUP_REPAIR_SQL = (
    "WITH r AS (SELECT key_plot_id, CAST(date_end AS DATE) AS date, "
    + _PAD.format(c="county_fips")
    + """ AS county_fips FROM wastewater)
SELECT r.key_plot_id, r.date, r.county_fips, coalesce(r.county_fips, s.sup_fips) AS county_repaired
FROM r LEFT JOIN site_county s ON r.key_plot_id = s.key_plot_id
"""
)

WASTEWATER_BY_COUNTY_SQL = (
    "WITH r AS (SELECT key_plot_id, CAST(date_end AS DATE) AS date, "
    + _PAD.format(c="county_fips")
    + """ AS code, ptc_15d, percentile FROM wastewater WHERE percentile <= 100)
SELECT r.date, coalesce(r.code, s.sup_fips) AS countyfips_wastewater,
  avg(r.ptc_15d) AS cdc_wastewater_percentchange, avg(r.percentile) AS cdc_wastewater_percentile
FROM r LEFT JOIN site_county s ON r.key_plot_id = s.key_plot_id
GROUP BY 1, 2
"""
)

COMPLETE_CALENDAR_SQL = """
WITH r AS (SELECT key_plot_id, CAST(date_end AS DATE) AS date, percentile FROM wastewater),
f AS (SELECT key_plot_id, min(date) AS f FROM r GROUP BY 1),
cal AS (
  SELECT key_plot_id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), TIMESTAMP '2023-09-30', INTERVAL 1 DAY)) AS DATE) AS date
  FROM f WHERE f <= DATE '2023-09-30'
)
SELECT key_plot_id, date, percentile FROM r
UNION ALL
SELECT c.key_plot_id, c.date, CAST(NULL AS DOUBLE) FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.key_plot_id = c.key_plot_id AND r.date = c.date)
"""

_DAILY_CHANGE = """
WITH d AS (SELECT key_plot_id, CAST(date_end AS DATE) AS date, max(ptc_15d) AS ptc_15d FROM wastewater GROUP BY 1, 2)
"""

FILL_FORWARD_SQL = _DAILY_CHANGE + """
SELECT key_plot_id, date, ptc_15d,
  last_value(ptc_15d IGNORE NULLS) OVER (PARTITION BY key_plot_id ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM d
"""

FILL_BACKWARD_SQL = _DAILY_CHANGE + """
SELECT key_plot_id, date, ptc_15d,
  first_value(ptc_15d IGNORE NULLS) OVER (PARTITION BY key_plot_id ORDER BY date
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled
FROM d
"""

LIMIT_ROWS_SQL = """
SELECT key_plot_id, CAST(date_end AS DATE) AS date, percentile FROM (
  SELECT * FROM wastewater ORDER BY key_plot_id NULLS LAST, date_end NULLS LAST, percentile NULLS LAST LIMIT 1000000
)
"""

QUARANTINE_WASTEWATER_SQL = """
SELECT key_plot_id, CAST(date_end AS DATE) AS date, percentile,
  CASE WHEN percentile IS NULL THEN 'percentile_null' ELSE 'percentile_out_of_range' END AS reason
FROM wastewater WHERE NOT coalesce(percentile <= 100, false)
"""

SITE_COVERAGE_SQL = """
WITH r AS (
  SELECT wwtp_jurisdiction, CAST(date_end AS DATE) AS d, key_plot_id, percentile, population_served FROM wastewater
), s AS (
  SELECT wwtp_jurisdiction, CAST(d + CAST(6 - dayofweek(d) AS INTEGER) AS DATE) AS week_end, key_plot_id,
    max(CASE WHEN percentile <= 100 THEN 1 ELSE 0 END) AS valid, max(population_served) AS pop
  FROM r GROUP BY 1, 2, 3
)
SELECT wwtp_jurisdiction, week_end, count(*) AS n_sites,
  count(CASE WHEN valid = 1 THEN 1 END) AS n_valid_sites, CAST(sum(pop) AS BIGINT) AS population_served
FROM s GROUP BY 1, 2
"""

DISTINCT_WASTEWATER_SQL = "SELECT DISTINCT * FROM wastewater"

_PAD_PART = _PAD.format(c="trim(part)")

SEWERSHED_COMPONENTS_SQL = (
    """
WITH RECURSIVE links AS (
  SELECT DISTINCT """
    + _PAD_PART
    + """ AS c, key_plot_id AS s
  FROM (SELECT key_plot_id, unnest(string_split(county_fips, ',')) AS part FROM wastewater WHERE county_fips IS NOT NULL)
  WHERE length(trim(part)) > 0
), pairs AS (
  SELECT DISTINCT a.c AS c1, b.c AS c2 FROM links a JOIN links b ON a.s = b.s
), reach(c, r) AS (
  SELECT c1, c2 FROM pairs
  UNION
  SELECT reach.c, pairs.c2 FROM reach JOIN pairs ON reach.r = pairs.c1
), comp AS (
  SELECT c AS county_fips, min(r) AS component FROM reach GROUP BY c
), sizes AS (
  SELECT comp.component, count(DISTINCT comp.county_fips) AS n_counties, count(DISTINCT links.s) AS n_sites
  FROM comp JOIN links ON links.c = comp.county_fips GROUP BY comp.component
)
SELECT comp.county_fips, comp.component, sizes.n_counties, sizes.n_sites
FROM comp JOIN sizes USING (component)
"""
)


# Columns a site row carries only for bookkeeping, dropped before the means.
HELPER_COLUMNS = ["sample_location_specify", "sampling_prior", "first_sample_date", "date_start", "detect_prop_15d"]


def without_helpers(wastewater: DataFrame) -> DataFrame:
    """Site rows without their bookkeeping columns."""
    return wastewater.drop(*HELPER_COLUMNS)


def coded_rows(wastewater: DataFrame) -> DataFrame:
    """Site rows that name a county (the code as published is present)."""
    from panelkit.operators.filters import not_null

    return not_null(wastewater, "county_fips").select("key_plot_id", to_day("date_end").alias("date"), "county_fips")


def site_day_counts(wastewater: DataFrame, as_of: str = CALENDAR_AS_OF) -> DataFrame:
    """Per site, its first sample date and the number of calendar days from it to the
    run date, counted from the generated day sequence."""
    from panelkit.operators.calendar import day_sequence

    firsts = wastewater.groupBy("key_plot_id").agg(F.min(to_day("date_end")).alias("first_date"))
    return firsts.select("key_plot_id", "first_date", F.size(day_sequence(F.col("first_date"), as_of)).cast("bigint").alias("n_days"))


def run_drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return without_helpers(read_table(spark, root, "wastewater"))


def run_filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    return coded_rows(read_table(spark, root, "wastewater"))


def run_date_sequence(spark: SparkSession, root: str) -> DataFrame:
    return site_day_counts(read_table(spark, root, "wastewater"))


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (" + ", ".join(HELPER_COLUMNS) + ") FROM wastewater"

FILTER_NOT_NULL_SQL = "SELECT key_plot_id, CAST(date_end AS DATE) AS date, county_fips FROM wastewater WHERE county_fips IS NOT NULL"

DATE_SEQUENCE_SQL = """
SELECT key_plot_id, first_date,
  CAST(CASE WHEN first_date <= DATE '2023-09-30' THEN datediff('day', first_date, DATE '2023-09-30') + 1 ELSE 0 END AS BIGINT) AS n_days
FROM (SELECT key_plot_id, min(CAST(date_end AS DATE)) AS first_date FROM wastewater GROUP BY 1)
"""

APPROX_DISTINCT_SITES_SQL = """
SELECT reporting_jurisdiction, CAST(date_trunc('month', CAST(date_end AS DATE)) AS DATE) AS month,
  count(*) AS n_rows, count(DISTINCT key_plot_id) AS n_sites
FROM wastewater GROUP BY 1, 2
"""

WASTEWATER_SITE_TREND_SQL = """
WITH v AS (SELECT key_plot_id, CAST(date_end AS DATE) AS date, ptc_15d FROM wastewater WHERE percentile <= 100),
l AS (SELECT key_plot_id, max(date) AS latest_date FROM v GROUP BY 1),
m AS (
  SELECT v.key_plot_id, any_value(latest_date) AS latest_date, count(ptc_15d) AS n_values, avg(ptc_15d) AS mean_change
  FROM v JOIN l ON v.key_plot_id = l.key_plot_id AND date > latest_date - 28 GROUP BY 1
)
SELECT s.key_plot_id, latest_date, coalesce(n_values, 0) AS n_values, mean_change,
  CASE WHEN abs(mean_change) <= 1e-9 THEN 'flat' WHEN mean_change > 0 THEN 'up' WHEN mean_change < 0 THEN 'down' END AS direction
FROM (SELECT DISTINCT key_plot_id FROM wastewater) s LEFT JOIN m ON s.key_plot_id = m.key_plot_id
"""


def run_wastewater_outliers(spark: SparkSession, root: str) -> DataFrame:
    return change_outliers(read_table(spark, root, "wastewater"))


def run_site_county_worklist(spark: SparkSession, root: str) -> DataFrame:
    return county_worklist(read_table(spark, root, "wastewater"), read_table(spark, root, "site_county"))


WASTEWATER_OUTLIERS_SQL = """
WITH v AS (SELECT DISTINCT key_plot_id, CAST(date_end AS DATE) AS date, ptc_15d FROM wastewater WHERE percentile <= 100 AND ptc_15d IS NOT NULL),
n AS (
  SELECT a.key_plot_id, a.date, a.ptc_15d, b.ptc_15d AS near, median(b.ptc_15d) OVER w AS usual, count(*) OVER w AS n_neighbours
  FROM v a JOIN v b ON a.key_plot_id IS NOT DISTINCT FROM b.key_plot_id AND a.date <> b.date AND abs(a.date - b.date) <= 30
  WINDOW w AS (PARTITION BY a.key_plot_id, a.date, a.ptc_15d)
)
SELECT key_plot_id, date, ptc_15d, n_neighbours, usual, 1.4826 * median(abs(near - usual)) AS spread
FROM n WHERE n_neighbours >= 10 GROUP BY ALL HAVING abs(ptc_15d - usual) > 3 * (1.4826 * median(abs(near - usual)))
"""

_CODE = "CASE WHEN length(regexp_replace({c}, '\\.0$', '')) < 5 THEN lpad(regexp_replace({c}, '\\.0$', ''), 5, '0') ELSE regexp_replace({c}, '\\.0$', '') END"

SITE_COUNTY_WORKLIST_SQL = (
    "WITH w AS (SELECT key_plot_id, " + _CODE.format(c="county_fips") + " AS code, CAST(date_end AS DATE) AS date FROM wastewater),\n"
    "l AS (SELECT DISTINCT key_plot_id, " + _CODE.format(c="sup_fips") + """ AS code FROM site_county),
k AS (SELECT key_plot_id FROM w UNION SELECT key_plot_id FROM l),
s AS (
  SELECT k.key_plot_id,
    (SELECT count(*) FROM w WHERE w.key_plot_id = k.key_plot_id) AS n_rows,
    (SELECT count(*) FROM w WHERE w.key_plot_id = k.key_plot_id AND code IS NULL) AS n_without_county,
    (SELECT count(code) FROM l WHERE l.key_plot_id = k.key_plot_id) AS n_listed,
    (SELECT CASE WHEN count(DISTINCT code) = 1 THEN max(code) END FROM w WHERE w.key_plot_id = k.key_plot_id) AS reported_county,
    (SELECT max(date) FROM w WHERE w.key_plot_id = k.key_plot_id) AS last_date,
    (SELECT count(DISTINCT code) FROM (SELECT key_plot_id, code FROM w UNION SELECT * FROM l) c WHERE c.key_plot_id = k.key_plot_id) AS n_codes
  FROM k
)
SELECT key_plot_id, CASE WHEN n_rows = 0 THEN 'unknown' WHEN n_without_county = 0 THEN 'unneeded' WHEN n_listed = 0 THEN 'missing' ELSE 'conflicting' END AS problem,
  n_rows, n_without_county, n_listed, reported_county, last_date
FROM s WHERE n_rows = 0 OR (n_without_county = 0 AND n_listed > 0) OR (n_without_county > 0 AND (n_listed = 0 OR n_codes > 1))
"""
)
