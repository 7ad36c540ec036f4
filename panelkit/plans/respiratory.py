"""Respiratory hospitalisation rates (weekly, per stratum and surveillance network).

The feed repeats rows exactly and sometimes re-reports a stratum and week with a
different rate; an empty rate of a reported row counts as 0, while a combination
that was never reported stays missing.  The extract keeps the highest rate per
stratum, week and network and pivots networks into columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import null_to_zero, to_day
from panelkit.operators.reshape import pivot_categories
from panelkit.sources import read_table

STRATA = ["week_ending_date", "age_group", "sex", "race_ethnicity", "site"]
EXTRACT_KEYS = STRATA + ["surveillance_network"]
# Surveillance networks whose extract columns come first, in this order.
NETWORKS = ["COVID-NET", "FluSurv-NET", "RSV-NET", "Combined"]
# Rate types pivoted into columns, with the column each becomes.
RATE_TYPES = {"Crude Rate": "crude_rate", "Age adjusted Rate": "age_adjusted_rate"}
OVERALL = "Overall"
CRUDE = "Crude Rate"
SERIES = ["surveillance_network", "site", "age_group", "sex", "race_ethnicity"]
CYCLE_DAYS = 52 * 7
GROUPS = ["age_group", "sex", "race_ethnicity"]


def projected(respiratory: DataFrame) -> DataFrame:
    """The extract's seven columns with the week reduced to its date part."""
    return respiratory.select(
        to_day("week_ending_date").alias("week_ending_date"),
        "age_group",
        "sex",
        "race_ethnicity",
        "site",
        "surveillance_network",
        "weekly_rate",
    )


def distinct_reports(respiratory: DataFrame) -> DataFrame:
    """Whole-row repeats removed after projection (NULL equals NULL)."""
    return projected(respiratory).distinct()


def highest_reports(respiratory: DataFrame) -> DataFrame:
    """One row per stratum, week and network holding its highest rate, an empty rate
    read as 0."""
    rows = projected(respiratory)
    return rows.groupBy(*EXTRACT_KEYS).agg(F.max(null_to_zero("weekly_rate")).alias("weekly_rate"))


def rates_by_type(respiratory: DataFrame) -> DataFrame:
    """Highest rate per stratum, week and network, one column per rate type."""
    rows = respiratory.select(
        to_day("week_ending_date").alias("week_ending_date"),
        "age_group", "sex", "race_ethnicity", "site", "surveillance_network", "rate_type", "weekly_rate",
    )
    return pivot_categories(rows, EXTRACT_KEYS, "rate_type", "weekly_rate", list(RATE_TYPES), list(RATE_TYPES.values()))


def reported_networks(respiratory: DataFrame) -> list[str]:
    """The known networks, then any other that reports, by name."""
    names = respiratory.where(F.col("surveillance_network").isNotNull()).select("surveillance_network").distinct()
    return NETWORKS + sorted(r[0] for r in names.collect() if r[0] not in NETWORKS)


def respiratory_extract(respiratory: DataFrame, networks: Sequence[str] | None = None) -> DataFrame:
    """Weekly rates per stratum with one column per network, by default every network that
    reports.

    Deduplication, the empty-rate rule, the highest-rate rule and the pivot fuse into
    one grouped ``max`` of the zero-filled rate; the zero fill happens inside the max so
    reported-but-empty is 0 while never-reported stays NULL.
    """
    rows = projected(respiratory).withColumn("weekly_rate", null_to_zero("weekly_rate"))
    return pivot_categories(rows, STRATA, "surveillance_network", "weekly_rate", list(networks or reported_networks(respiratory)))


def against_earlier_years(respiratory: DataFrame) -> DataFrame:
    """Each week's highest crude rate per series with the number, mean and maximum of the same series'
    rates in the same week of earlier years.

    The same week lies a multiple of 52 weeks back, so weeks are numbered in a 52-week cycle and running
    aggregates over equal positions take the place of a self-join.
    """
    crude = respiratory.where((F.col("rate_type") == CRUDE) & F.col("weekly_rate").isNotNull())
    week = to_day("week_ending_date").alias("week_ending_date")
    weeks = crude.groupBy(*SERIES, week).agg(F.max("weekly_rate").alias("weekly_rate"))
    position = F.pmod(F.unix_date("week_ending_date"), F.lit(CYCLE_DAYS))
    earlier = Window.partitionBy(*SERIES, position).orderBy("week_ending_date").rowsBetween(Window.unboundedPreceding, -1)
    return weeks.select(
        *SERIES,
        "week_ending_date",
        "weekly_rate",
        F.count("weekly_rate").over(earlier).alias("n_years"),
        F.avg("weekly_rate").over(earlier).alias("earlier_mean"),
        F.max("weekly_rate").over(earlier).alias("earlier_max"),
    )


def group_burden(respiratory: DataFrame) -> DataFrame:
    """Each age, sex and race group's crude rate over a season beside that of the whole population, per
    network and site, summed over the weeks for which both are known."""
    crude = respiratory.where((F.col("rate_type") == CRUDE) & F.col("weekly_rate").isNotNull())
    where = ["surveillance_network", "season", "site"]
    weeks = crude.groupBy(*where, *GROUPS, to_day("week_ending_date").alias("week")).agg(F.max("weekly_rate").alias("rate"))
    special = {c: ~F.col(c).eqNullSafe(F.lit(OVERALL)) for c in GROUPS}
    n_special = sum((s.cast("int") for s in special.values()), F.lit(0))
    whole = F.max(F.when(n_special == 0, F.col("rate"))).over(Window.partitionBy(*where, "week"))
    dimension = F.coalesce(*[F.when(s, F.lit(c)) for c, s in special.items()])
    name = F.when(special[GROUPS[0]], F.col(GROUPS[0])).when(special[GROUPS[1]], F.col(GROUPS[1])).otherwise(F.col(GROUPS[2]))
    rows = weeks.select(*where, dimension.alias("dimension"), name.alias("group_name"), "rate", whole.alias("whole"), n_special.alias("special"))
    rows = rows.where((F.col("special") == 1) & F.col("whole").isNotNull())
    sums = rows.groupBy(*where, "dimension", "group_name").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum("rate").alias("group_rate"), F.sum("whole").alias("overall_rate")
    )
    return sums.withColumn("rate_ratio", F.when(F.col("overall_rate") != 0, F.col("group_rate") / F.col("overall_rate")))


def season_peaks(respiratory: DataFrame) -> DataFrame:
    """Peak weekly rate and its earliest week per network, season and site, overall
    stratum and crude rates only."""
    rows = respiratory.where(
        (F.col("age_group") == F.lit(OVERALL))
        & (F.col("sex") == F.lit(OVERALL))
        & (F.col("race_ethnicity") == F.lit(OVERALL))
        & (F.col("rate_type") == F.lit("Crude Rate"))
    ).select("surveillance_network", "season", "site", to_day("week_ending_date").alias("week"), "weekly_rate")
    rate = F.col("weekly_rate")
    peak_key = F.when(rate.isNotNull(), F.struct((-rate).alias("neg_rate"), F.col("week").alias("week")))
    return rows.groupBy("surveillance_network", "season", "site").agg(
        F.max("weekly_rate").alias("peak_rate"),
        F.min_by(F.when(rate.isNotNull(), F.col("week")), peak_key).alias("peak_week"),
        F.countDistinct("week").alias("n_weeks"),
    )


def run_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return distinct_reports(read_table(spark, root, "respiratory"))


def run_keep_group_max(spark: SparkSession, root: str) -> DataFrame:
    return highest_reports(read_table(spark, root, "respiratory"))


def run_pivot_categories(spark: SparkSession, root: str) -> DataFrame:
    return rates_by_type(read_table(spark, root, "respiratory"))


def run_respiratory_season_peaks(spark: SparkSession, root: str) -> DataFrame:
    return season_peaks(read_table(spark, root, "respiratory"))


def run_respiratory_extract(spark: SparkSession, root: str) -> DataFrame:
    return respiratory_extract(read_table(spark, root, "respiratory"))


_PROJECTED = """
SELECT CAST(week_ending_date AS DATE) AS week_ending_date, age_group, sex, race_ethnicity, site,
  surveillance_network, weekly_rate FROM respiratory
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM (" + _PROJECTED + ")"

KEEP_GROUP_MAX_SQL = (
    "SELECT week_ending_date, age_group, sex, race_ethnicity, site, surveillance_network,"
    " max(coalesce(weekly_rate, 0.0)) AS weekly_rate FROM ("
    + _PROJECTED
    + ") GROUP BY ALL"
)

PIVOT_CATEGORIES_SQL = """
SELECT CAST(week_ending_date AS DATE) AS week_ending_date, age_group, sex, race_ethnicity, site, surveillance_network,
  max(CASE WHEN rate_type = 'Crude Rate' THEN weekly_rate END) AS crude_rate,
  max(CASE WHEN rate_type = 'Age adjusted Rate' THEN weekly_rate END) AS age_adjusted_rate
FROM respiratory GROUP BY 1, 2, 3, 4, 5, 6
"""

RESPIRATORY_SEASON_PEAKS_SQL = """
WITH r AS (
  SELECT surveillance_network, season, site, CAST(week_ending_date AS DATE) AS week, weekly_rate
  FROM respiratory
  WHERE age_group = 'Overall' AND sex = 'Overall' AND race_ethnicity = 'Overall' AND rate_type = 'Crude Rate'
), p AS (
  SELECT surveillance_network, season, site, max(weekly_rate) AS peak_rate, count(DISTINCT week) AS n_weeks
  FROM r GROUP BY 1, 2, 3
)
SELECT p.surveillance_network, p.season, p.site, p.peak_rate,
  (SELECT min(r.week) FROM r WHERE r.surveillance_network = p.surveillance_network AND r.season = p.season
     AND r.site = p.site AND r.weekly_rate = p.peak_rate) AS peak_week,
  p.n_weeks
FROM p
"""

RESPIRATORY_EXTRACT_SQL = (
    "SELECT week_ending_date, age_group, sex, race_ethnicity, site,"
    " max(CASE WHEN surveillance_network = 'COVID-NET' THEN coalesce(weekly_rate, 0.0) END) AS \"COVID-NET\","
    " max(CASE WHEN surveillance_network = 'FluSurv-NET' THEN coalesce(weekly_rate, 0.0) END) AS \"FluSurv-NET\","
    " max(CASE WHEN surveillance_network = 'RSV-NET' THEN coalesce(weekly_rate, 0.0) END) AS \"RSV-NET\","
    " max(CASE WHEN surveillance_network = 'Combined' THEN coalesce(weekly_rate, 0.0) END) AS \"Combined\""
    " FROM (" + _PROJECTED + ") GROUP BY ALL"
)


def written_extract(respiratory: DataFrame, path: str) -> DataFrame:
    """Write the respiratory extract as CSV to ``path`` and read it back under the
    extract's own schema: the values a dashboard loading the file will see."""
    from panelkit.sources import write_extract

    extract = respiratory_extract(respiratory)
    write_extract(extract, path, [F.col(c).asc_nulls_last() for c in STRATA])
    return respiratory.sparkSession.read.csv(path, header=True, schema=extract.schema, enforceSchema=False, multiLine=True, escape='"')


def run_sink_csv_extract(spark: SparkSession, root: str) -> DataFrame:
    from panelkit.sources import run_dir

    return written_extract(read_table(spark, root, "respiratory"), run_dir(spark, "sink_csv_extract"))


SINK_CSV_EXTRACT_SQL = RESPIRATORY_EXTRACT_SQL


def zero_filled(respiratory: DataFrame) -> DataFrame:
    """The extract's rows with an empty reported rate read as 0."""
    return projected(respiratory).withColumn("weekly_rate", null_to_zero("weekly_rate"))


def run_null_to_zero(spark: SparkSession, root: str) -> DataFrame:
    return zero_filled(read_table(spark, root, "respiratory"))


NULL_TO_ZERO_SQL = (
    "SELECT week_ending_date, age_group, sex, race_ethnicity, site, surveillance_network,"
    " coalesce(weekly_rate, 0.0) AS weekly_rate FROM (" + _PROJECTED + ")"
)


def run_respiratory_vs_earlier_years(spark: SparkSession, root: str) -> DataFrame:
    return against_earlier_years(read_table(spark, root, "respiratory"))


RESPIRATORY_VS_EARLIER_YEARS_SQL = """
WITH w AS (
  SELECT surveillance_network, site, age_group, sex, race_ethnicity, CAST(week_ending_date AS DATE) AS week_ending_date,
    max(weekly_rate) AS weekly_rate
  FROM respiratory WHERE rate_type = 'Crude Rate' AND weekly_rate IS NOT NULL GROUP BY ALL
)
SELECT a.*, count(b.weekly_rate) AS n_years, avg(b.weekly_rate) AS earlier_mean, max(b.weekly_rate) AS earlier_max
FROM w a LEFT JOIN w b ON a.surveillance_network IS NOT DISTINCT FROM b.surveillance_network
  AND a.site IS NOT DISTINCT FROM b.site AND a.age_group IS NOT DISTINCT FROM b.age_group
  AND a.sex IS NOT DISTINCT FROM b.sex AND a.race_ethnicity IS NOT DISTINCT FROM b.race_ethnicity
  AND b.week_ending_date < a.week_ending_date AND (a.week_ending_date - b.week_ending_date) % 364 = 0
GROUP BY ALL
"""


def run_respiratory_group_burden(spark: SparkSession, root: str) -> DataFrame:
    return group_burden(read_table(spark, root, "respiratory"))


RESPIRATORY_GROUP_BURDEN_SQL = """
WITH r AS (
  SELECT surveillance_network, season, site, age_group, sex, race_ethnicity, CAST(week_ending_date AS DATE) AS week, max(weekly_rate) AS rate
  FROM respiratory WHERE rate_type = 'Crude Rate' AND weekly_rate IS NOT NULL GROUP BY ALL
), o AS (SELECT * FROM r WHERE age_group = 'Overall' AND sex = 'Overall' AND race_ethnicity = 'Overall'),
g AS (
  SELECT *, 'age_group' AS dimension, age_group AS group_name FROM r WHERE age_group IS DISTINCT FROM 'Overall' AND sex = 'Overall' AND race_ethnicity = 'Overall'
  UNION ALL SELECT *, 'sex', sex FROM r WHERE age_group = 'Overall' AND sex IS DISTINCT FROM 'Overall' AND race_ethnicity = 'Overall'
  UNION ALL SELECT *, 'race_ethnicity', race_ethnicity FROM r WHERE age_group = 'Overall' AND sex = 'Overall' AND race_ethnicity IS DISTINCT FROM 'Overall'
)
SELECT g.surveillance_network, g.season, g.site, dimension, group_name, count(*) AS n_weeks, sum(g.rate) AS group_rate, sum(o.rate) AS overall_rate,
  CASE WHEN sum(o.rate) <> 0 THEN sum(g.rate) / sum(o.rate) END AS rate_ratio
FROM g JOIN o ON g.surveillance_network IS NOT DISTINCT FROM o.surveillance_network AND g.season IS NOT DISTINCT FROM o.season
  AND g.site IS NOT DISTINCT FROM o.site AND g.week = o.week
GROUP BY ALL
"""
