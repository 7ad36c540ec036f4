"""Hand-worked cases of the missing-value, ordering and padding rules.

All rows are made up for the tests.  In 2023, August 5, 12 and 19 are Saturdays.
"""

import datetime as dt

from pyspark.sql import functions as F

from panelkit.functions import concat_label, lenient_sum, pad_code, parse_day_header, strict_sum
from panelkit.operators.calendar import calendar, complete_dates
from panelkit.operators.filters import exclude_pattern, exclude_values, valid_range, weekly_plus_latest
from panelkit.operators.windows import (
    fill_backward,
    fill_forward,
    increments,
    lagged_pct_change,
    rolling_mean,
    rolling_sum,
    series_window,
)
from panelkit.plans.cases import weekly_state_cases
from panelkit.plans.county import county_panel, legacy_admissions
from panelkit.plans.deaths import weekly_deaths
from panelkit.plans.respiratory import respiratory_extract
from panelkit.plans.wastewater import wastewater_by_state

D = dt.date


def ts(y, m, d):
    return dt.datetime(y, m, d)


def series(spark, values):
    """One series ``s`` with rows 1..n in order."""
    return spark.createDataFrame([("s", i + 1, v) for i, v in enumerate(values)], "k string, i int, v bigint")


def ordered(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_strict_and_lenient_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", None), ("c", None)], "g string, v bigint")
    out = {r.g: (r.s, r.l) for r in df.groupBy("g").agg(strict_sum("v").alias("s"), lenient_sum("v").alias("l")).collect()}
    assert out == {"a": (3, 3), "b": (None, 1), "c": (None, 0)}


def test_exclusion_keeps_missing_labels(spark):
    df = spark.createDataFrame([("New York",), ("New York City",), ("Ohio",), (None,)], "j string")
    kept = exclude_values(df, "j", ["New York", "New York City"])
    assert sorted(kept.collect(), key=lambda r: (r.j is None, r.j)) == [("Ohio",), (None,)]
    regions = spark.createDataFrame([("Region 1",), ("Ohio",), (None,)], "j string")
    assert exclude_pattern(regions, "j", "Region").count() == 2


def test_valid_range_drops_sentinel_and_null(spark):
    df = spark.createDataFrame([(100.0,), (999.0,), (None,), (-1.0,)], "p double")
    assert sorted(r.p for r in valid_range(df, "p", 100).collect()) == [-1.0, 100.0]


def test_label_never_missing(spark):
    df = spark.createDataFrame([(None, "AL"), ("X County", None)], "c string, s string")
    assert [r.l for r in df.select(concat_label("c", "s").alias("l")).collect()] == ["NA, AL", "X County, NA"]


def test_pad_code_never_cuts(spark):
    df = spark.createDataFrame([("1001",), ("1001.0",), ("06001,06013",), (None,), ("06037",)], "c string")
    got = [r.p for r in df.select(pad_code("c").alias("p")).collect()]
    assert got == ["01001", "01001", "06001,06013", None, "06037"]
    twice = df.select(pad_code(pad_code("c")).alias("p")).collect()
    assert [r.p for r in twice] == got


def test_day_header_parse(spark):
    df = spark.createDataFrame([("d_1_22_20",), ("d_12_31_21",), ("d_2_30_20",), ("uid",)], "h string")
    got = [r.d for r in df.select(parse_day_header("h").alias("d")).collect()]
    assert got == [D(2020, 1, 22), D(2021, 12, 31), None, None]


def test_rolling_mean_full_window(spark):
    df = series(spark, list(range(1, 15)))
    w = series_window(["k"], ["i"])
    got = ordered(df.withColumn("m", rolling_mean("v", w)), "m")
    assert got == [None] * 6 + [float(x) for x in range(4, 12)]


def test_rolling_mean_gap_blanks_frames(spark):
    values = list(range(1, 16))
    values[7] = None
    df = series(spark, values)
    w = series_window(["k"], ["i"])
    got = ordered(df.withColumn("m", rolling_mean("v", w)), "m")
    assert got[6] == 4.0
    assert got[7:14] == [None] * 7
    assert got[14] == 12.0


def test_smoothed_change_first_on_row_14(spark):
    df = series(spark, list(range(1, 15)))
    w = series_window(["k"], ["i"])
    out = df.withColumn("m", rolling_mean("v", w)).withColumn("c", lagged_pct_change("m", w, 7))
    assert ordered(out, "c") == [None] * 13 + [175.0]


def test_period_change_zero_base(spark):
    df = series(spark, [10, 15, 0, 5])
    w = series_window(["k"], ["i"])
    assert ordered(df.withColumn("c", lagged_pct_change("v", w, 1)), "c") == [None, 50.0, -100.0, None]
    inf = ordered(df.withColumn("c", lagged_pct_change("v", w, 1, on_zero="inf")), "c")
    assert inf[3] == float("inf")


def test_increments_and_weekly_sum(spark):
    df = series(spark, [0, 1, 3, 6, 5, 9, 12, 20])
    w = series_window(["k"], ["i"])
    out = df.withColumn("inc", increments("v", w)).withColumn("wk", rolling_sum("inc", w))
    assert ordered(out, "inc") == [None, 1, 2, 3, -1, 4, 3, 8]
    assert ordered(out, "wk") == [None] * 7 + [20]


def test_fill_up_then_down(spark):
    df = spark.createDataFrame(
        [("s", 1, None), ("s", 2, "A"), ("s", 3, None), ("s", 4, "B"), ("s", 5, None)], "k string, i int, v string"
    )
    up = df.withColumn("v", F.coalesce("v", fill_backward("v", ["k"], [F.col("i").desc()])))
    down = up.withColumn("v", fill_forward("v", ["k"], [F.col("i")]))
    assert ordered(down, "v") == ["A", "A", "B", "B", "B"]


def test_saturday_calendar_to_run_date(spark):
    df = spark.createDataFrame([("c", D(2023, 8, 2))], "k string, date date")
    got = sorted(r.date for r in calendar(df, ["k"], "date", "2023-08-15", weekday=7).collect())
    assert got == [D(2023, 8, 5), D(2023, 8, 12)]


def test_complete_dates_keeps_rows_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [("s", D(2023, 8, 1), 1.0), ("s", D(2023, 8, 1), 1.0), ("s", D(2023, 8, 4), 2.0), ("s", D(2023, 8, 9), 3.0)],
        "k string, date date, v double",
    )
    once = complete_dates(df, ["k"], "date", "2023-08-05")
    rows = sorted((r.date, r.v) for r in once.collect())
    assert rows == [
        (D(2023, 8, 1), 1.0), (D(2023, 8, 1), 1.0), (D(2023, 8, 2), None), (D(2023, 8, 3), None),
        (D(2023, 8, 4), 2.0), (D(2023, 8, 5), None), (D(2023, 8, 9), 3.0),
    ]
    twice = complete_dates(once, ["k"], "date", "2023-08-05")
    assert sorted((r.date, r.v) for r in twice.collect()) == rows


def test_saturdays_plus_latest_of_other_table(spark):
    days = spark.createDataFrame([(D(2023, 8, d),) for d in range(4, 16)], "date date")
    other = spark.createDataFrame([(D(2023, 8, 14),), (None,)], "d date")
    got = sorted(r.date for r in weekly_plus_latest(days, "date", other.agg(F.max("d")).scalar()).collect())
    assert got == [D(2023, 8, 5), D(2023, 8, 12), D(2023, 8, 14)]


def test_new_york_counted_once(spark):
    rows = [
        ("weekly", "New York", 5), ("weekly", "New York City", 7), ("weekly", "New York and New York City", 12),
        ("monthly", "Ohio", 3), ("weekly", None, 1),
    ]
    df = spark.createDataFrame(
        [(g, j, ts(2023, 8, 5), n, None) for g, j, n in rows],
        "group string, jurisdiction_residence string, data_period_end timestamp_ntz, covid_deaths bigint, covid_pct_of_total double",
    )
    out = sorted(weekly_deaths(df).collect(), key=lambda r: (r.jurisdiction_residence is None, r.jurisdiction_residence))
    assert [(r.jurisdiction_residence, r.weekly_covid_deaths) for r in out] == [("New York", 12), (None, 1)]


def test_city_programmes_and_national_mean_of_rows(spark):
    rows = [("Texas", 10.0), ("Houston", 30.0), ("Ohio", 80.0), ("Ohio", 999.0)]
    df = spark.createDataFrame(
        [(j, ts(2023, 8, 1), p, p) for j, p in rows],
        "reporting_jurisdiction string, date_end timestamp_ntz, ptc_15d double, percentile double",
    )
    got = {r.reporting_jurisdiction: r.cdc_wastewater_percentile for r in wastewater_by_state(df).collect()}
    assert got == {"Texas": 20.0, "Ohio": 80.0, "United States": 40.0}


def test_state_cases_city_folded_and_territories_only_national(spark):
    df = spark.createDataFrame(
        [("NY", ts(2023, 8, 2), 10), ("NYC", ts(2023, 8, 2), 5), ("PR", ts(2023, 8, 2), 2)],
        "state string, end_date timestamp_ntz, new_cases bigint",
    )
    states = spark.createDataFrame([("NY", "New York", "36")], "state_code string, state_name string, state_fips string")
    got = {(r.date, r.State): r.new_cases for r in weekly_state_cases(df, states).collect()}
    assert got == {(D(2023, 8, 5), "New York"): 15, (D(2023, 8, 5), "United States"): 17}


def test_legacy_admissions_shift_and_cutover(spark):
    df = spark.createDataFrame(
        [("X County", "01001", "Alabama", 50000, 5.0, ts(2023, 4, 27)), ("X County", "01001", "Alabama", 50000, 5.0, ts(2023, 5, 4))],
        "county string, county_fips string, state string, county_population bigint, "
        "covid_hospital_admissions_per_100k double, date_updated timestamp_ntz",
    )
    out = legacy_admissions(df).collect()
    assert [(r.week_end_date, r.weekly_admissions, r.admissions_pctchange) for r in out] == [(D(2023, 4, 29), 2.5, None)]


def _panel_inputs(spark):
    spine = spark.createDataFrame(
        [(D(2023, 8, 5), "01001", 3), (D(2023, 8, 12), "01001", 4)], "date date, fips_code string, new_cases bigint"
    )
    ww = spark.createDataFrame(
        [(D(2023, 8, 1), "01001", 1.0, 10.0), (D(2023, 8, 14), "01001", 2.0, 20.0), (D(2023, 8, 14), None, 5.0, 50.0)],
        "date date, countyfips_wastewater string, cdc_wastewater_percentchange double, cdc_wastewater_percentile double",
    )
    adm = spark.createDataFrame(
        [(D(2023, 8, 12), "01001", "X County, Alabama", 7.0, 1.0, 14.0), (D(2023, 8, 19), "09009", "Lost County, CT", 1.0, 1.0, 2.0)],
        "week_end_date date, fips_code string, county_state string, weekly_admissions double, "
        "admissions_pctchange double, weekly_admissions_100k double",
    )
    return spine, ww, adm


def test_county_panel_join_shape_and_fills(spark):
    spine, ww, adm = _panel_inputs(spark)
    panel = county_panel(spine, ww, adm)
    got = sorted((r.date, r.fips_code, r.County) for r in panel.collect())
    assert got == [
        (D(2023, 8, 1), "01001", None),
        (D(2023, 8, 5), "01001", "X County, Alabama"),
        (D(2023, 8, 12), "01001", "X County, Alabama"),
        (D(2023, 8, 14), "01001", "X County, Alabama"),
    ]


def test_county_extract_keeps_saturdays_latest_and_named(spark):
    from panelkit.plans.county import county_extract

    spine, ww, adm = _panel_inputs(spark)
    out = county_extract(county_panel(spine, ww, adm), ww, labels=False)
    assert sorted(r.date for r in out.collect()) == [D(2023, 8, 5), D(2023, 8, 12), D(2023, 8, 14)]


def test_respiratory_pivot_rules(spark):
    rows = [
        ("X", 1.0), ("X", 1.0), ("X", 3.0), ("Y", None),
    ]
    df = spark.createDataFrame(
        [(ts(2023, 8, 5), "Overall", "Overall", "Overall", "Overall", n, r) for n, r in rows]
        + [(ts(2023, 8, 5), "65+ years", "Overall", "Overall", "Overall", "Z", 2.0)],
        "week_ending_date timestamp_ntz, age_group string, sex string, race_ethnicity string, site string, "
        "surveillance_network string, weekly_rate double",
    )
    out = respiratory_extract(df, ["X", "Y", "Z"]).where(F.col("age_group") == "Overall").collect()
    assert [(r.X, r.Y, r.Z) for r in out] == [(3.0, 0.0, None)]
