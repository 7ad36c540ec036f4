"""Windows cut into blocks, and the jobs that compare a value with earlier ones, on rows with known results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelkit.operators.windows import lagged_pct_change, over_blocks, rolling_mean, series_window
from panelkit.plans.respiratory import SERIES, against_earlier_years
from panelkit.plans.state import PANEL_COLUMNS, latest_indicators, refresh_changes, store_panel
from panelkit.plans.wastewater import site_trends

DAY = dt.date(2023, 1, 7)


@pytest.mark.parametrize("block_days", [1, 3, 10, 1000])
def test_blocks_give_the_same_values_as_one_window(spark, block_days):
    rng = random.Random(2)
    rows = []
    for place in ("AL", "CA", None):
        day = DAY
        for i in range(90):
            day += dt.timedelta(rng.choice([0, 1, 1, 1, 2, 25]))
            rows.append((place, day, i, rng.choice([None, *range(1, 30)]) if i % 20 == 0 else rng.randint(0, 30)))
    rows += [("AL", None, i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "place string, date date, n int, value int")
    columns = {"mean": lambda w: rolling_mean("value", w), "change": lambda w: lagged_pct_change("mean", w, 7)}
    whole = df
    for name, column in columns.items():
        whole = whole.withColumn(name, column(series_window(["place"], ["date", "n"])))
    cut = over_blocks(df, ["place"], ["date", "n"], columns, 13, block_days=block_days)
    assert cut.columns == whole.columns
    assert cut.exceptAll(whole).count() == 0 and cut.count() == len(rows)
    assert whole.where("change is not null").count() > 50


def test_latest_indicators_skip_missing_values(spark):
    days = {0: (5, None), 1: (None, 2.0), 6: (7, None), 8: (8, None), 9: (None, None)}
    rows = [("Ohio", DAY + dt.timedelta(d), *v) for d, v in days.items()] + [("Ohio", DAY + dt.timedelta(8), 6, None), (None, DAY, 1, 1.0)]
    df = spark.createDataFrame(rows, "State string, date date, inpatient_beds long, covid_pct_of_total double")
    rest = [F.lit(None).cast("double").alias(c) for c in PANEL_COLUMNS if c not in df.columns]
    got = {r.indicator: tuple(r)[2:] for r in latest_indicators(df.select("*", *rest)).collect()}
    assert got == {
        "inpatient_beds": (DAY + dt.timedelta(8), 8.0, DAY, 5.0),
        "covid_pct_of_total": (DAY + dt.timedelta(1), 2.0, None, None),
    }


def test_site_trend_ends_on_the_sites_own_last_valid_day(spark):
    def row(site, day, change, percentile):
        return (site, dt.datetime(2023, 1, 1) + dt.timedelta(day), change, percentile)

    rows = [row("a", 0, 90.0, 50.0), row("a", 28, -4.0, 50.0), row("a", 28, 2.0, 50.0), row("a", 1, None, 3.0), row("a", 60, 9.0, 999.0)]
    rows += [row("b", 3, 1.0, None), row("c", 3, 0.0, 100.0), row("d", 3, None, 10.0)]
    df = spark.createDataFrame(rows, "key_plot_id string, date_end timestamp_ntz, ptc_15d double, percentile double")
    got = {r.key_plot_id: tuple(r)[1:] for r in site_trends(df).collect()}
    day = dt.date(2023, 1, 4)
    assert got == {"a": (dt.date(2023, 1, 29), 2, -1.0, "down"), "b": (None, 0, None, None), "c": (day, 1, 0.0, "flat"), "d": (day, 0, None, None)}


def test_same_week_of_earlier_years(spark):
    weeks = {0: 1.0, 1: 9.0, 52: 3.0, 104: 2.0, 105: 4.0}
    rows = [("NET", "All", "All", None, "All", "Crude Rate", dt.datetime(2020, 1, 4) + dt.timedelta(weeks=w), r) for w, r in weeks.items()]
    rows += [(*rows[0][:-1], 0.5), (*rows[0][:5], "Age adjusted Rate", *rows[2][6:])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SERIES) + ", rate_type string, week_ending_date timestamp_ntz, weekly_rate double")
    got = [tuple(r)[6:] for r in against_earlier_years(df).orderBy("week_ending_date").collect()]
    assert got == [(1.0, 0, None, None), (9.0, 0, None, None), (3.0, 1, 1.0, 1.0), (2.0, 2, 2.0, 3.0), (4.0, 1, 9.0, 9.0)]


def test_changes_between_two_versions_of_the_panel(spark, tmp_path):
    def panel(rows):
        df = spark.createDataFrame(rows, "date date, State string, inpatient_beds long, covid_pct_of_total double")
        rest = [F.lit(None).cast("double").alias(c) for c in PANEL_COLUMNS if c not in df.columns]
        return df.select("*", *rest).select(PANEL_COLUMNS)

    store_panel(panel([(DAY, "Ohio", 5, 0.1), (DAY, "Utah", 1, None), (DAY, None, 9, 9.0)]), str(tmp_path), "a")
    store_panel(panel([(DAY, "Ohio", 5, 0.1 + 1e-12), (DAY, "Ohio", 7, None), (DAY, "Iowa", None, 2.0)]), str(tmp_path), "b")
    got = sorted(tuple(r)[1:] for r in refresh_changes(spark, str(tmp_path), "a", "b").collect())
    assert got == [
        ("Iowa", "covid_pct_of_total", "added", None, 2.0),
        ("Ohio", "inpatient_beds", "revised", 5.0, 7.0),
        ("Utah", "inpatient_beds", "removed", 1.0, None),
    ]
    store_panel(panel([(DAY, "Ohio", 5, 0.1)]), str(tmp_path), "c")
    store_panel(panel([(DAY, "Ohio", 5, 0.1)]), str(tmp_path), "d")
    assert refresh_changes(spark, str(tmp_path), "c", "d").count() == 0
