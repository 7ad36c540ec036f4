"""Properties that hold whatever the data: independence from partitioning and input
order, idempotent fills, calendars and padding, exact reshaping round trips."""

import pytest
from compare import spark_rows
from tables import data_root
from pyspark.sql import functions as F

from panelkit.operators.calendar import complete_dates
from panelkit.plans import cases, county, wastewater
from panelkit.sources import read_table


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def shuffled(df, n):
    return df.repartition(n, F.rand(7)).sortWithinPartitions(F.rand(11))


@pytest.mark.parametrize("n", [1, 7])
def test_county_means_independent_of_partitioning(spark, root, n):
    ww = read_table(spark, root, "wastewater")
    sc = read_table(spark, root, "site_county")
    base = spark_rows(wastewater.wastewater_by_county(ww, sc))
    assert spark_rows(wastewater.wastewater_by_county(shuffled(ww, n), shuffled(sc, n))) == base


@pytest.mark.parametrize("n", [1, 5])
def test_state_cases_independent_of_order(spark, root, n):
    sc = read_table(spark, root, "state_cases")
    st = read_table(spark, root, "state_names")
    base = spark_rows(cases.weekly_state_cases(sc, st))
    assert spark_rows(cases.weekly_state_cases(shuffled(sc, n), st)) == base


def test_fills_are_idempotent(spark, root):
    ww = read_table(spark, root, "wastewater")
    for direction in ("down", "up"):
        once = wastewater.filled_change(ww, direction)
        again_input = once.select("key_plot_id", F.col("date").cast("timestamp_ntz").alias("date_end"), F.col("filled").alias("ptc_15d"))
        twice = wastewater.filled_change(again_input, direction)
        left = once.select("key_plot_id", "date", "filled")
        right = twice.select("key_plot_id", "date", "filled")
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_calendar_completion_is_idempotent(spark, root):
    rows = read_table(spark, root, "wastewater").select("key_plot_id", F.to_date("date_end").alias("date"), "percentile")
    once = complete_dates(rows, ["key_plot_id"], "date", "2023-09-30")
    twice = complete_dates(once, ["key_plot_id"], "date", "2023-09-30")
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_increments_sum_to_last_minus_first(spark, root):
    inc = county.daily_increments(read_table(spark, root, "county_cases_wide"))
    per_place = inc.groupBy("uid").agg(
        F.sum("increment").alias("s"),
        F.max_by("cases", "date").alias("last"),
        F.min_by("cases", "date").alias("first"),
        F.count(F.when(F.col("cases").isNull(), 1)).alias("nulls"),
    )
    complete = per_place.where(F.col("nulls") == 0)
    assert complete.count() > 0
    assert complete.where(F.col("s") != F.col("last") - F.col("first")).count() == 0


def test_unpivot_then_pivot_gives_the_day_columns_back(spark, root):
    wide = read_table(spark, root, "county_cases_wide")
    days = county.wide_day_columns(wide)
    long = county.unpivoted_cases(wide)
    back = long.groupBy("uid").pivot("day_header", days).agg(F.first("cases"))
    original = wide.select("uid", *days)
    assert back.select("uid", *days).exceptAll(original).count() == 0
    assert original.exceptAll(back.select("uid", *days)).count() == 0


def test_padding_twice_changes_nothing(spark, root):
    padded = wastewater.padded_codes(read_table(spark, root, "wastewater"))
    again = padded.select(F.col("padded").alias("county_fips")).distinct()
    twice = wastewater.padded_codes(again.withColumn("x", F.lit(1)))
    assert twice.where(F.col("county_fips") != F.col("padded")).count() == 0
