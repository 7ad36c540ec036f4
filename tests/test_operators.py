"""Operator rules on made-up rows: NULL-safe alignment, total rows told apart from a
NULL group, case-insensitive dimension lookups with exact overrides, checked
broadcasts, and key repair that never overrides a published code."""

from pyspark.sql import functions as F

from panelkit.functions import value_key
from panelkit.operators.aggregates import with_total
from panelkit.operators.joins import align, name_codes, repair_key
from panelkit.plans.quality import duplicate_profile
from panelkit.sources import read_table


def test_align_matches_missing_places(spark):
    left = spark.createDataFrame([("d1", None, 1), ("d1", "A", 2)], "date string, place string, x int")
    right = spark.createDataFrame([("d1", None, 10), ("d2", "B", 20)], "date string, where string, y int")
    out = align(left, right, [("date", "date"), ("place", "where")], ["date", "place"])
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=str) == sorted([("d1", None, 1, 10), ("d1", "A", 2, None), ("d2", "B", None, 20)], key=str)


def test_total_row_is_not_the_missing_group(spark):
    df = spark.createDataFrame([("d1", None, 1), ("d1", "A", 2), ("d1", "A", 3)], "date string, geo string, v int")
    out = with_total(df, ["date"], "geo", [F.sum("v").alias("v")], flag_col="is_total")
    got = [(r.geo, r.is_total, r.v) for r in out.collect()]
    assert sorted(got, key=str) == sorted([(None, False, 1), ("A", False, 5), (None, True, 6)], key=str)


def test_name_codes_ignores_case_and_overrides_exactly(spark):
    codes = spark.createDataFrame([("al",), ("AL",), ("PR",), ("pr",), ("ZZ",), (None,)], "code string")
    dim = spark.createDataFrame([("AL", "Alabama")], "state_code string, state_name string")
    out = name_codes(codes, "code", dim, "state_code", "state_name", "name", overrides={"PR": "Puerto Rico"})
    got = {r.code: r.name for r in out.collect()}
    assert got == {"al": "Alabama", "AL": "Alabama", "PR": "Puerto Rico", "pr": None, "ZZ": None, None: None}
    known = name_codes(codes, "code", dim, "state_code", "state_name", "name", drop_unknown=True)
    assert sorted(r.code for r in known.collect()) == ["AL", "al"]


def test_small_lookups_are_broadcast_without_a_hint(spark, sf0001):
    named = name_codes(read_table(spark, sf0001, "hospital_daily"), "state", read_table(spark, sf0001, "state_names"), "state_code", "state_name", "name")
    assert "BroadcastHashJoin" in named._jdf.queryExecution().executedPlan().toString()


def test_repair_key_keeps_published_code_and_multiplies_listed_twice(spark):
    rows = spark.createDataFrame([("s1", "01001"), ("s2", None), ("s3", None)], "site string, code string")
    lookup = spark.createDataFrame([("s1", "99999"), ("s2", "06037"), ("s2", "06059")], "site string, fix string")
    out = repair_key(rows, lookup, "site", "code", "fix", out="repaired")
    got = sorted((r.site, r.repaired) for r in out.collect())
    assert got == [("s1", "01001"), ("s2", "06037"), ("s2", "06059"), ("s3", None)]


def test_value_key_tells_rows_apart_as_grouping_does(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("", None, 0.0), (None, None, 0.0), (None, None, None), ("ab", "", 1.0), ("a", "b", 1.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    keys = value_key(df.columns, "key")
    assert list(keys) == ["key", "key_2"]
    for key in keys.values():
        assert df.select(key).distinct().count() == df.distinct().count() == 7


def test_repeated_reports_are_counted_by_short_keys(spark):
    rows = [("AL", 1, "x"), ("AL", 1, "x"), ("AL", 1, None), (None, 2, "x"), (None, 2, "x")]
    profile = duplicate_profile(spark.createDataFrame(rows, "state string, day int, note string"), "reports", ["state", "day"])
    assert [tuple(r) for r in profile.collect()] == [("reports", 5, 3, 2, 1)]
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("state#" in line or "note#" in line for line in grouped)
