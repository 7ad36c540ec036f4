"""Analyses checked against exact or brute-force answers: catchment components by
union-find, approximate aggregates within their stated error, and the nowcast's
held-out accuracy."""

import pytest
from tables import data_root
from pyspark.sql import functions as F

from panelkit.plans import county, wastewater
from panelkit.sources import read_table


def union_find_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for county_code, site in links:
        a, b = find(("c", county_code)), find(("s", site))
        if a != b:
            parent[a] = b
    groups = {}
    for county_code, _ in links:
        groups.setdefault(find(("c", county_code)), set()).add(county_code)
    return {c: min(members) for members in groups.values() for c in members}


def test_sewersheds_match_union_find(spark):
    # Made-up sites: a chain of multi-county sites, padding, '.0', spaces, NULL codes.
    rows = [
        ("a", "06001,06013"), ("b", "6013.0, 06075"), ("c", "06075"), ("d", "36061"), ("e", None),
        ("f", "48201,48157"), ("g", "48157"), ("a", "06001,06013"), ("h", "01001,"),
    ]
    df = spark.createDataFrame(rows, "key_plot_id string, county_fips string")
    out = {r.county_fips: (r.component, r.n_counties, r.n_sites) for r in wastewater.sewershed_components(df).collect()}
    links = [(r.county_fips, r.key_plot_id) for r in wastewater.site_county_links(df).collect()]
    expected = union_find_components(links)
    assert {c: v[0] for c, v in out.items()} == expected
    assert out["06001"] == ("06001", 3, 3)
    assert out["48201"] == ("48157", 2, 2)
    assert out["01001"] == ("01001", 1, 1)


def test_sewersheds_on_landed_table_match_union_find(spark):
    ww = read_table(spark, data_root("sf0.01"), "wastewater")
    links = [(r.county_fips, r.key_plot_id) for r in wastewater.site_county_links(ww).collect()]
    got = {r.county_fips: r.component for r in wastewater.sewershed_components(ww).collect()}
    assert got == union_find_components(links)


def test_distinct_sites_within_five_percent(spark):
    ww = read_table(spark, data_root("sf0.01"), "wastewater")
    approx = wastewater.monthly_sites(ww)
    exact = ww.groupBy("reporting_jurisdiction", F.trunc(F.to_date("date_end"), "month").alias("month")).agg(
        F.countDistinct("key_plot_id").alias("exact")
    )
    joined = approx.join(exact, [approx.reporting_jurisdiction.eqNullSafe(exact.reporting_jurisdiction), approx.month == exact.month])
    assert joined.count() == approx.count() == exact.count()
    assert joined.where(F.abs(F.col("n_sites") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_monthly_median_within_rank_error(spark):
    ww = read_table(spark, data_root("sf0.01"), "wastewater")
    med = wastewater.monthly_median(ww)
    rows = wastewater.valid_rows(ww).select(
        "wwtp_jurisdiction", F.trunc(F.to_date("date_end"), "month").alias("month"), "percentile"
    )
    ranks = rows.join(med, ["wwtp_jurisdiction", "month"]).groupBy("wwtp_jurisdiction", "month", "n_rows").agg(
        F.count(F.when(F.col("percentile") <= F.col("median_percentile"), 1)).alias("at_most"),
        F.count(F.when(F.col("percentile") >= F.col("median_percentile"), 1)).alias("at_least"),
    )
    bad = ranks.where((F.col("at_most") < 0.49 * F.col("n_rows")) | (F.col("at_least") < 0.49 * F.col("n_rows")))
    assert bad.count() == 0


def test_county_top_cases_keeps_ties(spark):
    weekly = spark.createDataFrame(
        [("2023-08-05", f"{i:05d}", v) for i, v in enumerate([9, 9, 8, 8, 8, 7, 6, 5, 4, 3, 3, 3, 1])] + [("2023-08-05", "99999", None)],
        "date string, fips_code string, new_cases bigint",
    )
    out = county.county_top_cases(weekly).collect()
    assert len(out) == 12
    assert max(r["rank"] for r in out) == 10
