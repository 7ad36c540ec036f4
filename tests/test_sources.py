"""Feed readers and extract writers: contract binding by header name, missing-value
tokens, count text, code text, and exact CSV round trips."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.plans.respiratory import respiratory_extract
from panelkit.sources import limit_rows, read_feed, read_lookup, read_table, read_wide, write_extract

CONTRACT = {"state": "string", "date": "date", "beds": "bigint", "rate": "double", "code": "string"}


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_read_feed_binds_by_name_and_types(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-feed-")
    # Made-up feed text: columns out of contract order, an extra column, NA and empty cells.
    text = "code,extra,rate,beds,date,state\n" "01001,x,1.5,12.0,2023-08-05,AL\n" "06037,y,NA,,2023-08-06T00:00:00,CA\n" "NA,z,2,7,bad,NA\n"
    path = write_text(folder, "feed.csv", text)
    rows = read_feed(spark, path, CONTRACT).orderBy(F.col("state").asc_nulls_last()).collect()
    assert [tuple(r) for r in rows] == [
        ("AL", dt.date(2023, 8, 5), 12, 1.5, "01001"),
        ("CA", dt.date(2023, 8, 6), None, None, "06037"),
        (None, None, 7, 2.0, None),
    ]


def test_read_feed_rejects_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-feed-")
    path = write_text(folder, "feed.csv", "state,date\nAL,2023-08-05\n")
    try:
        read_feed(spark, path, CONTRACT)
    except ValueError as err:
        assert "beds" in str(err)
    else:
        raise AssertionError("a feed without contract columns must be refused")


def test_read_wide_keeps_header_order(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-wide-")
    path = write_text(folder, "wide.csv", "uid,fips,1/22/20,1/23/20\n1,1001.0,0,2.0\n2,,NA,5\n")
    df = read_wide(spark, path, {"uid": "bigint", "fips": "string"})
    assert df.columns == ["uid", "fips", "1/22/20", "1/23/20"]
    assert [tuple(r) for r in df.orderBy("uid").collect()] == [(1, "1001.0", 0, 2), (2, None, None, 5)]


def test_read_lookup_csv_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-lookup-")
    path = write_text(folder, "sites.csv", "key_plot_id,sup_fips,note\nsite_a,06001,\nsite_b,6037,x\n")
    got = sorted(tuple(r) for r in read_lookup(spark, path, "key_plot_id", "sup_fips").collect())
    assert got == [("site_a", "06001"), ("site_b", "6037")]


def test_extract_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-extract-")
    df = spark.createDataFrame(
        [(dt.date(2023, 8, 5), "Dunfield County, California", 1.5, None), (dt.date(2023, 8, 12), None, None, 3)],
        "date date, `County` string, `Rate, per 100,000` double, `Weekly New Cases` bigint",
    )
    path = os.path.join(folder, "out")
    write_extract(df, path, [F.col("date")])
    back = spark.read.csv(path, header=True, schema=df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_limit_rows_takes_first_in_order(spark):
    df = spark.createDataFrame([(3, None), (1, 2.0), (1, None), (2, 1.0)], "k int, p double")
    got = [tuple(r) for r in limit_rows(df, 3, [F.col("k"), F.col("p").asc_nulls_last()]).collect()]
    assert got == [(1, 2.0), (1, None), (2, 1.0)]


@pytest.mark.parametrize("n", [0, 1, 1234, 4999, 5000, 9000])
def test_limit_equals_a_global_sort(spark, n):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("k"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("p")
    )
    order = [F.col("k"), F.col("p").asc_nulls_last()]
    plain, got = df.orderBy(*order).limit(n), limit_rows(df, n, order)
    assert got.count() == min(n, 5000)
    assert got.exceptAll(plain).count() == 0


def test_extract_keeps_text_unchanged(spark, tmp_path):
    rows = [(1, " a "), (2, 'say "b", c'), (3, "two\nlines"), (4, None)]
    write_extract(spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "x"))
    back = spark.read.csv(str(tmp_path / "x"), header=True, schema="id int, text string", multiLine=True, escape='"')
    assert sorted(map(tuple, back.collect())) == rows


def test_extract_has_every_network(spark, sf0001):
    feed = read_table(spark, sf0001, "respiratory")
    other = feed.limit(5).withColumn("surveillance_network", F.lit("New-NET"))
    assert respiratory_extract(feed.unionAll(other)).columns[-1] == "New-NET"
