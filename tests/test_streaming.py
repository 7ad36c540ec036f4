"""Streaming jobs against their batch equivalents, over files landed in several
batches, late rows and copies across batches, and restarts.

The wastewater and hospital rows here are made up for the tests.
"""

import datetime as dt
import glob
import os
import re
import tempfile
import time

from compare import spark_rows
from pyspark.sql import functions as F

from panelkit.plans.hospital import hospital_capacity
from panelkit.plans.wastewater import wastewater_by_state
from panelkit.streaming.hospital import maintain_national_totals
from panelkit.streaming.wastewater import (
    maintain_current_versions,
    maintain_state_means,
    new_distinct_rows,
    store_distinct_rows,
    windowed_state_means,
)

WW_SCHEMA = (
    "key_plot_id string, reporting_jurisdiction string, county_fips string, date_end timestamp_ntz, "
    "ptc_15d double, percentile double"
)


def ts(m, d):
    return dt.datetime(2023, m, d)


def ww_batches(spark):
    """Three arrival batches: a late row (May 2 in the July batch), a copy across
    batches, a revision, a NULL jurisdiction and an invalid percentile."""
    b1 = [("s1", "Ohio", "39001", ts(5, 1), 1.0, 10.0), ("s2", "Houston", "48201", ts(5, 1), None, 20.0)]
    b2 = [("s1", "Ohio", "39001", ts(6, 1), 3.0, 30.0), ("s1", "Ohio", "39001", ts(5, 1), 1.0, 10.0),
          ("s3", None, None, ts(6, 1), 5.0, 999.0)]
    b3 = [("s2", "Texas", "48201", ts(5, 2), 4.0, 40.0), ("s1", "Ohio", "39001", ts(6, 1), 3.5, 30.0),
          ("s3", None, None, ts(6, 1), 6.0, 60.0)]
    return [spark.createDataFrame(b, WW_SCHEMA) for b in (b1, b2, b3)]


def land(frames, folder):
    """Append each frame as one file, with increasing modification times so the file
    source sees them in this order."""
    stamp = time.time() - 10_000
    seen = set()
    for df in frames:
        df.coalesce(1).write.mode("append").parquet(folder)
        for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            if path not in seen:
                seen.add(path)
                stamp += 10
                os.utime(path, (stamp, stamp))


def test_state_means_stream_equals_batch_with_restart(spark):
    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    frames = ww_batches(spark)
    land(frames[:2], f"{work}/landing")
    schema = frames[0].schema
    maintain_state_means(spark, f"{work}/landing", schema, f"{work}/store", f"{work}/cp")
    land(frames[2:], f"{work}/landing")
    got = maintain_state_means(spark, f"{work}/landing", schema, f"{work}/store", f"{work}/cp")
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert spark_rows(got) == spark_rows(wastewater_by_state(everything))
    again = maintain_state_means(spark, f"{work}/landing", schema, f"{work}/store", f"{work}/cp")
    assert spark_rows(again) == spark_rows(got)


def test_dedup_stream_stores_each_row_once(spark):
    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    frames = ww_batches(spark)
    land(frames, f"{work}/landing")
    got = store_distinct_rows(spark, f"{work}/landing", frames[0].schema, f"{work}/history", f"{work}/cp")
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert spark_rows(got) == spark_rows(everything.distinct())


def test_stored_rows_are_joined_by_short_keys(spark):
    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    first, second, _ = ww_batches(spark)
    land([first], f"{work}/landing")
    store_distinct_rows(spark, f"{work}/landing", first.schema, f"{work}/history", f"{work}/cp")
    fresh = new_distinct_rows(spark, second, 1, f"{work}/history")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[row_key#\d+L, row_key_2#\d+L\], \[row_key#\d+L, row_key_2#\d+L\], LeftAnti", plan)
    assert fresh.columns[: len(first.columns)] == first.columns and fresh.count() == 2


def test_upsert_counts_versions_across_batches(spark):
    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    frames = ww_batches(spark)
    land(frames[:1], f"{work}/landing")
    maintain_current_versions(spark, f"{work}/landing", frames[0].schema, f"{work}/h", f"{work}/c", f"{work}/cp")
    land(frames[1:], f"{work}/landing")
    got = maintain_current_versions(spark, f"{work}/landing", frames[0].schema, f"{work}/h", f"{work}/c", f"{work}/cp")
    versions = {(r.key_plot_id, r.date): r.versions for r in got.collect()}
    assert versions == {
        ("s1", dt.date(2023, 5, 1)): 1,
        ("s2", dt.date(2023, 5, 1)): 1,
        ("s1", dt.date(2023, 6, 1)): 2,
        ("s3", dt.date(2023, 6, 1)): 2,
        ("s2", dt.date(2023, 5, 2)): 1,
    }


def test_watermark_drops_rows_after_their_day_is_final(spark):
    """May 1 is finalised once the watermark (7 days behind the newest date) passes it;
    a May 1 row arriving after that is dropped, not merged into the published mean."""
    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    early = spark.createDataFrame([("s1", "Ohio", None, ts(5, 1), 1.0, 10.0)], WW_SCHEMA)
    later = spark.createDataFrame([("s1", "Ohio", None, ts(7, 1), 1.0, 20.0)], WW_SCHEMA)
    late = spark.createDataFrame([("s9", "Ohio", None, ts(5, 1), 1.0, 90.0)], WW_SCHEMA)
    final = spark.createDataFrame([("s1", "Ohio", None, ts(9, 1), 1.0, 30.0)], WW_SCHEMA)
    land([early, later, final, late], f"{work}/landing")
    got = windowed_state_means(spark, f"{work}/landing", early.schema, f"{work}/sink", f"{work}/cp", delay="7 days")
    ohio = {r.date: r.cdc_wastewater_percentile for r in got.where(F.col("reporting_jurisdiction") == "Ohio").collect()}
    assert ohio[dt.date(2023, 5, 1)] == 10.0


def test_national_hospital_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    cols = (
        "state string, date timestamp_ntz, inpatient_beds bigint, inpatient_beds_used bigint, "
        "inpatient_beds_used_covid bigint, total_staffed_adult_icu_beds bigint, staffed_adult_icu_bed_occupancy bigint, "
        "staffed_icu_adult_patients_confirmed_covid bigint, previous_day_admission_adult_covid_confirmed bigint, "
        "previous_day_admission_pediatric_covid_confirmed bigint"
    )
    day = dt.datetime(2021, 1, 1)
    b1 = spark.createDataFrame([("AL", day, 10, 5, None, 4, 2, 1, 3, 1), ("AK", day, 7, 2, 1, 1, 1, 0, 2, None)], cols)
    b2 = spark.createDataFrame([("AL", dt.datetime(2020, 7, 1), 1, 1, 1, 1, 1, 1, 1, 1), ("CA", day, 1, 1, None, 1, 1, 1, 1, 1)], cols)
    land([b1, b2], f"{work}/landing")
    got = maintain_national_totals(spark, f"{work}/landing", b1.schema, f"{work}/store", f"{work}/cp")
    states = spark.createDataFrame([("AL", "Alabama", "01")], "state_code string, state_name string, state_fips string")
    batch = hospital_capacity(b1.unionByName(b2), states).where(F.col("abbr") == "US").drop("abbr", "State")
    assert spark_rows(got) == spark_rows(batch)


def test_replayed_batch_rewrites_instead_of_appending(spark):
    from panelkit.streaming.store import latest_per_key, read_store, write_batch

    work = tempfile.mkdtemp(prefix="panelkit-store-")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_batch(first, f"{work}/t", 0)
    write_batch(first, f"{work}/t", 0)
    write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), f"{work}/t", 1)
    stored = read_store(spark, f"{work}/t")
    assert stored.count() == 3
    assert sorted(map(tuple, latest_per_key(stored, ["k"], ["v"]).collect())) == [("a", 5), ("b", 2)]


def test_compacted_store_continues_the_stream(spark):
    from panelkit.streaming.store import compact_store
    from panelkit.streaming.wastewater import read_state_means

    work = tempfile.mkdtemp(prefix="panelkit-stream-")
    frames = ww_batches(spark)
    land(frames[:2], f"{work}/landing")
    schema = frames[0].schema
    maintain_state_means(spark, f"{work}/landing", schema, f"{work}/store", f"{work}/cp")
    keys, values = ["date", "place", "is_total"], ["s_ptc", "n_ptc", "s_pct", "n_pct"]
    compact_store(spark, f"{work}/store", f"{work}/store2", keys, values)
    assert spark_rows(read_state_means(spark, f"{work}/store2")) == spark_rows(read_state_means(spark, f"{work}/store"))
    land(frames[2:], f"{work}/landing")
    got = maintain_state_means(spark, f"{work}/landing", schema, f"{work}/store2", f"{work}/cp")
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert spark_rows(got) == spark_rows(wastewater_by_state(everything))
