"""Structured Streaming jobs over wastewater rows as they land.

* :func:`maintain_state_means`  daily state and national means kept current while
  rows arrive, late rows included (running sums in the state store, keyed by
  date and place, so the state size is set by the calendar, not the feed).
* :func:`windowed_state_means`  the same means with a bounded wait: a watermark
  finalises each day once and drops rows that arrive later than it.
* :func:`store_distinct_rows`   exact repeats dropped across batches; the sink
  table itself is the memory of what was stored.
* :func:`maintain_current_versions`  one current row per site and sample date,
  with the number of distinct versions seen.

Every job checkpoints its progress, and its sink is written per batch id, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.functions import recode, to_day, value_key
from panelkit.plans.wastewater import CITY_PROGRAMMES, NATION, PERCENTILE_MAX
from panelkit.streaming.store import (
    BATCH_COL,
    file_stream,
    latest_per_key,
    read_store,
    run_to_end,
    write_batch,
)

SAMPLE_DATE = "sample_date"
# Stores are partitioned by sample month: a batch, whose rows are at most a few months
# late, touches a handful of partitions, and the folder count stays small.
SAMPLE_MONTH = "sample_month"


def _state_rows(stream: DataFrame) -> DataFrame:
    """Valid rows, each feeding its (recoded) state group and the national group."""
    rows = stream.where(F.col("percentile") <= F.lit(PERCENTILE_MAX)).select(
        to_day("date_end").alias("date"),
        recode("reporting_jurisdiction", CITY_PROGRAMMES).alias("place"),
        "ptc_15d",
        "percentile",
    )
    groups = F.array(
        F.struct(F.col("place").alias("place"), F.lit(False).alias("is_total")),
        F.struct(F.lit(None).cast("string").alias("place"), F.lit(True).alias("is_total")),
    )
    return rows.select("date", "ptc_15d", "percentile", F.explode(groups).alias("g")).select(
        "date", "g.place", "g.is_total", "ptc_15d", "percentile"
    )


def state_mean_sums(stream: DataFrame) -> DataFrame:
    """Running sums and counts per (date, place, is_total) of a wastewater stream."""
    return _state_rows(stream).groupBy("date", "place", "is_total").agg(
        F.sum("ptc_15d").alias("s_ptc"),
        F.count("ptc_15d").alias("n_ptc"),
        F.sum("percentile").alias("s_pct"),
        F.count("percentile").alias("n_pct"),
    )


def _means_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "date",
        F.when(F.col("is_total"), F.lit(NATION)).otherwise(F.col("place")).alias("reporting_jurisdiction"),
        F.when(F.col("n_ptc") > 0, F.col("s_ptc") / F.col("n_ptc")).alias("cdc_wastewater_percentchange"),
        F.when(F.col("n_pct") > 0, F.col("s_pct") / F.col("n_pct")).alias("cdc_wastewater_percentile"),
    )


def read_state_means(spark: SparkSession, store: str) -> DataFrame:
    """The maintained means: per (date, place) the sums of the latest batch that
    touched them."""
    stored = read_store(spark, store)
    if stored is None:
        raise FileNotFoundError(f"no batches stored under {store}")
    latest = latest_per_key(stored, ["date", "place", "is_total"], ["s_ptc", "n_ptc", "s_pct", "n_pct"])
    return _means_from_sums(latest)


def maintain_state_means(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Stream the landing folder ``source`` into the state-means store and return the
    maintained means once the available files are processed.

    The aggregation runs in update mode: each batch emits only the (date, place) groups
    its rows touched, with their full running sums, so a row 60 days late simply
    updates the means of its own date.
    """
    sums = state_mean_sums(file_stream(spark, source, schema, files_per_batch))
    query = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, store, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_state_means(spark, store)


def windowed_state_means(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    delay: str = "14 days",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Daily state and national means with a bounded wait for late rows.

    A watermark ``delay`` behind the latest sample date seen finalises each day: its
    means are appended to the sink once, and rows arriving after that are dropped.
    The state store then holds only the days still open.
    """
    rows = _state_rows(file_stream(spark, source, schema, files_per_batch))
    rows = rows.withColumn("event_ts", F.col("date").cast("timestamp"))
    agg = (
        rows.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 day"), "date", "place", "is_total")
        .agg(F.avg("ptc_15d").alias("ptc"), F.avg("percentile").alias("pct"))
    )
    out = agg.select(
        "date",
        F.when(F.col("is_total"), F.lit(NATION)).otherwise(F.col("place")).alias("reporting_jurisdiction"),
        F.col("ptc").alias("cdc_wastewater_percentchange"),
        F.col("pct").alias("cdc_wastewater_percentile"),
    )
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(out.schema).parquet(sink)


def _batch_months(rows: DataFrame) -> list:
    # The distinct sample months of one micro-batch: bounded by the months a batch
    # spans, used only to prune the store to the partitions this batch can collide with.
    return [r[0] for r in rows.select(SAMPLE_MONTH).distinct().collect()]


def _with_sample_keys(rows: DataFrame) -> DataFrame:
    day = to_day("date_end")
    return rows.withColumn(SAMPLE_DATE, day).withColumn(SAMPLE_MONTH, F.trunc(day, "month"))


def new_distinct_rows(spark: SparkSession, batch: DataFrame, batch_id: int, history: str) -> DataFrame:
    """Rows of ``batch`` not stored by any earlier batch (NULL equal to NULL), once each.

    Rows are compared by a 128-bit key, so that of the stored rows only keys are shuffled and sorted."""
    keys = value_key(batch.columns, "row_key")
    dated = _with_sample_keys(batch)
    rows = dated.withColumns(keys).dropDuplicates()
    stored = read_store(spark, history)
    months = _batch_months(dated) if stored is not None else []
    if months:
        prior = stored.where((F.col(BATCH_COL) < F.lit(int(batch_id))) & F.col(SAMPLE_MONTH).isin(months))
        rows = rows.join(prior.select(*[key.alias(name) for name, key in keys.items()]), list(keys), "left_anti")
    return rows.drop(*keys)


def _stored_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The rows batch ``batch_id`` wrote: re-read so later steps do not recompute them."""
    return spark.read.parquet(path).where(F.col(BATCH_COL) == F.lit(int(batch_id))).drop(BATCH_COL)


def _store_distinct_batch(batch: DataFrame, batch_id: int, history: str) -> None:
    spark = batch.sparkSession
    fresh = new_distinct_rows(spark, batch, batch_id, history)
    write_batch(fresh, history, batch_id, partition_by=[SAMPLE_MONTH])


def read_distinct_rows(spark: SparkSession, history: str, columns: list[str]) -> DataFrame:
    stored = read_store(spark, history)
    if stored is None:
        raise FileNotFoundError(f"no batches stored under {history}")
    return stored.select(*columns)


def store_distinct_rows(
    spark: SparkSession,
    source: str,
    schema: StructType,
    history: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Store each distinct wastewater row exactly once, whichever batches its copies
    arrive in; revised rows that differ in any column are all kept."""
    stream = file_stream(spark, source, schema, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _store_distinct_batch(df, batch_id, history))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_distinct_rows(spark, history, list(schema.fieldNames()))


def _winner(cols: list[str]) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("date_end", "percentile", "ptc_15d"))


def _merge_current_batch(batch: DataFrame, batch_id: int, history: str, current: str) -> None:
    spark = batch.sparkSession
    write_batch(new_distinct_rows(spark, batch, batch_id, history), history, batch_id, partition_by=[SAMPLE_MONTH])
    fresh = _stored_batch(spark, history, batch_id)
    touched = fresh.groupBy("key_plot_id", SAMPLE_DATE, SAMPLE_MONTH).agg(
        F.count(F.lit(1)).alias("new_versions"),
        _winner(["percentile", "ptc_15d"]).alias("w"),
    )
    stored = read_store(spark, current)
    if stored is not None:
        months = _batch_months(fresh)
        prior = stored.where((F.col(BATCH_COL) < F.lit(int(batch_id))) & F.col(SAMPLE_MONTH).isin(months or [None]))
        prev = latest_per_key(prior, ["key_plot_id", SAMPLE_DATE], ["versions"])
        touched = touched.join(prev, ["key_plot_id", SAMPLE_DATE], "left")
    else:
        touched = touched.withColumn("versions", F.lit(None).cast("bigint"))
    merged = touched.select(
        "key_plot_id",
        SAMPLE_DATE,
        SAMPLE_MONTH,
        (F.coalesce("versions", F.lit(0)) + F.col("new_versions")).cast("bigint").alias("versions"),
        F.col("w.percentile").alias("percentile"),
        F.col("w.ptc_15d").alias("ptc_15d"),
    )
    write_batch(merged, current, batch_id, partition_by=[SAMPLE_MONTH])


def read_current_versions(spark: SparkSession, current: str) -> DataFrame:
    stored = read_store(spark, current)
    if stored is None:
        raise FileNotFoundError(f"no batches stored under {current}")
    latest = latest_per_key(stored, ["key_plot_id", SAMPLE_DATE], ["versions", "percentile", "ptc_15d"])
    return latest.select(
        "key_plot_id", F.col(SAMPLE_DATE).alias("date"), "versions", "percentile", "ptc_15d"
    )


def maintain_current_versions(
    spark: SparkSession,
    source: str,
    schema: StructType,
    history: str,
    current: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Merge each batch into a current-version table keyed by site and sample date.

    New distinct rows go to the history store; each touched key gets a new current
    row (version count so far, values of a newly arrived version).  Replaying a batch
    rewrites the same partitions, so reruns give the same keys and versions.
    """
    stream = file_stream(spark, source, schema, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _merge_current_batch(df, batch_id, history, current))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_current_versions(spark, current)
