"""Daily national hospital totals maintained while jurisdiction rows stream in.

The stream keeps, per date, the sum, the non-NULL count and the row count of every
measure in the state store; the strict and lenient total rules are applied when the
maintained table is read, so a late row only updates its own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.functions import add_measures, to_day
from panelkit.plans.hospital import ADULT, CAPACITY_MEASURES, CAPACITY_START, LENIENT_MEASURES, PEDIATRIC
from panelkit.streaming.store import file_stream, latest_per_key, read_store, run_to_end, write_batch


def national_sums(stream: DataFrame, start: str = CAPACITY_START) -> DataFrame:
    """Running per-date sums and counts of the capacity measures."""
    rows = stream.where(F.col("date") >= F.lit(start).cast("date")).select(
        to_day("date").alias("date"),
        *[F.col(c) for c in CAPACITY_MEASURES[:-1]],
        add_measures(ADULT, PEDIATRIC).alias("previous_day_hospitalizations"),
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in CAPACITY_MEASURES:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    return rows.groupBy("date").agg(*aggs)


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """Apply the total rules: strict (NULL if any row is NULL) for every measure but
    COVID inpatient beds, which skips NULLs and is 0 when all are NULL."""
    cols = []
    for c in CAPACITY_MEASURES:
        s, n = F.col(f"s_{c}"), F.col(f"n_{c}")
        if c in LENIENT_MEASURES:
            cols.append(F.coalesce(s, F.lit(0)).cast("bigint").alias(c))
        else:
            cols.append(F.when(n == F.col("n_rows"), s).cast("bigint").alias(c))
    return sums.select("date", *cols)


def read_national_totals(spark: SparkSession, store: str) -> DataFrame:
    stored = read_store(spark, store)
    if stored is None:
        raise FileNotFoundError(f"no batches stored under {store}")
    values = ["n_rows"] + [f"{p}_{c}" for c in CAPACITY_MEASURES for p in ("s", "n")]
    return totals_from_sums(latest_per_key(stored, ["date"], values))


def maintain_national_totals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Stream hospital rows from ``source`` and return the maintained national totals."""
    sums = national_sums(file_stream(spark, source, schema, files_per_batch))
    query = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, store, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_national_totals(spark, store)
