"""Batch-versioned sink tables for streaming jobs.

Each micro-batch writes its rows into its own ``batch_id=N`` partition with dynamic
partition overwrite.  A replayed batch (after a restart, or a task retried after a
lost executor) rewrites exactly the same partitions, so the table neither loses nor
doubles rows.  Readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch into ``path`` under its own batch partition (idempotent)."""
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored rows with their batch ids, or None before the first batch landed."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_per_key(stored: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COL)).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over Parquet files landing in ``source`` (processed in arrival order)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def compact_store(
    spark: SparkSession,
    store: str,
    compacted: str,
    keys: Sequence[str],
    values: Sequence[str],
    partition_by: Sequence[str] = (),
) -> int:
    """Write the latest row of every key of ``store`` into a new store ``compacted`` as
    one batch, numbered with the store's latest batch id, and return that id.

    A stream can then continue with ``compacted`` as its sink: later batches carry
    higher ids and win over the compacted rows as usual.  The old store is left in
    place for its owner to retire.
    """
    stored = read_store(spark, store)
    if stored is None:
        raise FileNotFoundError(f"no batches stored under {store}")
    last = stored.agg(F.max(BATCH_COL)).first()[0]
    latest = latest_per_key(stored, [*keys, *partition_by], values)
    write_batch(latest, compacted, int(last), partition_by)
    return int(last)
