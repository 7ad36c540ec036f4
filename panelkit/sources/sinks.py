"""Extract writers and the scratch folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is the place for tables a job writes for itself (stream state, sink tables,
    lineage cuts), because every executor can reach it.  Only a local-mode session
    without the setting falls back to a fresh temporary folder on this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="panelkit-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return the reloaded frame.

    Later stages read the saved partitions instead of recomputing the plan, and a lost
    executor costs a re-read rather than a replay of the whole lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/panelkit/{name}-{uuid.uuid4().hex[:12]}"


def write_extract(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Overwrite a CSV extract at ``path``: a header, no row names, empty cells for
    missing values, quoted text where needed, and text otherwise as it is.  Rows are written in ``order_by`` order
    across the part files."""
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_in_file: int = 0) -> None:
    """Overwrite a Parquet table at ``path``, with at most ``rows_in_file`` rows in a file (0: any number)."""
    writer = df.write.mode("overwrite")
    if rows_in_file:
        writer = writer.option("maxRecordsPerFile", rows_in_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
