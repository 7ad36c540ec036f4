"""Exact duplicates of whole texts, with very frequent texts taken out before the shuffle.

A text is known by its SHA-256 digest.  A Misra-Gries summary (Spark's ``approx_top_k``)
names the digests that may be frequent, and one aggregation over just those verifies their
counts and the row that stays.  These winners are at most ``heavy`` rows, so they are
broadcast, and copies of frequent texts are settled where they lie.  All other digests are
shuffled as usual; none of them is frequent enough to fill a task.

Of equal texts the row with the largest id stays, exactly one even where that id is repeated.
A NULL text equals an empty one.  A NULL id is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources import cut_lineage, read_table

HEAVY = 1000
TRACKED = 16_384


def text_digest(column: str):
    return F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256)


def frequent_digests(rows: DataFrame, heavy: int = HEAVY, tracked: int = TRACKED) -> DataFrame:
    """At most ``heavy`` frequent digests of ``rows`` (text_sha256, place), each with its true
    count and its largest place.  A digest with more than 1 / ``heavy`` of all rows is always
    among them, because the summary's error is below that share."""
    top = rows.select(F.expr(f"explode(approx_top_k(text_sha256, {heavy}, {tracked}))").alias("top"))
    names = top.select(F.col("top.item").alias("text_sha256"))
    return (
        rows.join(F.broadcast(names), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("n"), F.max("place").alias("stays"))
        .where("n > 1")
    )


def duplicate_groups(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    rows = cut_lineage(docs.select("doc_id", text_digest("text").alias("text_sha256")))
    # The saved rows keep their places, so a row's number is the same in every pass.
    rows = rows.withColumn("place", F.struct("doc_id", F.monotonically_increasing_id().alias("row")))
    winners = cut_lineage(frequent_digests(rows, heavy))
    settled = rows.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", "place", F.count("*").over(same).alias("n"), F.max("place").over(same).alias("stays")
    )
    return settled.select(others.columns).unionAll(others).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("place.row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """``docs`` with one row for each text, all columns unchanged.

    Copies of frequent texts go before the shuffle, except the rows that hold the id that
    stays; what is left has few copies and is shuffled once by digest.
    """
    key = text_digest("text")
    rows = cut_lineage(docs.select(F.col("doc_id").alias("place"), key.alias("text_sha256")))
    winners = cut_lineage(frequent_digests(rows, heavy))
    marks = winners.select(F.struct("text_sha256", "stays").alias("__frequent"))
    marked = docs.withColumn("__digest", key).join(F.broadcast(marks), F.col("__digest") == F.col("__frequent.text_sha256"), "left")
    left = marked.where(F.col("__frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("__frequent.stays")))
    first = Window.partitionBy("__digest").orderBy(F.col("doc_id").desc_nulls_last())
    one = left.withColumn("__nth", F.row_number().over(first)).where("__nth = 1")
    return one.select(docs.columns)


def run_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return duplicate_groups(read_table(spark, root, "documents"))
