"""From raw documents to packed training sequences.

The stages run in order.  Each reads what its predecessor kept, written as Parquet to the
cluster's shared folder, and all but the last return the columns of ``documents``.  A lost
executor therefore costs no more than a part of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import drop_contaminated
from panelkit.llm.exact_dedup import drop_duplicates
from panelkit.llm.languages import UNKNOWN, identify_languages, learn_languages
from panelkit.llm.packing import pack_documents
from panelkit.llm.similar_texts import drop_similar
from panelkit.llm.tokens import vocabulary_path
from panelkit.sources import read_table, run_dir, write_table


def known_language(spark: SparkSession, docs: DataFrame, root: str, least_score: float = 0.5) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing ``lang`` is filled in.

    Texts without letters go, and so do those for which no language is more likely than all others
    together.  Without labelled documents no language can be told, and all texts with letters stay."""
    model = learn_languages(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, docs.columns, ("__language", "__share"))
    told = found.where((F.col("__language") != UNKNOWN) & (F.col("__share") >= least_score))
    return told.withColumn("lang", F.coalesce("lang", "__language")).select(docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return drop_duplicates(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_similar(docs, k=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("similar texts", one_of_similar),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        write_table(stage(spark, docs, root), path)
        docs = spark.read.parquet(path)
    return docs
