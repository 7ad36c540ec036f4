"""Find licence notices in texts by MinHash retrieval of templates and exact containment.

Each template has an anchor, a word that is rare outside notices.  Where it occurs in a text, the
words around it are cut to windows of the template's length and compared by MinHash signatures.  A
window counts if it holds at least 0.8 of the template's five-word shingles; by then it shares one of
BANDS bands of two hashes with a probability above 0.9999.

Changing one word costs up to five shingles.  Anchors stand far enough inside their notice that a
text without them falls below 0.8 as well; the longest notice can spare one, so it is listed with two.

Everything is built-in Spark expressions.  NULL and empty texts give no notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import read_table

WORDS_IN_SHINGLE = 5
BANDS = 20
CONTAINED = 0.8
MIT_TERMS = "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the Software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the Software"
# Licence, anchor and the words of its notice.
TEMPLATES = [
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "sublicense", MIT_TERMS),
    ("MIT", "obtaining", MIT_TERMS),
    ("Apache-2.0", "apache", "Licensed under the Apache License Version 2.0"),
    ("CC-BY-NC-4.0", "nc", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "cc", "Licensed under CC BY 4.0"),
    ("GPL-3.0", "gnu", "GNU General Public License version 3"),
    ("GPL-2.0", "gnu", "GNU General Public License version 2"),
    ("BSD", "retain", "Redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    last = F.greatest(F.size(words) - (WORDS_IN_SHINGLE - 1), F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(words, at, F.lit(WORDS_IN_SHINGLE)))))


def bands_of(shingles: Column) -> Column:
    def least_of(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))

    least = [least_of(seed) for seed in range(2 * BANDS)]
    return F.array(*(F.xxhash64(F.lit(k), least[2 * k], least[2 * k + 1]) for k in range(BANDS)))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per document with a notice: doc_id and its ``licenses``, sorted."""
    spark = docs.sparkSession
    rows = [F.struct(F.lit(i).alias("template"), F.lit(a).alias("license"), F.lit(b).alias("anchor"), F.lit(c).alias("notice")) for i, (a, b, c) in enumerate(templates or TEMPLATES)]
    known = spark.range(1).select(F.inline(F.array(*rows))).withColumn("model", words_of(F.col("notice")))
    known = known.withColumn("model_shingles", shingles_of(F.col("model"))).withColumn("model_bands", bands_of(F.col("model_shingles")))
    known = known.select("template", "license", "anchor", F.size("model").alias("length"), F.array_position("model", F.col("anchor")).alias("place"), "model_shingles", "model_bands")
    anchors = sorted({anchor for _, anchor, _ in templates or TEMPLATES})

    has_anchor = F.lower("text").rlike("|".join(anchors))
    read = docs.where(has_anchor).select("doc_id", words_of(F.col("text")).alias("words"))
    met = F.filter(F.transform("words", lambda w, at: F.struct(w.alias("anchor"), at.alias("at"))), lambda x: x["anchor"].isin(anchors))
    found = read.select("doc_id", "words", F.inline(met)).join(F.broadcast(known), "anchor")
    start = F.greatest((F.col("at") + 2 - F.col("place")).cast("int"), F.lit(1))
    windows = found.withColumn("window", shingles_of(F.slice("words", start, F.col("length")))).drop("words")
    retrieved = windows.where(F.arrays_overlap(bands_of(F.col("window")), "model_bands"))
    held = F.size(F.array_intersect("window", "model_shingles")) / F.size("model_shingles")
    return retrieved.where(held >= CONTAINED).groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"))


def run_find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(read_table(spark, root, "documents"))
