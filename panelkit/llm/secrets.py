"""Find secrets in texts, with a random forest that removes false findings.

Candidates are long runs of letters, digits and the marks that keys, paths and addresses hold.
The forest judges each by its length, its share of changes between letters and digits, how much
of it reads like words, whether it looks like a path or address, and the words before it.  It is
trained from a table of labelled findings with the columns ``before``, ``value`` and ``secret``.

Finding, features, training and judging are Spark expressions and Spark ML.  NULL and empty texts
have no candidates.  A secret that a text repeats in the same place of a sentence is found once
for each place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What separates the runs of characters that secrets are made of.
BETWEEN = r"[^A-Za-z0-9_+/.@\-]+"
SHORTEST = 16
WORDS_BEFORE = 3
NAMES = r"(?i)(token|secret|passw|api.?key|credential|auth)"
# Letter pairs that are common in the words of many languages.
PAIRS = "th|he|in|er|an|re|on|en|at|es|st|nd|ti|or|te|de|le|ch|ie|ei|qu|ou|ar|la|it|is|ed|io|ci"
FEATURES = ["length", "changes", "wordlike", "digits", "path", "named"]


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (before, value) with the forest's features."""
    value, size = F.coalesce("value", F.lit("")), F.greatest(F.length("value"), F.lit(1))
    changes = F.regexp_count(value, F.lit(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"))
    return findings.withColumns(
        {
            "length": F.length(value).cast("double"),
            "changes": changes / size,
            "wordlike": 2 * F.regexp_count(F.lower(value), F.lit(PAIRS)) / size,
            "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
            "path": value.rlike(r"@|/.*/|\.[a-z]{2,4}$").cast("double"),
            "named": F.coalesce("before", F.lit("")).rlike(NAMES).cast("double"),
        }
    )


def train_filter(labelled: DataFrame, trees: int = 20) -> PipelineModel:
    """Train the forest from labelled findings: before, value and secret (0 or 1)."""
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=5, seed=7)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    return Pipeline(stages=steps).fit(with_features(labelled.withColumn("secret", F.col("secret").cast("double"))))


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, before and value of every candidate."""
    runs = docs.select("doc_id", F.split("text", BETWEEN).alias("runs"))
    before = F.array_join(F.slice("runs", F.greatest(F.col("at") + 1 - WORDS_BEFORE, F.lit(1)), F.least(F.col("at"), F.lit(WORDS_BEFORE))), " ")
    places = F.transform("runs", lambda run, at: F.struct(run.alias("value"), at.alias("at")))
    long = runs.select("doc_id", "runs", F.inline(F.filter(places, lambda x: F.length(x["value"]) >= SHORTEST)))
    return long.select("doc_id", before.alias("before"), "value")


def find_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per secret: doc_id, value and the forest's probability."""
    judged = train_filter(labelled).transform(with_features(candidates(docs)))
    chance = vector_to_array("probability")[1]
    return judged.where(F.col("prediction") == 1).select("doc_id", "value", chance.alias("probability"))
