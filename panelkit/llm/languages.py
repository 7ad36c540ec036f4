"""Language identification by word frequencies, with character n-grams for unseen words.

Each language has the log frequency of every known word.  A word that is not known backs off
to the mean over its known character n-grams, the longest length that has any; a word without
known n-grams says nothing.  The scores of all words of a text add up, and the language with
the highest sum wins, of equals the first by name.

Counts come from all words of all labelled texts.  Known are the words and n-grams that make up
at least a fixed share of one language's, so rare languages keep their words, and the model has a
size that grows with the number of languages but not with the corpus.

A text that is NULL or has no letter is ``und`` with score 0, and so is every text when no
labelled text has a letter.  Rows are judged one by one, repeated or not.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import text_parts
from panelkit.sources import cut_lineage, read_table

UNKNOWN = "und"
LONGEST = 3  # three characters of 21 bits fill a 64-bit key
LEAST_SHARE = 5e-6
SMOOTHING = 0.5
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language of the known words, and of the known n-grams of each length.
    An n-gram counts the word's borders as characters of their own.  ``grams`` holds the sorted
    keys and the scores for the lengths from 1 on."""

    languages: list[str]
    words: dict[str, int]
    scores: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]


def _frequent(counts: DataFrame, least_share: float) -> DataFrame:
    """Terms (kind, term) with their count by language that make up the least share of their kind
    in at least one language."""
    least = counts.groupBy("kind", "lang").agg((F.sum("n") * least_share).alias("least"))
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    terms = counts.join(least, ["kind", "lang"]).groupBy("kind", "term").agg(by_lang, F.max(F.col("n") >= F.col("least")).alias("known"))
    return terms.where("known").drop("known")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each language, summed over a few million bytes of text at a time."""
    for batch in batches:
        for part, texts in text_parts(batch):
            total: defaultdict[str, Counter[str]] = defaultdict(Counter)
            for lang, text in zip(part.column("lang").to_pylist(), texts):
                total[lang].update(WORD.findall(text.lower()))
            for lang, words in total.items():
                columns = [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())]
                yield pa.record_batch(columns, ["lang", "term", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of counted words, summed over each batch."""
    for batch in batches:
        total: defaultdict[str, list[defaultdict[str, int]]] = defaultdict(lambda: [defaultdict(int) for _ in range(longest)])
        for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "n"))):
            bordered = f"<{word}>"
            for size, grams in enumerate(total[lang], 1):
                for at in range(len(bordered) - size + 1):
                    grams[bordered[at : at + size]] += n
        for lang, by_size in total.items():
            for size, grams in enumerate(by_size, 1):
                same = [pa.array([lang] * len(grams), pa.string()), pa.array([size] * len(grams), pa.int32())]
                yield pa.record_batch([*same, pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())], ["lang", "kind", "term", "n"])


def learn_languages(labelled: DataFrame, longest: int = LONGEST, least_share: float = LEAST_SHARE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without either are left out."""
    words = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_count_words, "lang string, term string, n long")
    words = cut_lineage(words.groupBy("lang", "term").agg(F.sum("n").alias("n")).withColumn("kind", F.lit(0)))
    grams = words.mapInArrow(lambda batches: _count_grams(batches, longest), "lang string, kind int, term string, n long")
    counts = words.select("lang", "term", "n", "kind").unionByName(grams)
    counts = cut_lineage(counts.groupBy("lang", "kind", "term").agg(F.sum("n").alias("n")))
    totals = {(r.kind, r.lang): (r.total, r.different) for r in counts.groupBy("kind", "lang").agg(F.sum("n").alias("total"), F.count("*").alias("different")).collect()}
    languages = sorted({lang for _, lang in totals})
    known = _frequent(counts, least_share).toArrow().to_pydict()
    scores = np.zeros((len(known["term"]), len(languages)))
    for i, (kind, found) in enumerate(zip(known["kind"], map(dict, known["by_lang"]))):
        for k, lang in enumerate(languages):
            total, different = totals.get((kind, lang), (0, 0))
            scores[i, k] = math.log((found.get(lang, 0) + SMOOTHING) / (total + SMOOTHING * (different + 1)))
    of_kind = [[i for i, kind in enumerate(known["kind"]) if kind == size] for size in range(longest + 1)]
    grams = []
    for size, places in enumerate(of_kind[1:], 1):
        keys = gram_keys(_characters([known["term"][i] for i in places]), size)[::size]
        order = np.argsort(keys)
        grams.append((keys[order], scores[places][order]))
    return LanguageModel(languages, {known["term"][i]: n for n, i in enumerate(of_kind[0])}, scores[of_kind[0]], grams)


def _characters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)


def gram_keys(characters: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` characters from each place on."""
    keys = np.zeros(max(0, len(characters) - size + 1), np.uint64)
    for i in range(size):
        keys = (keys << np.uint64(21)) | characters[i : i + len(keys)]
    return keys


def _sums(groups: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of ``scores`` in each of ``n`` groups."""
    return np.stack([np.bincount(groups, column, n) for column in scores.T], axis=1)


def back_off(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Scores of unseen words: the mean over a word's known n-grams of the longest length that has any."""
    scores = np.zeros((len(words), len(model.languages)))
    open_words = np.ones(len(words), bool)
    characters = _characters([f"<{word}>" for word in words])
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    for size in range(len(model.grams), 0, -1):
        known, known_scores = model.grams[size - 1]
        if not len(known):
            continue
        inside = np.flatnonzero((owner[: len(owner) - size + 1] == owner[size - 1 :]) & open_words[owner[: len(owner) - size + 1]])
        keys = gram_keys(characters, size)[inside]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        of = owner[inside[hit]]
        counts = np.bincount(of, minlength=len(words))
        scores += _sums(of, known_scores[at[hit]], len(words)) / np.maximum(counts, 1)[:, None]
        open_words &= counts == 0
    return scores


def judge(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """Each text's language and that language's share of the likelihood."""
    found = [WORD.findall(text.lower()) for text in texts]
    words = list(chain.from_iterable(found))
    if not words or not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    of = np.repeat(np.arange(len(texts)), list(map(len, found)))
    rows = np.fromiter(map(model.words.get, words, repeat(-1)), np.int64, len(words))
    unseen = np.flatnonzero(rows < 0)
    seen = np.flatnonzero(rows >= 0)
    total = _sums(of[seen], model.scores[rows[seen]], len(texts)) + _sums(of[unseen], back_off(model, [words[i] for i in unseen]), len(texts))
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    lettered = [any(map(str.isalpha, text)) for text in texts]
    return (
        [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered)],
        [p if ok else 0.0 for p, ok in zip(share.tolist(), lettered)],
    )


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` of ``docs``, then the language and its score (0 to 1) under ``names``;
    only ``text`` is looked at."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch):
                found, share = judge(sent.value, texts)
                columns = [*(part.column(c) for c in keep), pa.array(found, pa.string()), pa.array(share, pa.float64())]
                yield pa.record_batch(columns, [*keep, *names])

    fields = [(c, docs.schema[c].dataType.simpleString()) for c in keep] + [(names[0], "string"), (names[1], "double")]
    return docs.mapInArrow(judged, ", ".join(f"`{name}` {kind}" for name, kind in fields))


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the
    other third is marked ``held_out``."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model, ["doc_id", "held_out"])
