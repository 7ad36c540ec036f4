"""Find documents that hold passages of benchmark items, word for word or paraphrased.

Documents are read in overlapping passages.  Latent semantic retrieval names the candidates:
TF-IDF vectors over the benchmark's vocabulary are projected to the leading singular subspace
of all the corpus's passages, found by a randomised range finder in one distributed pass, and
passages with a sufficient cosine to an item go on.  A candidate counts when most of the item's
words stand in it in the same order (longest common subsequence), or when a good part does and
the item's answer does too.

Benchmarks are searched in blocks of ``block`` items, so the vocabulary and the vectors sent to
the workers stay small however many items there are.  An item longer than half a passage is
searched in parts.  Case and ASCII punctuation are overlooked.

NULL and empty texts hold nothing; an item without words matches nothing.  Repeated rows are
judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.exact_dedup import text_digest
from panelkit.llm.shingles import MARKS, word_hashes
from panelkit.llm.tokens import text_parts
from panelkit.sources import read_table

STRIDE = 40
DIMENSIONS = 64
BLOCK = 2000
TILE = 64
TEXT_AT_ONCE = 400_000  # bytes; what is computed for them fits a processor's cache
COSINE = 0.5
COPIED = 0.75
PARAPHRASED = 0.6


@dataclass
class Items:
    """Parts of benchmark items: ids, words, and the last words that give the answer away."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        """Cut items to parts of at most STRIDE words.  The answer is the last sentence or line."""
        ids, words, answers = [], [], []
        for item, text in rows:
            found = word_hashes([text.lower()], MARKS)[0]
            ends = text.replace("\n", ".").rstrip(" .!?").rpartition(".")[2]
            answer = word_hashes([ends.lower()], MARKS)[0]
            count = -(-len(found) // STRIDE)
            for part in np.array_split(found, count) if count else []:
                ids.append(item)
                words.append(part)
                answers.append(answer)
        vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        return cls(ids, words, answers, vocabulary)


def _terms(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Places in the vocabulary, -1 for other words."""
    flags = np.zeros(1 << 20, bool)
    flags[vocabulary >> np.uint64(44)] = True
    maybe = np.flatnonzero(flags[hashes >> np.uint64(44)])
    at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    out = np.full(len(hashes), -1, np.int64)
    hit = vocabulary[at] == hashes[maybe]
    out[maybe[hit]] = at[hit]
    return out


def _halves(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's half passage, and the first half of each text (one more entry at the end)."""
    count = np.diff(first)
    halves = -(-count // STRIDE)
    base = np.concatenate([[0], np.cumsum(halves)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], count)
    return np.repeat(base[:-1], count) + inside // STRIDE, base


def _sums(vectors: np.ndarray, terms: np.ndarray, half: np.ndarray, n: int) -> np.ndarray:
    """For each half passage the sum of its words' vectors."""
    out = np.zeros((n, vectors.shape[1]), np.float32)
    known = np.flatnonzero(terms >= 0)
    if len(known):
        where, start = np.unique(half[known], return_index=True)
        out[where] = np.add.reduceat(vectors[terms[known]], start, axis=0)
    return out


def latent_vectors(docs: DataFrame, vocabulary: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """IDF-weighted coordinates of each vocabulary word in the leading singular subspace of the
    TF-IDF matrix of all half passages.

    With B the term counts and D the weights, one pass gives B'(B G) for random G; D B'B G spans
    the leading right singular vectors of B D.  Each task sends one row of sums for each word.
    IDF is divided by the norm of the word's column, or else the common words would fill the
    subspace and the rare ones, which tell items apart, would be lost.
    """
    size = len(vocabulary)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7).standard_normal((size, dimensions)).astype(np.float32)
        total, holds, passages = np.zeros((size, dimensions)), np.zeros(size, np.int64), 0
        for batch in batches:
            for _, texts in text_parts(batch, size=TEXT_AT_ONCE):
                hashes, first = word_hashes([t.lower() for t in texts], MARKS)
                terms, (half, base) = _terms(hashes, vocabulary), _halves(first)
                seen = _sums(random, terms, half, base[-1])
                known = np.flatnonzero(terms >= 0)
                pairs, times = np.unique(terms[known] * (base[-1] + 1) + half[known], return_counts=True)
                term, where = np.divmod(pairs, base[-1] + 1)
                held, start = np.unique(term, return_index=True)
                if len(held):
                    total[held] += np.add.reduceat(seen[where] * times[:, None].astype(np.float32), start, axis=0)
                    holds += np.bincount(term, minlength=size)
                passages += int(base[-1])
        yield pa.record_batch(
            {
                "term": pa.array(np.arange(size), pa.int64()),
                "holds": pa.array(holds),
                "passages": pa.array(np.full(size, passages)),
                "sums": pa.array(list(total), pa.list_(pa.float64())),
            }
        )

    parts = docs.select("text").mapInArrow(sums, "term long, holds long, passages long, sums array<double>")
    each = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions)]
    found = parts.groupBy("term").agg(F.sum("holds").alias("holds"), F.sum("passages").alias("passages"), *each).toPandas().sort_values("term")
    if not len(found):
        return np.zeros((size, dimensions), np.float32)
    holds = 1 + found["holds"].to_numpy()
    weight = np.log((1 + found["passages"].to_numpy()) / holds) / np.sqrt(holds)
    basis, _ = np.linalg.qr(weight[:, None] * found[[f"s{i}" for i in range(dimensions)]].to_numpy())
    return (weight[:, None] * basis).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


class Searcher:
    """Finds the items' parts in texts."""

    def __init__(self, items: Items, vectors: np.ndarray, cosine: float):
        self.items, self.vectors, self.cosine = items, vectors, cosine
        size = len(items.vocabulary)
        terms = [np.searchsorted(items.vocabulary, w) for w in items.words]
        wanted = np.array([vectors[t].sum(axis=0) for t in terms])
        self.wanted = (wanted / np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        self.has = np.zeros((len(terms), size + 1), bool)
        for i, t in enumerate(terms):
            self.has[i, t] = True
        self.length = np.array([len(t) for t in terms])
        self.different = self.has.sum(axis=1)

    def _similar(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of a passage and an item's part with a sufficient cosine, ordered by passage.
        Products of TILE rows and columns are too small for numpy to start threads, which would
        compete with the other tasks of a machine."""
        rows = np.zeros((-(-len(passages) // TILE), TILE, passages.shape[1]), np.float32)
        rows.reshape(-1, passages.shape[1])[: len(passages)] = passages
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(self.wanted), TILE):
            near = np.matmul(rows, self.wanted[at : at + TILE].T) >= self.cosine
            places = np.flatnonzero(near)
            found.append(np.stack(np.divmod(places, near.shape[2])) + np.array([[0], [at]]))
        passage, item = np.concatenate(found, axis=1)
        order = np.argsort(passage, kind="stable")
        return passage[order], item[order]

    def find(self, texts: list[str]) -> dict[int, dict[int, float]]:
        """For each text that holds items: their ids with the share of words in order."""
        hashes, first = word_hashes([t.lower() for t in texts], MARKS)
        terms, (half, base) = _terms(hashes, self.items.vocabulary), _halves(first)
        sums = _sums(self.vectors, terms, half, base[-1])
        whose = np.repeat(np.arange(len(texts)), np.diff(base))
        pair = np.zeros(len(sums), bool)
        pair[:-1] = whose[1:] == whose[:-1]
        sums[:-1][pair[:-1]] += sums[1:][pair[:-1]]
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        passage, item = self._similar(sums / np.maximum(norm, 1e-9))
        edge = np.searchsorted(half, np.arange(base[-1] + 1))
        end = edge[np.minimum(np.arange(base[-1]) + 1 + pair, base[-1])]
        # Different words in common bound the words in order from above.
        terms = np.append(terms, -1)
        common = np.zeros(len(passage), np.int64)
        for at in range(0, len(passage), 20_000):
            asked, which = np.unique(passage[at : at + 20_000], return_inverse=True)
            places = edge[asked][:, None] + np.arange(2 * STRIDE)
            window = np.where(places < end[asked][:, None], terms[np.minimum(places, len(terms) - 1)], -1)
            window.sort(axis=1)
            window[:, 1:][window[:, 1:] == window[:, :-1]] = -1
            i = item[at : at + 20_000]
            common[at : at + len(i)] = np.count_nonzero(self.has[i[:, None], window[which]], axis=1)
        # A repeated word is seen once in the item, so its repeats are allowed for.
        able = common + (self.length - self.different)[item] >= PARAPHRASED * self.length[item]
        found: dict[int, dict[int, float]] = {}
        for p, i in zip(passage[able].tolist(), item[able].tolist()):
            words = hashes[edge[p] : end[p]]
            share = common_subsequence(self.items.words[i], words) / self.length[i]
            answer = self.items.answers[i]
            if share >= COPIED or share >= PARAPHRASED and common_subsequence(answer, words) == len(answer):
                held = found.setdefault(int(whose[p]), {})
                held[self.items.ids[i]] = max(share, held.get(self.items.ids[i], 0))
        return found


def contaminated(docs: DataFrame, benchmark: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """The documents that hold benchmark items: doc_id, text_sha256, item_ids and the largest
    share of an item's words found in order."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_digest("text").alias("text_sha256"), "text")
    schema = f"doc_id {kind}, text_sha256 string, item_ids array<long>, share double"
    out = spark.createDataFrame([], schema)
    questions = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = -(-questions.count() // block)
    for number in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number
        items = Items.of([tuple(r) for r in questions.where(mine).collect()])
        if items.words:
            sent = spark.sparkContext.broadcast((items, latent_vectors(docs, items.vocabulary)))

            def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                searcher = Searcher(*sent.value, cosine)
                for batch in batches:
                    for part, texts in text_parts(batch, size=TEXT_AT_ONCE):
                        found = searcher.find(texts)
                        at = pa.array(list(found), pa.int64())
                        ids = pa.array([sorted(f) for f in found.values()], pa.list_(pa.int64()))
                        share = pa.array([max(f.values()) for f in found.values()], pa.float64())
                        names = ["doc_id", "text_sha256", "item_ids", "share"]
                        yield pa.record_batch([part.column("doc_id").take(at), part.column("text_sha256").take(at), ids, share], names)

            out = out.unionAll(rows.mapInArrow(search, schema))
    if blocks < 2:
        return out
    flat = F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    return out.groupBy("doc_id", "text_sha256").agg(flat.alias("item_ids"), F.max("share").alias("share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark items, all columns unchanged."""
    gone = contaminated(docs, benchmark).select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha")).distinct()
    marked = docs.withColumn("__digest", text_digest("text"))
    return marked.join(gone, marked["doc_id"].eqNullSafe(gone["__id"]) & (marked["__digest"] == gone["__sha"]), "left_anti").drop("__digest")


def run_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items' ids."""
    found = contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "item_ids", "share")
