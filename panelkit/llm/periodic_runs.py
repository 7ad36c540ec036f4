"""Find stretches of a text that repeat with a period, and collapse them to one period.

A run is a stretch of words in which words ``period`` apart are identical, that no neighbouring
word extends.  Runs are read off an enhanced suffix array of the words (suffixes, their ranks and
the lengths of common prefixes), without building tree nodes.  Two equal neighbouring strings of
``d`` words whose next words differ are a pair of suffixes, ``d`` apart, that part in an interval
of common prefix ``d``.  For each such interval only the suffixes of its smaller child are taken,
and the rank of the suffix ``d`` words before or after tells whether it lies in the other child.
Each square found is rotated to the left as far as it goes, and squares that cover the same
stretch are merged into one run with the smallest period.

Many texts share one suffix array, in which every text has words of its own, so numpy works on
about a million words at a time and memory does not depend on how many rows a task has.

Words are the stretches between ASCII white space.  NULL, empty and blank texts have no runs and
collapse to an empty text.  Repeated rows and ids are treated row by row, and an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import text_parts
from panelkit.sources import read_table

MIN_WORDS = 6
MIN_REPEATS = 4
TESTS_AT_ONCE = 1 << 21


def suffix_levels(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``words`` by prefix doubling, and for each k the ranks of all strings of
    2**k words.  Equal strings have equal ranks; a string that ends with the last word is shorter
    and ranks first."""
    order = np.argsort(words, kind="stable")
    n = len(words)
    levels, width = [], 1
    new = np.append(True, words[order][1:] != words[order][:-1])
    while True:
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank = np.empty(n, np.int32)
        rank[order] = first
        levels.append(rank)
        # Only strings that share their rank have to be sorted again.
        shared = ~new
        shared[:-1] |= ~new[1:]
        open_ = np.flatnonzero(shared)
        if not len(open_):
            return order, levels
        rows = order[open_]
        after = np.where(rows + width < n, rank[np.minimum(rows + width, n - 1)], -1)
        key = first[open_] * (n + 1) + after + 1
        again = np.argsort(key, kind="stable")
        order[open_] = rows[again]
        key = key[again]
        new[open_[1:]] |= key[1:] != key[:-1]
        width *= 2


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words the strings at ``a`` and ``b`` share, to the right (``step`` 1: from the word
    itself on) or to the left (-1: from the word before)."""
    n = len(levels[0])
    same = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shift = same if step > 0 else -same - (1 << k)
        x, y = a + shift, b + shift
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        equal = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        same += equal.astype(np.int64) << k
    return same


def _intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the last earlier place with a smaller value and the next one with a smaller or
    equal value.  ``common`` starts and ends with -1."""
    values = common.tolist()
    before, after = [0] * len(values), [0] * len(values)
    stack = [0]
    for at in range(1, len(values)):
        value = values[at]
        while stack and values[stack[-1]] >= value and stack[-1]:
            after[stack.pop()] = at
        before[at] = stack[-1]
        stack.append(at)
    return np.array(before), np.array(after)


def squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and half length of every square whose next word breaks the period."""
    order, levels = suffix_levels(words)
    n = len(words)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    common = np.full(n + 1, -1, np.int64)
    common[1:n] = _common(levels, order[:-1], order[1:], 1)
    # Places without a common word part all intervals, so they need no test.
    near = common > 0
    near[:-1] |= common[1:] > 0
    near[1:] |= common[:-1] > 0
    near[0] = True
    kept = np.flatnonzero(near)
    dense = np.where(common[kept] > 0, common[kept], -1)
    low, high = _intervals(dense)
    node = np.flatnonzero(dense > 0)
    depth, middle, start, end = dense[node], kept[node], kept[low[node]], kept[high[node]]
    left = middle - start <= end - middle
    begin, size = np.where(left, start, middle), np.where(left, middle - start, end - middle)
    other, other_end = np.where(left, middle, start), np.where(left, end, middle)
    starts, halves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    upto = np.cumsum(size)
    at = 0
    while at < len(node):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + TESTS_AT_ONCE, "right")))
        part = np.repeat(np.arange(at, stop), size[at:stop])
        place = np.arange(len(part)) - np.repeat(upto[at:stop] - size[at:stop] - (upto[at - 1] if at else 0), size[at:stop])
        suffix, d = order[begin[part] + place], depth[part]
        for partner, first in ((suffix + d, suffix), (suffix - d, suffix - d)):
            inside = (partner >= 0) & (partner < n)
            where = rank[np.where(inside, partner, 0)]
            found = inside & (where >= other[part]) & (where < other_end[part])
            starts.append(first[found])
            halves.append(d[found])
        at = stop
    return np.concatenate(starts), np.concatenate(halves), levels


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, end, period) of all runs with at least ``min_words`` words and ``min_repeats``
    periods, by start and period."""
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    start, period, levels = squares(words)
    end = start + 2 * period
    start = start - _common(levels, start, start + period, -1)
    long = end - start >= np.maximum(min_words, min_repeats * period)
    runs = np.stack([start, end, period], axis=1)[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, end, period in runs.tolist():
        kept[start + period : end] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per row: ``doc_id``, its ``runs`` as an array of (start, length, period) by start and period, and
    ``collapsed``, the words left when every run keeps its first period only, joined by spaces."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch):
                split = [t.encode().split() for t in texts]
                number, fresh, codes = {}, count(), []
                size = np.fromiter(map(len, split), np.int64, len(split))
                for words in split:
                    codes.append(np.fromiter(map(number.setdefault, words, fresh), np.int64, len(words)))
                # A text's words are its own, so nothing is shared between texts.
                codes = np.concatenate(codes) + np.repeat(np.arange(len(split)), size) * (size.sum() + 1)
                runs = find_runs(codes, min_words, min_repeats)
                edge = np.concatenate([[0], np.cumsum(size)])
                whose = np.searchsorted(runs[:, 0], edge)
                runs[:, :2] -= edge[np.searchsorted(edge, runs[:, 0], "right") - 1][:, None]
                texts = [_collapsed(words, runs[a:b]) for words, a, b in zip(split, whose[:-1], whose[1:])]
                fields = [pa.array(runs[:, 0]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
                listed = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(whose, pa.int32()), listed), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(found, f"doc_id {kind}, runs array<struct<start long, length long, period long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of :func:`periodic_runs`: ``n_runs``, the longest run (ties: the first,
    then the smallest period) with its length in thousandths of a period, and digests of the list of
    runs and of the collapsed text."""
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    longest = found.withColumn("best", best)
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def run_periodic_runs(spark: SparkSession, root: str) -> DataFrame:
    """Periodic runs in every document."""
    return run_summary(periodic_runs(read_table(spark, root, "documents")))
