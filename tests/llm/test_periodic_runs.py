"""Periodic runs against a plain search that tries every period."""

import random

import pytest
from pyspark.sql import functions as F

from panelkit.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, periodic_runs, run_summary

SCHEMA = "doc_id long, text string, start string, runs int"


def plain_runs(words, min_words=MIN_WORDS, min_repeats=MIN_REPEATS):
    """(start, length, period) of every run, and the words that stay."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        at = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - at >= period:
                    found.setdefault((at, i + period - at), period)
                at = i + 1
    runs = [(s, n, p) for (s, n), p in found.items() if n >= max(min_words, min_repeats * p)]
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = [None, "", " \n ", "one", "a a a a a a", "\x1c \x1c\x1c", "é日 é日 é日 é日 é日 é日 x"]
    for _ in range(300):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        at, period = rng.randint(0, len(words)), rng.randint(1, 5)
        made.append("\t".join([*words[:at], *(words[at : at + period] * rng.randint(0, 8))]))
    return [*made, made[4], made[20]]


@pytest.mark.parametrize("limits", [(MIN_WORDS, MIN_REPEATS), (2, 2)])
def test_runs_equal_a_plain_search(spark, texts, limits):
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA), *limits).collect()}
    for i, text in enumerate(texts):
        runs, collapsed = plain_runs((text or "").split() if "\x1c" not in (text or "") else text.split(" "), *limits)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == collapsed


def test_one_very_long_text(spark):
    text = " ".join(["intro"] + [f"w{i % 1000}" for i in range(200_000)] + ["outro"])
    found = periodic_runs(spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")).collect()
    assert [[tuple(r) for r in row.runs] for row in found] == [[(1, 200_000, 1000)]] * 2
    assert len(found[0].collapsed.split()) == 1002


def test_summary_takes_the_first_of_equally_long_runs(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "no run"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_summary(periodic_runs(docs)).collect()}
    assert tuple(rows[1])[:6] == (1, 2, 0, 6, 1, 6000)
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None) == (2, *tuple(rows[None])[1:6])
    digest = spark.range(1).select(F.sha2(F.lit("0,6,1\n7,6,1\n"), 256), F.sha2(F.lit("a b c"), 256)).first()
    assert (rows[1].runs_sha256, rows[1].collapsed_sha256) == tuple(digest)


def test_empty_table(spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
