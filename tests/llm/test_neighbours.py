"""Nearest vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm.neighbours import best, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, score int"


def table(spark, ids, x):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "extra", 0) for i, v in zip(ids, x)]
    return spark.createDataFrame(rows, SCHEMA)


def plain(ids, x, every, nearest):
    """{query: [(vec_id, score)]} by comparing all vectors."""
    ids, x = np.array(ids), np.array(x, np.float32).astype(np.float64)
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        score = (x * x[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:nearest]
        out[ids[i]] = [(ids[j], score[j]) for j in order]
    return out


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def test_recall_across_many_blocks(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 24))
    x = centres[rng.integers(0, 40, 3000)] + 0.6 * rng.standard_normal((3000, 24))
    x *= rng.lognormal(0, 0.3, (3000, 1))
    ids = list(range(3000))
    got = answers(nearest_vectors(table(spark, ids, x), F.col("vec_id") % 20 == 0, nearest=10, width=24, block_size=400))
    want = plain(ids, x, 20, 10)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    exact = {q: dict(plain(ids, x, 20, 3000)[q]) for q in list(want)[:5]}
    assert all(s == pytest.approx(exact[q][v], rel=1e-12) for q in exact for v, s in got[q])
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits / (10 * len(want)) > 0.9


def test_copies_and_vectors_that_take_no_part(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((60, 4)).round(1).tolist()
    x[10:40] = [x[10]] * 30
    odd = [None, [0, 0, 0, 0], [1, None, 0, 0], [float("nan"), 1, 1, 1], [float("inf"), 1, 1, 1]]
    docs = table(spark, [*range(60), *range(100, 105)], x + odd)
    got = answers(nearest_vectors(docs, F.col("vec_id") % 5 == 0, nearest=8))
    want = plain(range(60), x, 5, 8)
    assert {q: [v for v, _ in r] for q, r in got.items()} == {q: [v for v, _ in r] for q, r in want.items()}


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_small_tables_return_all_candidates(spark, rows):
    x = np.eye(4)[:rows] + 0.5
    got = answers(nearest_vectors(table(spark, range(rows), x), F.lit(True)))
    assert {q: len(r) for q, r in got.items()} == ({} if rows < 2 else {i: rows - 1 for i in range(rows)})


def test_best_keeps_the_older_of_a_repeated_pair():
    owner, other = np.array([0, 0, 0, 1, 0]), np.array([5, 5, 6, 5, 7])
    kept = best(owner, other, np.array([1.0, 1.0, 2.0, 0.5, 0.1]), np.array([0, 2, 0, 0, 0]), 2)
    assert kept.tolist() == [2, 1, 3]
