"""Groups of texts whose word-shingle sets are nearly equal (Jaccard similarity join).

Texts with equal sets are one node.  Nodes that may be similar are brought together by
MinHash bands, chosen so that a pair at the threshold shares no band with a probability
below one in a million; chains of shared bands form blocks.  Inside a block the exact join
runs over a signature tree: each tree node holds the OR of its sets' token bitmaps and the
range of their sizes, and a traversal of node pairs drops every pair whose largest possible
overlap is too small, or whose sets are all linked already.  What remains is compared
exactly.

A block of more than ``block_size`` sets is dealt over several tasks.  Its parts share a few
pivot sets, which join the parts' groups; the sets that are still outside the block's main
group are then compared with every part.  So no task holds an unbounded block, and no link
between different groups is lost.

Texts without words have no shingles and are linked with nothing.  NULL counts as empty.
Repeated rows have equal sets and so belong to one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.exact_dedup import text_digest
from panelkit.llm.shingles import mixed, shingle_sets
from panelkit.llm.tokens import text_parts
from panelkit.operators.graph import bipartite_components
from panelkit.sources import cut_lineage, read_table

HASHES = 144
MISS = 1e-6
BLOCK_SIZE = 4096
PIVOTS = 8
LEAF = 16
FANOUT = 4
BITS = 4096


def band_rows(percent: int) -> int:
    """Hashes in a band: as many as keep the chance to miss a pair at the threshold under MISS."""
    fits = [r for r in range(1, 13) if HASHES % r == 0 and (1 - (percent / 100) ** r) ** (HASHES // r) < MISS]
    return max(fits, default=1)


def bands(tokens: np.ndarray, rows: int) -> np.ndarray:
    """The band keys of one set."""
    seeds = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(tokens), 2048):
        np.minimum(least, (tokens[at : at + 2048, None] * seeds).min(axis=0), out=least)
    key = np.arange(HASHES // rows, dtype=np.uint64)
    for column in least.reshape(-1, rows).T:
        key = mixed(key * np.uint64(3) + column)
    return key.view(np.int64)


def _enough(overlap, sizes, percent: int):
    """Whether sets with this overlap and this sum of sizes reach the threshold."""
    return 100 * overlap >= percent * (sizes - overlap)


class SignatureTree:
    """Ranges of sets, each with the OR of the token bitmaps, the size range and the most
    tokens that any of its sets hides behind a shared bit."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.edge = np.concatenate([[0], np.cumsum(self.size)])
        values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.tokens, self.marked = tokens, np.zeros(len(values), np.int64)
        self.level = [[self._leaf(at, min(at + LEAF, len(sets))) for at in range(0, len(sets), LEAF)]]
        while len(self.level[-1]) > 1:
            below = self.level[-1]
            self.level.append([self._parent(below[at : at + FANOUT]) for at in range(0, len(below), FANOUT)])
        self.root = self.level[-1][0]

    def _leaf(self, lo: int, hi: int) -> tuple:
        merged, hidden = 0, 0
        for i in range(lo, hi):
            flags = np.zeros(BITS, bool)
            flags[self.tokens[self.edge[i] : self.edge[i + 1]] % BITS] = True
            bitmap = int.from_bytes(np.packbits(flags).tobytes())
            merged |= bitmap
            hidden = max(hidden, int(self.size[i]) - bitmap.bit_count())
        return lo, hi, merged, int(self.size[lo:hi].min()), int(self.size[lo:hi].max()), hidden, ()

    @staticmethod
    def _parent(nodes: list[tuple]) -> tuple:
        merged = 0
        for node in nodes:
            merged |= node[2]
        return nodes[0][0], nodes[-1][1], merged, min(n[3] for n in nodes), max(n[4] for n in nodes), max(n[5] for n in nodes), tuple(nodes)

    def groups(self, percent: int) -> np.ndarray:
        """A group number for each set; sets linked directly or in a chain share it."""
        group = np.arange(len(self.size))
        stack = [(self.root, self.root)]
        while stack:
            a, b = stack.pop()
            least = a[3] + b[3]
            most = min((a[2] & b[2]).bit_count() + min(a[5], b[5]), a[4], b[4])
            if not _enough(most, least, percent):
                continue
            own = group[a[0] : a[1]]
            if (own == own[0]).all() and (group[b[0] : b[1]] == own[0]).all():
                continue
            if a[6] or b[6]:
                left, right = a[6] or (a,), b[6] or (b,)
                stack += [(x, y) for x in left for y in right if a is not b or x[0] <= y[0]]
            else:
                self._compare(a, b, group, percent)
        return group

    def _compare(self, a: tuple, b: tuple, group: np.ndarray, percent: int) -> None:
        lo, hi = b[0], b[1]
        tokens = self.tokens[self.edge[lo] : self.edge[hi]]
        for i in range(a[0], a[1]):
            if (group[lo:hi] == group[i]).all():
                continue
            mine = self.tokens[self.edge[i] : self.edge[i + 1]]
            self.marked[mine] = 1
            overlap = np.add.reduceat(self.marked[tokens], self.edge[lo:hi] - self.edge[lo])
            self.marked[mine] = 0
            for j in np.flatnonzero(_enough(overlap, self.size[i] + self.size[lo:hi], percent)) + lo:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]


def text_sets(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Per row: doc_id, text_sha256, n_shingles, the set's digest ``node`` and its band keys."""
    rows_in_band = band_rows(percent)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch, size=1_000_000):
                sets = shingle_sets(texts, k)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "text_sha256": part.column("text_sha256"),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "node": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        "bands": pa.array([bands(s, rows_in_band) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_digest("text").alias("text_sha256"), "text")
    return rows.mapInArrow(signed, f"doc_id {kind}, text_sha256 string, n_shingles long, node binary, bands array<long>")


def _linked(parts: DataFrame, k: int, percent: int, rows_in_task: int) -> DataFrame:
    """Exact links inside each (block, part): every node with one node of its group, ``via``.

    ``parts`` has block, part, node and text.  Small parts share a task.
    """
    tasks = max(1, parts.count() // rows_in_task)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in rows.groupby(["block", "part"], sort=False):
            part = part.drop_duplicates("node")
            sets = shingle_sets(part["text"].tolist(), k)
            order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
            group = SignatureTree([sets[i] for i in order]).groups(percent)
            nodes = part["node"].to_numpy()[order]
            out.append(pd.DataFrame({"node": nodes, "via": nodes[group]}))
        return pd.concat(out)

    task = F.pmod(F.xxhash64("block", "part"), F.lit(tasks))
    return parts.withColumn("task", task).groupBy("task").applyInPandas(link, "node binary, via binary")


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per document: doc_id, text_sha256, n_shingles, component_id (the smallest
    doc_id of its group, NULL only if no row of it has one) and stays (true for the one text that stands for the group)."""
    rows = cut_lineage(text_sets(docs, k, percent))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")  # rows without an id come last
    first = F.min(own).alias("first")
    nodes = cut_lineage(rows.where("n_shingles > 0").groupBy("node").agg(first, F.first("bands").alias("bands")))
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    # A band stands for its smallest node, so that nodes with many bands in common have few links.
    shared = keyed.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("via")).where("n > 1").select("band", "via")
    blocks = bipartite_components(keyed.join(shared, "band"), "node", "via").withColumnRenamed("component", "block")

    sizes = cut_lineage(blocks.groupBy("block").agg(F.count("*").alias("size")))
    wanted = blocks.join(sizes, "block").join(nodes.select("node", "first.*"), "node")
    texts = docs.select(F.col("doc_id").alias("id"), text_digest("text").alias("sha"), "text")
    same_row = texts["id"].eqNullSafe(wanted["doc_id"]) & (texts["sha"] == wanted["text_sha256"])
    members = cut_lineage(texts.join(wanted, same_row).select("block", "size", "node", "text"))

    count = F.ceil(F.col("size") / block_size)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("node"), count))
    large = members.where(F.col("size") > block_size)
    chosen = large.groupBy("block", F.pmod(F.xxhash64("node"), F.lit(PIVOTS))).agg(F.min("node").alias("node"))
    pivots = large.join(chosen.select("node"), "node", "left_semi")
    pivots = pivots.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    columns = ["block", "part", "node", "text"]
    links = cut_lineage(_linked(dealt.select(columns).unionByName(pivots.select(columns)), k, percent, block_size))
    groups = cut_lineage(bipartite_components(links, "node", "via"))

    if sizes.where(F.col("size") > block_size).count():
        grouped = large.join(groups, "node")
        main = grouped.groupBy("block", "component").agg(F.count("*").alias("n")).groupBy("block").agg(F.max(F.struct("n", "component")).alias("main"))
        outside = grouped.join(main, "block").where(F.col("component") != F.col("main.component"))
        asked = outside.withColumn("ask", F.pmod(F.xxhash64("node", F.lit(1)), count))
        every = F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
        turns = asked.select("block", "ask").distinct()
        left = asked.withColumn("to", every).select("block", F.struct("ask", "to").alias("part"), "node", "text")
        right = dealt.join(turns, "block").select("block", F.struct("ask", F.col("part").alias("to")).alias("part"), "node", "text")
        as_text = F.to_json("part").alias("part")
        more = _linked(left.unionAll(right).select("block", as_text, "node", "text"), k, percent, block_size)
        groups = cut_lineage(bipartite_components(links.unionAll(more), "node", "via"))

    named = groups.join(nodes.select("node", "first"), "node")
    chosen = named.groupBy("component").agg(F.min("first").alias("chosen"))
    labels = nodes.select("node", "first").join(groups, "node", "left").join(chosen, "component", "left")
    labels = labels.select("node", F.coalesce("chosen", "first").alias("chosen"))
    out = rows.join(labels, "node", "left")
    return out.select(
        "doc_id",
        "text_sha256",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("chosen.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n_shingles") == 0) | own.eqNullSafe(F.col("chosen"))).alias("stays"),
    )


def drop_similar(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, all columns unchanged.  Rows that repeat the
    id and the text of the one that stays are not told apart from it."""
    gone = similar_groups(docs, k, percent).where(~F.col("stays")).select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha")).distinct()
    marked = docs.withColumn("__digest", text_digest("text"))
    return marked.join(gone, marked["doc_id"].eqNullSafe(gone["__id"]) & (marked["__digest"] == gone["__sha"]), "left_anti").drop("__digest")


def run_similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the group they fall into at a similarity of 0.9 on three-word shingles."""
    found = similar_groups(read_table(spark, root, "documents"), k=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "stays")
