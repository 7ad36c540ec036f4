"""Align the tokens that two tokenizers give for the same texts, and weigh the links between them.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, the text is cut into
groups, and every token of the first vocabulary is linked with every token of the second in its
group.  Groups are found by pointer jumping: each token points to the overlapping token that reaches
farthest to the right, pointers are followed by doubling, and all tokens of a group arrive at the
same last token.  A link between two ids is as strong as the number of documents that hold it.

Texts are tokenised once.  Each task packs its documents into blocks, which list every id pair once
and say how often each document holds it.  Only these lists are shuffled: pairs are counted over the
corpus after a partial sum, and the counts go back to their blocks.  A common pair therefore has one
row a block, not one a document, and no task or driver sees all pairs.  Blocks are saved a few to a
file, because Parquet files are written and read many rows at a time, however large the rows are.

A text that is NULL or empty, or whose tokens of one side don't add up to a space and the text (a
tokenizer may normalise), has no tokens.  Special strings inside texts are ordinary text.  Repeated
rows count as documents of their own.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import PieceTable, text_parts, vocabulary_path
from panelkit.sources import read_table, run_dir, write_table

OTHER_VOCABULARY = "piece_bpe_32k.model"
BYTES_AT_ONCE = 1 << 18
LINKS_IN_BLOCK = 1 << 19
PAIRS_AT_ONCE = 1 << 22
BLOCKS_IN_FILE = 4


class TokenPair:
    """Encodes texts with a byte-level vocabulary and with a sentencepiece model."""

    def __init__(self, path: str, other: str):
        import sentencepiece

        self.table = PieceTable(path)
        self.table.special = []  # their strings are ordinary text here
        vocab = self.table.library.get_vocab(with_added_tokens=True)
        self.size = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in vocab.items():
            self.size[i] = len(token)  # one character stands for each byte
        self.model = sentencepiece.SentencePieceProcessor(model_file=other)
        pieces = range(self.model.get_piece_size())
        self.other_bytes = [self._bytes(i) for i in pieces]
        self.other_size = np.array([len(b) for b in self.other_bytes])
        # The four ways a token can end in a written group list.
        self.written = [f"{i}{mark}" for ids, marks in ((range(len(self.size)), ",|"), (pieces, ",;")) for mark in marks for i in ids]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both token sequences of each text; both are empty if one does not spell the text."""
        spaced = [" " + t if t else "" for t in texts]
        ours, theirs = list(self.table.encode(spaced)), self.model.encode(texts, num_threads=1)
        none = np.zeros(0, np.int64)
        for i, (text, ids) in enumerate(zip(spaced, theirs)):
            raw = text.encode()
            same = raw and b"".join(map(self.other_bytes.__getitem__, ids)) == raw and self.size[ours[i]].sum() == len(raw)
            ours[i], theirs[i] = (ours[i].astype(np.int64), np.array(ids, np.int64)) if same else (none, none)
        return ours, theirs


@lru_cache(maxsize=1)
def token_pair(path: str, other: str) -> TokenPair:
    """The tokenizers of this worker process, kept from task to task."""
    return TokenPair(path, other)


def last_tokens(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For each token of both sides (``a`` first) the last token of its group, which is one of ``b``.
    The arguments are the bytes at which tokens end, and end at the same byte."""
    own = len(a_end) + np.arange(len(b_end))
    over = np.searchsorted(a_end, b_end)
    to = np.concatenate([len(a_end) + np.searchsorted(b_end, a_end), np.where(a_end[over] > b_end, over, own)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to
        to = further


def _tally(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group and how often each occurs."""
    key, number = np.unique(group * size + ids, return_counts=True)
    return key // size, key % size, number


def _summed(key: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(number[order], first) if len(first) else number[:0]


def linked_pairs(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, doc: np.ndarray, sizes: tuple[int, int], at_once: int = PAIRS_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """Each document's linked id pairs, as (document * size_a + a) * size_b + b in order, with the
    number of token pairs behind each.  ``doc`` is the document of each group."""
    at_a, a, count_a = _tally(group_a, a, sizes[0])
    at_b, b, count_b = _tally(group_b, b, sizes[1])
    start = np.searchsorted(at_b, np.arange(len(doc) + 1))
    width = np.diff(start)[at_a]
    upto = np.cumsum(width)
    keys, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(a):
        before = upto[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(upto, before + at_once, "right")))
        row = np.repeat(np.arange(at, stop), width[at:stop])
        partner = start[at_a[row]] + np.arange(len(row)) - (upto - width)[row] + before
        found = _summed((doc[at_a[row]] * sizes[0] + a[row]) * sizes[1] + b[partner], count_a[row] * count_b[partner])
        keys.append(found[0])
        numbers.append(found[1])
        at = stop
    return _summed(np.concatenate(keys), np.concatenate(numbers))


def _aligned(tokens: TokenPair, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Per text its numbers of tokens, groups and links and its written groups; then all linked pairs."""
    ours, theirs = tokens.encode(texts)
    n_a, n_b = (np.fromiter(map(len, side), np.int64, len(texts)) for side in (ours, theirs))
    a, b = np.concatenate(ours), np.concatenate(theirs)
    last = last_tokens(np.cumsum(tokens.size[a]), np.cumsum(tokens.other_size[b])) - len(a)
    ends = last[len(a) :] == np.arange(len(b))
    group = np.cumsum(ends) - ends
    group_a, group_b = group[last[: len(a)]], group
    doc = np.repeat(np.arange(len(texts)), n_b)[ends]
    in_a, in_b = np.bincount(group_a, minlength=len(doc)), np.bincount(group_b, minlength=len(doc))
    n_groups = np.bincount(doc, minlength=len(texts))
    upto = np.concatenate([[0], np.cumsum(in_a * in_b)])
    n_links = np.diff(upto[np.concatenate([[0], np.cumsum(n_groups)])])

    # Groups are written in order: the ids of a, a bar, the ids of b, a semicolon.
    written = np.empty(len(a) + len(b), np.int64)
    ends_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
    before_b = np.cumsum(in_b) - in_b
    written[np.arange(len(a)) + before_b[group_a]] = a + ends_a * len(tokens.size)
    written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + ends * len(tokens.other_size) + 2 * len(tokens.size)
    words = list(map(tokens.written.__getitem__, written.tolist()))
    edge = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    groups = ["".join(words[s:e])[:-1] for s, e in zip(edge[:-1], edge[1:])]

    key, number = linked_pairs(group_a, a, group_b, b, doc, (len(tokens.size), len(tokens.other_size)))
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": groups}, key, number


def _block(docs: list[pa.Table], pairs: list[np.ndarray], numbers: list[np.ndarray], sizes: tuple[int, int]) -> pa.RecordBatch:
    """One row that holds the documents, their distinct pairs, and each document's pairs by number."""
    table = pa.concat_tables(docs).combine_chunks()
    pair, place, in_docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)

    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    rows = pa.StructArray.from_arrays([c.chunk(0) if c.num_chunks else pa.nulls(0, c.type) for c in table.columns], table.column_names)
    listed = pa.StructArray.from_arrays([pa.array(pair // sizes[1], pa.int32()), pa.array(pair % sizes[1], pa.int32()), pa.array(in_docs)], ["a", "b", "docs"])
    return pa.record_batch([one(rows), one(listed), one(pa.array(place.ravel(), pa.int32())), one(pa.array(np.concatenate(numbers)))], ["rows", "pairs", "place", "number"])


def _blocks(docs: DataFrame, path: str, other: str, links_in_block: int) -> DataFrame:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(path, other)
        sizes = len(tokens.size), len(tokens.other_size)
        held, pairs, numbers = [], [], []
        for batch in batches:
            for part, texts in text_parts(batch, size=BYTES_AT_ONCE):
                columns, key, number = _aligned(tokens, texts)
                owner = key // (sizes[0] * sizes[1])
                columns = {"doc_id": part.column("doc_id"), **columns, "n_pairs": np.bincount(owner, minlength=len(texts))}
                held.append(pa.table(columns))
                pairs.append(key % (sizes[0] * sizes[1]))
                numbers.append(number)
                if sum(map(len, pairs)) >= links_in_block:
                    yield _block(held, pairs, numbers, sizes)
                    held, pairs, numbers = [], [], []
        if held:
            yield _block(held, pairs, numbers, sizes)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    row = f"struct<doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, n_pairs long>"
    return rows.mapInArrow(packed, f"rows array<{row}>, pairs array<struct<a int, b int, docs long>>, place array<int>, number array<long>")


def _weighed(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with the strength of their links."""
    place, times = (blocks.column(c).combine_chunks().flatten().to_numpy() for c in ("place", "number"))
    rows = pa.Table.from_struct_array(blocks.column("rows").combine_chunks().flatten())
    docs, best = np.zeros((2, len(counts)), np.int64)
    at = counts.column("at").to_numpy()
    docs[at] = counts.column("n").to_numpy()
    best[at] = counts.column("best").to_numpy()
    edge = np.concatenate([[0], np.cumsum(rows.column("n_pairs").to_numpy())])
    for name, weight in (("n_best", best), ("count_sum", docs)):
        upto = np.concatenate([[0], np.cumsum(weight[place] * times)])
        rows = rows.append_column(name, pa.array(np.diff(upto[edge])))
    return rows.drop_columns(["n_pairs"])


def align_tokens(
    docs: DataFrame, path: str, other: str, keep: Callable[[Column], Column] = lambda groups: groups, links_in_block: int = LINKS_IN_BLOCK
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``
    (links that are the strongest of their first id in the corpus, ties included), ``count_sum`` (the
    strengths of all links) and ``groups``.

    ``groups`` writes the ids of each group as ``a1,a2|b1;a3|b2,b3``.  It is several times as long as the
    text; ``keep`` says what is kept of it, such as a digest."""
    spark = docs.sparkSession
    saved = run_dir(spark, "aligned")
    rows = F.transform("rows", lambda r: r.withField("groups", keep(r["groups"])))
    write_table(_blocks(docs, path, other, links_in_block).withColumn("rows", rows).withColumn("block", F.monotonically_increasing_id()), saved, rows_in_file=BLOCKS_IN_FILE)
    blocks = spark.read.parquet(saved)

    counts = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("docs").alias("n"))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    strength = counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    listed = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.a", "pair.b")
    found = listed.join(strength, ["a", "b"]).select("block", "at", "n", "best")

    row = blocks.schema["rows"].dataType.elementType
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in row if f.name != "n_pairs")
    own = spark.read.parquet(saved).select("block", "rows", "place", "number")
    weighed = own.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_weighed, f"{fields}, n_best long, count_sum long")
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def run_align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's alignment between the byte-level and the sentencepiece vocabulary, with a
    digest of its groups."""

    def digest(groups: Column) -> Column:
        return F.when(groups == "", groups).otherwise(F.sha2(groups, 256))

    found = align_tokens(read_table(spark, root, "documents"), vocabulary_path(), vocabulary_path(OTHER_VOCABULARY), digest)
    return found.withColumnRenamed("groups", "groups_sha256")
