"""Pack tokenised documents into training sequences of a fixed length.

A document is its token ids and one closing id.  Only a document longer than a sequence is
cut: its last pieces fill whole sequences and its first piece takes the remainder.

Pieces are dealt at random into groups of about ``group_size``, and each group is packed by
local search.  Starting from a best-fit packing, the search takes the emptiest sequence and
moves its pieces into fuller ones, exchanges one of its pieces for a smaller one, or two for
one.  Each step raises the sum of squared fills, and so drains the sequence until it is gone.
A group ends when it has as few sequences as its tokens allow, or when no step is left.
A group wastes less than a sequence or two however many groups there are, so the share that
is wasted does not grow with the corpus.

NULL and empty texts are documents of the closing id alone.  Repeated rows are packed one by
one.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import piece_table, text_parts, vocabulary_path
from panelkit.sources import cut_lineage, read_table

SEQUENCE = 2048
CLOSING_ID = 0
GROUP_SIZE = 16_384


def best_fit(sizes: np.ndarray, limit: int) -> np.ndarray:
    """A sequence number for each piece: longest first, each where it leaves least room."""
    where = np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    opened = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, where[i] = room.pop(at)
        else:
            left, where[i] = limit, opened
            opened += 1
        if left > size:
            insort(room, (left - size, int(where[i])))
    return where


def _step(sizes: np.ndarray, where: np.ndarray, fill: np.ndarray, low: int, limit: int) -> bool:
    """Take tokens out of sequence ``low`` by one move or exchange; False if none is left."""
    own = np.flatnonzero(where == low)
    own = own[np.argsort(sizes[own], kind="stable")]
    room = limit - fill
    room[(fill < fill[low]) | (fill == 0)] = 0
    room[low] = 0
    for i in own[::-1]:
        fits = np.flatnonzero(room >= sizes[i])
        if len(fits):
            to = fits[np.argmin(room[fits])]
            where[i] = to
            fill[to] += sizes[i]
            fill[low] -= sizes[i]
            return True
    best, chosen = 0, None
    space = room[where]
    for given in [*([i] for i in own), *(list(pair) for pair in zip(own[:-1], own[1:]))]:
        gain = sizes[given].sum() - sizes
        gain[gain > space] = 0
        taken = int(np.argmax(gain))
        if gain[taken] > best:
            best, chosen = gain[taken], (given, taken)
    if chosen is None:
        return False
    given, taken = chosen
    to = where[taken]
    where[given], where[taken] = to, low
    fill[to] += best
    fill[low] -= best
    return True


def pack(sizes: np.ndarray, limit: int) -> np.ndarray:
    """A sequence number for each piece, found by local search from a best-fit packing."""
    where = best_fit(sizes, limit)
    fill = np.bincount(where, weights=sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // limit)
    stuck = np.zeros(len(fill), bool)
    while np.count_nonzero(fill) > fewest:
        able = np.flatnonzero((fill > 0) & (fill < limit) & ~stuck)
        if not len(able):
            break
        low = int(able[np.argmin(fill[able])])
        before = fill[low]
        while fill[low] and _step(sizes, where, fill, low, limit):
            pass
        if 0 < fill[low] < before:  # what fits into its new room gets another try
            stuck[fill <= limit - fill[low]] = False
        stuck[low] = fill[low] > 0
    return where


def cut_documents(docs: DataFrame, path: str, limit: int, closing_id: int = CLOSING_ID) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length and ids_crc32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in batches:
            for part, texts in text_parts(batch):
                rows = []
                for row, ids in enumerate(table.encode(texts)):
                    data = np.append(ids, np.uint32(closing_id)).astype("<u4")
                    start, piece = 0, 0
                    end = len(data) % limit or limit
                    while start < len(data):
                        rows.append((row, piece, start, end - start, zlib.crc32(data[start:end])))
                        start, piece, end = end, piece + 1, end + limit
                row, piece, start, length, crc = (np.array(x) for x in zip(*rows))
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(row)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(length, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, path: str, limit: int = SEQUENCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    pieces = cut_lineage(cut_documents(docs, path, limit))
    groups = max(1, round(pieces.count() / group_size))

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        length = group["length"].to_numpy()
        where = pack(length, limit)
        order = np.argsort(where, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        opens = np.append(True, np.diff(where[order]) > 0)
        offset = np.empty(len(where), np.int64)
        offset[order] = before - before[opens][np.cumsum(opens) - 1]
        group = group.append_column("sequence_id", pa.array(group["part"].to_numpy() * (1 << 32) + where))
        return group.append_column("offset", pa.array(offset)).drop_columns(["part", "row"])

    # The saved pieces keep their places, so the row numbers are the same when a task runs again.
    dealt = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("part").applyInArrow(packed, f"{schema}, sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary_path())
