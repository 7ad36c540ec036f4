"""Approximate nearest neighbours by inner product, through NN-descent.

A neighbour of a neighbour is likely a neighbour.  Every vector keeps a list of its best ``width``
neighbours, and each round joins the vectors with their neighbours' lists: the neighbours of each
vector are compared with each other, and whoever meets a better one takes it in.  Only pairs with a
link that is new since the last round are compared.  The graph starts with the best vectors of the
same block, where blocks of a bounded size come from random directions; a second set of blocks ties
the first ones together.  A query then walks the graph greedily: it looks up the lists of the best
vectors it knows until they hold nothing better, and its finds are scored again on the original
vectors.

Rounds are joins between blocks and the distinct vectors that they need, in half precision, so a
vector is sent once to a block, however many lists name it.  Lists are written to the shared folder
after each round.

Vectors that are NULL or zero, or hold a NULL or non-finite component, take no part.  Equal vectors
are one node of the graph, and every row of them is found; of rows with equal scores the smaller id
comes first.  Repeated ids are rows of their own.  With fewer candidates than asked for, all are
returned.  An empty table gives no rows.  All vectors must have the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources import read_table, run_dir, write_table

NEAREST = 20
WIDTH = 48
SAMPLE = 16
BLOCK = 32_768
ROUNDS = 4
HOPS = 2
SETTLED = 0.01
DIRECTIONS = 12
FITTED_ON = 4096
NODE_BITS = 24
CENTRES_AT_ONCE = 256
HOME = f"shiftright(node, {NODE_BITS})"
LISTS = "near array<long>, score array<float>, age array<tinyint>"
WAITING, CHOSEN, OLD = 0, 1, 2


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of equally long lists or binaries as a matrix."""
    if pa.types.is_list(column.type):
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _flat(table: pa.Table, names: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row number of every element of list columns, and the elements."""
    lists = [table.column(name).combine_chunks() for name in names]
    return np.repeat(np.arange(len(table)), lists[0].value_lengths().to_numpy()), [c.flatten().to_numpy() for c in lists]


def _lists(row: np.ndarray, rows: int, values: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """List columns from elements in the order of their rows."""
    edge = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
    return {name: pa.ListArray.from_arrays(edge, pa.array(v)) for name, v in values.items()}


def best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, age: np.ndarray, width: int) -> np.ndarray:
    """Places of each owner's ``width`` best others, best first; of a repeated pair the oldest counts."""
    order = np.lexsort((-age, other, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (other[order][1:] == other[order][:-1])
    order = order[np.append(True, ~same)[: len(order)]]
    order = order[np.lexsort((other[order], -score[order], owner[order]))]
    whose = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(whose, whose) < width]


def _chosen(row: np.ndarray, age: np.ndarray, sample: int, rng: np.random.Generator) -> np.ndarray:
    """``age`` with at most ``sample`` waiting links of each row chosen for the next round."""
    waiting = np.flatnonzero(age == WAITING)
    order = waiting[np.lexsort((rng.random(len(waiting)), row[waiting]))]
    whose = row[order]
    age = age.copy()
    age[order[np.arange(len(order)) - np.searchsorted(whose, whose) < sample]] = CHOSEN
    return age


def _padded(centre: np.ndarray, member: np.ndarray, centres: int, sample: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``sample`` random members of each centre as a matrix, -1 where there are fewer."""
    order = np.lexsort((rng.random(len(centre)), centre))
    centre, member = centre[order], member[order]
    place = np.arange(len(centre)) - np.searchsorted(centre, centre)
    out = np.full((centres, sample), -1)
    out[centre[place < sample], place[place < sample]] = member[place < sample]
    return out


def local_join(x: np.ndarray, worst: np.ndarray, fresh: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the members of each row with each other, new ones with all: (vector, other, score)
    wherever the score beats the vector's ``worst``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    for at in range(0, len(fresh), CENTRES_AT_ONCE):
        a = fresh[at : at + CENTRES_AT_ONCE]
        b = np.concatenate([a, old[at : at + CENTRES_AT_ONCE]], axis=1)
        score = x[a] @ x[b].transpose(0, 2, 1)
        left, right = np.broadcast_to(a[:, :, None], score.shape), np.broadcast_to(b[:, None, :], score.shape)
        real = (left >= 0) & (right >= 0) & (left != right)
        for to, other in ((left, right), (right, left)):
            better = real & (score > worst[to])
            found.append((to[better], other[better], score[better]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _distinct(vectors: DataFrame, copies: int) -> DataFrame:
    """Each different vector with its ``copies`` smallest ids."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", F.expr("transform(embedding, x -> float(x) + float(0))").alias("embedding"))
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return rows.withColumn("n", first).where(F.col("n") <= copies).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _placed(distinct: DataFrame, block_size: int) -> DataFrame:
    """The nodes of the graph: node, embedding, ids, ``vec`` in half precision, and two block numbers.
    A node's number holds its first block."""
    from pyspark.ml.feature import Bucketizer

    fitted = distinct.orderBy(F.xxhash64("embedding")).limit(FITTED_ON).select("embedding").toArrow()
    if not len(fitted):
        return distinct.selectExpr("0L AS node", "embedding", "ids", "binary('') AS vec", "0L AS block")
    sample = _matrix(fitted.column("embedding"), np.float32).astype(np.float64)
    planes = np.random.default_rng(1).standard_normal((sample.shape[1], 2 * DIRECTIONS))
    middle = np.median(sample @ planes, axis=0)
    weight = 0.5 ** np.arange(1, DIRECTIONS + 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(pa.chunked_array([batch.column("embedding")]), np.float32)
            side = x @ planes - middle
            value = [(side[:, s] > 0) @ weight + np.arctan(side[:, s][:, 0]) * weight[-1] / 4 for s in (slice(0, DIRECTIONS), slice(DIRECTIONS, None))]
            half = (x / np.abs(x).max(axis=1, keepdims=True)).astype(np.float16)
            scaled = np.concatenate([np.abs(x).max(axis=1, keepdims=True).astype(np.float32).view(np.float16), half], axis=1)
            yield pa.record_batch([*batch.columns, pa.array([r.tobytes() for r in scaled], pa.binary()), *map(pa.array, value)], [*batch.schema.names, "vec", "v0", "v1"])

    kind = distinct.schema["ids"].dataType.simpleString()
    valued = distinct.mapInArrow(project, f"embedding array<float>, ids {kind}, vec binary, v0 double, v1 double")
    parts = -(-distinct.count() // block_size)
    cuts = valued.approxQuantile(["v0", "v1"], [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [[], []]
    # Values stay below 2, so the last block is empty; a bucketizer needs at least two.
    splits = [[-float("inf"), *np.unique(c).tolist(), 2.0, float("inf")] for c in cuts]
    blocks = Bucketizer(splitsArray=splits, inputCols=["v0", "v1"], outputCols=["b0", "b1"]).transform(valued)
    rank = F.row_number().over(Window.partitionBy("b0").orderBy(F.col("ids")[0], "v0"))
    node = F.shiftleft(F.col("b0").cast("long"), NODE_BITS) + rank
    return blocks.select(node.alias("node"), "embedding", "ids", "vec", F.col("b1").cast("long").alias("block"))


def _decoded(column: pa.ChunkedArray) -> np.ndarray:
    raw = _matrix(column, np.float16)
    return raw[:, 2:].astype(np.float32) * np.ascontiguousarray(raw[:, :2]).view(np.float32)


def _within_blocks(nodes: DataFrame, block: Column, width: int) -> DataFrame:
    """Every node's best others of its block."""

    def start(table: pa.Table) -> pa.Table:
        node, x = table.column("node").to_numpy(), _decoded(table.column("vec"))
        k = min(width, len(node) - 1)
        near, score = np.zeros((len(node), k), np.int64), np.zeros((len(node), k), np.float32)
        for at in range(0, len(node), CENTRES_AT_ONCE):
            rows = np.arange(at, min(at + CENTRES_AT_ONCE, len(node)))
            found = x[rows] @ x.T
            found[np.arange(len(rows)), rows] = -np.inf
            top = np.argpartition(-found, max(0, k - 1), axis=1)[:, :k]
            near[rows], score[rows] = node[top], np.take_along_axis(found, top, axis=1)
        row = np.repeat(np.arange(len(node)), k)
        return pa.table({"node": node, **_lists(row, len(node), {"near": near.ravel(), "score": score.ravel()})})

    return nodes.select("node", "vec", block.alias("b")).groupBy("b").applyInArrow(start, "node long, near array<long>, score array<float>")


def _merged(lists: DataFrame, found: DataFrame, width: int, sample: int, seed: int) -> DataFrame:
    """The lists with what was found taken in, and links chosen for the next round."""

    def merge(old: pa.Table, new: pa.Table) -> pa.Table:
        node, vec = old.column("node").to_numpy(), old.column("vec")
        row, (near, score, age) = _flat(old, ["near", "score", "age"])
        other, (near2, score2) = _flat(new, ["near", "score"])
        by = np.argsort(node)
        row = np.concatenate([row, by[np.searchsorted(node, new.column("node").to_numpy(), sorter=by)][other]])
        near, score = np.concatenate([near, near2]), np.concatenate([score, score2])
        age = np.concatenate([np.where(age == CHOSEN, OLD, age), np.full(len(near2), WAITING)]).astype(np.int8)
        kept = best(row, near, score, age, width)
        age = _chosen(row[kept], age[kept], sample, np.random.default_rng(seed))
        return pa.table({"node": node, "vec": vec, **_lists(row[kept], len(node), {"near": near[kept], "score": score[kept], "age": age})})

    home = F.expr(HOME)
    return lists.groupBy(home).cogroup(found.groupBy(home)).applyInArrow(merge, f"node long, vec binary, {LISTS}")


def _round(lists: DataFrame, width: int, sample: int, seed: int) -> DataFrame:
    """Better neighbours found among the neighbours of each node: node, near, score."""

    def join(own: pa.Table, members: pa.Table) -> pa.Table:
        rng = np.random.default_rng(seed)
        ids = members.column("node").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], _decoded(members.column("vec"))[order]
        worst = members.column("worst").to_numpy()[order]
        node = own.column("node").to_numpy()
        row, (near, age) = _flat(own, ["near", "age"])
        member, self_ = np.searchsorted(ids, near), np.searchsorted(ids, node)
        row_of = np.full(len(ids), -1)
        row_of[self_] = np.arange(len(node))
        sides = []
        for links in (age == CHOSEN, age == OLD):
            back = links & (row_of[member] >= 0)
            sides.append(_padded(row[links], member[links], len(node), sample, rng))
            sides.append(_padded(row_of[member[back]], self_[row[back]], len(node), sample, rng))
        to, other, score = local_join(x, worst, np.concatenate(sides[:2], axis=1), np.concatenate(sides[2:], axis=1))
        kept = best(to, other, score, np.zeros(len(to), np.int8), width // 2)
        targets, row = np.unique(to[kept], return_inverse=True)
        return pa.table({"node": ids[targets], **_lists(row, len(targets), {"near": ids[other[kept]], "score": score[kept]})})

    home = F.expr(HOME).alias("home")
    wanted = lists.select(home, F.explode(F.concat("near", F.array("node"))).alias("node")).distinct()
    worst = F.when(F.size("score") >= width, F.array_min("score")).otherwise(F.lit(float("-inf"))).cast("float")
    members = wanted.join(lists.select("node", "vec", worst.alias("worst")), "node")
    return lists.select(home, "node", "near", "age").groupBy("home").cogroup(members.groupBy("home")).applyInArrow(join, "node long, near array<long>, score array<float>")


def neighbour_graph(nodes: DataFrame, width: int = WIDTH, sample: int = SAMPLE, rounds: int = ROUNDS) -> DataFrame:
    """Every node's ``near`` nodes with their scores, refined until few links change."""
    first = _within_blocks(nodes, F.expr(HOME), width).withColumn("age", F.expr("transform(near, x -> tinyint(0))"))
    lists = nodes.select("node", "vec").join(first, "node")
    found = _within_blocks(nodes, F.col("block"), width)
    total = None
    for number in range(rounds + 1):
        lists = _saved(_merged(lists, found, width, sample, number), "neighbours")
        fresh = F.size(F.filter("age", lambda a: a != OLD))
        links, new = lists.agg(F.sum(F.size("near")), F.sum(fresh)).first()
        if number == rounds or not links or (number and new <= SETTLED * links):
            break
        found = _round(lists, width, sample, number)
    return lists


def _hop(beams: DataFrame, lists: DataFrame, width: int) -> DataFrame:
    """Queries' beams after a look at the lists of the nodes in them that were not looked at yet."""
    home = F.expr(HOME).alias("home")
    unseen = F.expr("filter(near, (n, i) -> age[i] != 2)")
    fields = f"node long, vec binary, {LISTS}"
    wanted = beams.select(home, F.explode(unseen).alias("node")).distinct()
    nearby = wanted.join(lists.select("node", "near"), "node")
    further = nearby.select("home", F.explode("near").alias("node")).distinct().join(lists.select("node", "vec"), "node")
    reached = nearby.select("home", "node", F.lit(None).cast("binary").alias("vec"), "near")
    seen = reached.unionByName(further.select("home", "node", "vec", F.array().cast("array<long>").alias("near")))

    def look(own: pa.Table, seen: pa.Table) -> pa.Table:
        is_list = seen.column("vec").is_null().to_numpy()
        lists, vectors = seen.filter(pa.array(is_list)), seen.filter(pa.array(~is_list))
        ids = vectors.column("node").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], _decoded(vectors.column("vec"))[order] if len(ids) else None
        listed = dict(zip(lists.column("node").to_pylist(), lists.column("near").to_pylist()))
        node, q = own.column("node").to_numpy(), _decoded(own.column("vec"))
        edge, (near, score, age) = _flat(own, ["near", "score", "age"])
        rows = [(edge, near, score, np.full(len(age), OLD, np.int8))]
        for i in range(len(node)):
            mine = (edge == i) if len(node) < 2 else slice(*np.searchsorted(edge, [i, i + 1]))
            new = [n for m, a in zip(near[mine].tolist(), age[mine].tolist()) if a != OLD for n in listed.get(m, ())]
            new = np.setdiff1d(np.array(new, np.int64), np.append(near[mine], node[i]))
            if len(new):
                rows.append((np.full(len(new), i), new, x[np.searchsorted(ids, new)] @ q[i], np.zeros(len(new), np.int8)))
        row, near, score, age = (np.concatenate(c) for c in zip(*rows))
        kept = best(row, near, score, age, width)
        return pa.table({"node": node, "vec": own.column("vec"), **_lists(row[kept], len(node), {"near": near[kept], "score": score[kept].astype(np.float32), "age": age[kept]})})

    own = beams.select(home, "node", "vec", "near", "score", "age")
    return own.groupBy("home").cogroup(seen.groupBy("home")).applyInArrow(look, fields)


def _exact(beams: DataFrame, nodes: DataFrame, nearest: int) -> DataFrame:
    """Each query node's best ``nearest`` nodes and itself, scored in double precision: query, node, score."""
    home = F.expr(HOME).alias("home")
    own = beams.select(home, "node", "near")
    wanted = beams.select(home, F.explode(F.concat("near", F.array("node"))).alias("node")).distinct()

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        ids = found.column("node").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], _matrix(found.column("embedding"), np.float32)[order].astype(np.float64)
        row, (near,) = _flat(own, ["near"])
        node = own.column("node").to_numpy()
        row, near = np.concatenate([row, np.arange(len(node))]), np.concatenate([near, node])
        value = np.empty(len(row))
        for at in range(0, len(row), 1 << 16):
            s = slice(at, at + (1 << 16))
            value[s] = (x[np.searchsorted(ids, node[row[s]])] * x[np.searchsorted(ids, near[s])]).sum(axis=1)
        # The node itself stays, whatever its score: its copies are candidates.
        kept = best(row, near, value, np.zeros(len(row), np.int8), nearest + 1)
        kept = np.union1d(kept, np.flatnonzero(near == node[row]))
        return pa.table({"query": node[row[kept]], "node": near[kept], "score": value[kept]})

    members = wanted.join(nodes.select("node", "embedding"), "node")
    return own.groupBy("home").cogroup(members.groupBy("home")).applyInArrow(score, "query long, node long, score double")


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int = NEAREST, width: int = WIDTH, block_size: int = BLOCK) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that meets ``queries`` its ``nearest`` other rows:
    query_id, rank from 1, vec_id, score."""
    distinct = _saved(_distinct(vectors, nearest + 1), "vectors")
    nodes = _saved(_placed(distinct, block_size), "nodes")
    lists = neighbour_graph(nodes, width)

    asked = vectors.where(queries).select(F.col("vec_id").alias("query_id"), F.expr("transform(embedding, x -> float(x) + float(0))").alias("embedding"))
    asked = _saved(asked.join(nodes.select("node", "embedding"), "embedding").select("query_id", F.col("node").alias("query")), "queries")
    beams = lists.join(asked.select(F.col("query").alias("node")).distinct(), "node", "left_semi")
    beams = beams.withColumn("age", F.expr("transform(age, x -> tinyint(0))"))
    for _ in range(HOPS):
        beams = _hop(beams, lists, width)
    found = _exact(_saved(beams, "beams"), nodes, nearest).join(nodes.select("node", "ids"), "node")
    rows = found.select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    top = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= nearest + 1)
    top = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("top"))
    others = F.slice(F.filter("top", lambda t: t["vec_id"] != F.col("query_id")), 1, nearest)
    answers = asked.join(top, "query").select("query_id", F.posexplode(others).alias("rank", "t"))
    return answers.select("query_id", (F.col("rank") + 1).alias("rank"), "t.vec_id", "t.score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
