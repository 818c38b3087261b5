"""All pairs of vectors whose cosine reaches a threshold, by a dual traversal of cover trees.

On unit vectors a cosine threshold is a distance. The top level deals vectors to
their nearest of a bounded number of centres. Below it, every block of
vectors has nested levels of nodes whose radii halve. Two nodes can hold a close
pair only if their centres are no further apart than both covering radii and the
threshold together; others are dropped with all below them. If even the
furthest members are close enough, all pairs between two nodes link, and they are
counted without being listed. What is left is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import in_tasks, stored
from stratus.llm.vectors import matrix, usable_vectors
from stratus.operators.components import connected_components

BLOCK_ROWS = 8192
MOST_CENTRES = 256
RADII = (0.5, 0.25, 0.125)
SLACK = 1e-6  # distances are rounded; a pair within the slack is compared exactly
CHUNK = 256
PAIR_CHUNK = 1 << 15


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def _cover(x: np.ndarray, above: np.ndarray, r: float) -> np.ndarray:
    """For each vector a centre no more than ``r`` away, itself one of the vectors with the same node ``above``."""
    owner = np.full(len(x), -1)
    for i in range(0, len(x), CHUNK):
        new = i + np.flatnonzero(owner[i:i + CHUNK] < 0)
        if not len(new):
            continue
        near = (_distances(x[new], x[new]) <= r) & (above[new, None] == above[new])
        free, centres = np.ones(len(new), bool), []
        for k in range(len(new)):
            if free[k]:
                centres.append(new[k])
                free &= ~near[k]
        owner[centres] = centres
        rest = i + np.flatnonzero(owner[i:] < 0)
        d = np.where(above[rest, None] == above[centres], _distances(x[rest], x[centres]), np.inf)
        best = np.argmin(d, axis=1)
        held = d[np.arange(len(rest)), best] <= r
        owner[rest[held]] = np.array(centres)[best[held]]
    return owner


def nested_levels(x: np.ndarray) -> np.ndarray:
    """The centre of each vector at each level, levels in rows; the last level is the vectors themselves."""
    levels, above = [], np.zeros(len(x), np.int64)
    for r in RADII:
        above = _cover(x, above, r)
        levels.append(above)
    return np.stack([*levels, np.arange(len(x))])


class Tree:
    """Nodes over unit vectors: each level's size and covering radius by centre, and each node's children."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, owner: np.ndarray):
        self.ids, self.x, self.owner = ids, x, owner
        self.size = np.stack([np.bincount(o, minlength=len(x)) for o in owner])
        self.radius = np.zeros(owner.shape)
        for k, o in enumerate(owner[:-1]):
            np.maximum.at(self.radius[k], o, np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x, x[o]), 0)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Children of each node one after another, and how many each has."""
        own = np.unique(self.owner[level + 1])
        parent = self.owner[level][own]
        order = np.argsort(parent, kind="stable")
        start, end = np.searchsorted(parent[order], nodes), np.searchsorted(parent[order], nodes, "right")
        n = end - start
        return own[order[np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]], n


class Forest:
    """Which of some numbered things are connected, as a tree of each group's members below its smallest."""

    def __init__(self, n: int):
        self.top = np.arange(n)

    def join(self, p: np.ndarray, q: np.ndarray) -> None:
        """Connect each of ``p`` with the one of ``q`` beside it."""
        while len(p):
            while not np.array_equal(above := self.top[self.top], self.top):
                self.top = above
            p, q = self.top[p], self.top[q]
            apart = p != q
            p, q = p[apart], q[apart]
            np.minimum.at(self.top, np.maximum(p, q), np.minimum(p, q))


def close_pairs(a: Tree, b: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of links of each vector of ``a`` and of ``b``, and pairs of ids (two rows) that connect all linked ones.

    There are fewer of these pairs than vectors, however many links there are: links are counted, and
    each only joins the groups of its vectors.

    If both are the same tree, each pair counts for both its vectors, in the two arrays together.
    """
    same, reach = a is b, float(np.sqrt(2 - 2 * cosine))
    base = 0 if same else len(a.x)  # the vectors of b are numbered after those of a
    forest = Forest(base + len(b.x))
    counts = [np.zeros(a.owner.shape, np.int64), np.zeros(b.owner.shape, np.int64)]
    last = len(a.owner) - 1

    def settle(level: int, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count pairs of nodes that link as a whole, drop those too far apart, and give the rest."""
        keep = [np.zeros((2, 0), np.int64)]
        for i in range(0, len(p), PAIR_CHUNK):
            u, v = p[i:i + PAIR_CHUNK], q[i:i + PAIR_CHUNK]
            product = np.einsum("ij,ij->i", a.x[u], b.x[v])
            self_pair = same & (u == v)
            if level == last:
                whole, alive = (product >= cosine) & ~self_pair, np.zeros(len(u), bool)
            else:
                d = np.where(self_pair, 0, np.sqrt(np.maximum(2 - 2 * product, 0)))
                wide = a.radius[level][u] + b.radius[level][v]
                whole = d + wide <= reach - SLACK
                alive = ~whole & (d <= wide + reach + SLACK)
            one = self_pair[whole]
            u_, v_ = u[whole], v[whole]
            np.add.at(counts[0][level], u_, np.where(one, a.size[level][u_] - 1, b.size[level][v_]))
            np.add.at(counts[1][level], v_, np.where(one, 0, a.size[level][u_]))
            forest.join(u_[~one], base + v_[~one])
            keep.append(np.stack([u, v])[:, alive])
        return tuple(np.concatenate(keep, axis=1))

    tops, others = np.unique(a.owner[0]), np.unique(b.owner[0])
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(tops), CHUNK):
        rows = tops[i:i + CHUNK]
        near = _distances(a.x[rows], b.x[others]) <= a.radius[0][rows][:, None] + b.radius[0][others] + reach + SLACK
        r, c = np.nonzero(near & (rows[:, None] <= others) if same else near)
        found.append(np.stack(settle(0, rows[r], others[c])))
    p, q = np.concatenate(found, axis=1)
    for level in range(last):
        pairs = [np.zeros((2, 0), np.int64)]
        for i in range(0, len(p), PAIR_CHUNK // 8):
            u, v = p[i:i + PAIR_CHUNK // 8], q[i:i + PAIR_CHUNK // 8]
            below_u, n_u = a.children(level, u)
            below_v, n_v = b.children(level, v)
            # every child of u with every child of v
            n = np.repeat(n_v, n_u)
            left = np.repeat(below_u, n)
            first = np.repeat(np.repeat(np.cumsum(n_v) - n_v, n_u), n)
            right = below_v[first + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            once = ~(same & np.repeat(np.repeat(u == v, n_u), n)) | (left <= right)
            pairs.append(np.stack(settle(level + 1, left[once], right[once])))
        p, q = np.concatenate(pairs, axis=1)

    totals = []
    for tree, n, first in ((a, counts[0], 0), (b, counts[1], base)):
        each = np.stack([n[k][tree.owner[k]] for k in range(last + 1)])
        totals.append(each.sum(0))
        k, i = np.nonzero((each > 0) & (tree.owner != np.arange(len(tree.x))))  # members of nodes that link as a whole
        forest.join(first + i, first + tree.owner[k, i])
    ids = a.ids if same else np.concatenate([a.ids, b.ids])
    below = np.flatnonzero(forest.top != np.arange(len(ids)))
    return totals[0], totals[1], np.stack([ids[below], ids[forest.top[below]]])


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = matrix(vectors)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _dealt(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors in blocks with their levels; and the pairs of cells near enough to each other, with their block counts."""
    spark, n = vectors.sparkSession, vectors.count()
    sample = vectors.orderBy(F.xxhash64("id")).limit(max(1, min(MOST_CENTRES, -(-n // BLOCK_ROWS)))).collect()
    length = len(sample[0].vector) if sample else 0
    centres = _unit(pa.array([r.vector for r in sample if len(r.vector) == length], pa.list_(pa.float64()))) if sample else np.zeros((1, 1))

    @F.arrow_udf("cell int, away double")
    def nearest(batch: pa.Array) -> pa.Array:
        cell, away = np.zeros(len(batch), np.int32), np.full(len(batch), 2.0)
        fits = np.flatnonzero(np.diff(batch.offsets.to_numpy()) == length)
        if len(fits):
            d = _distances(_unit(batch.take(pa.array(fits))), centres)
            cell[fits] = np.argmin(d, axis=1)
            away[fits] = d[np.arange(len(fits)), cell[fits]]
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(away)], ["cell", "away"])

    placed = stored(vectors.withColumn("at", nearest("vector")).select("id", "vector", F.size("vector").alias("length"), "at.*"), "cells")
    cells = placed.groupBy("length", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    known = cells.orderBy("length", "cell").collect()

    pairs = []
    for i, a in enumerate(known):
        for b in known[i:]:
            if a.length == b.length:
                apart = float(_distances(centres[a.cell:a.cell + 1], centres[b.cell:b.cell + 1])[0, 0]) if a.length == length else 0.0
                pairs.append((a.length, a.cell, b.cell, a.blocks, b.blocks, apart - a.radius - b.radius))
    near = spark.createDataFrame(pairs, "length int, a int, b int, blocks_a int, blocks_b int, gap double")

    def levels(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        owner = nested_levels(_unit(block["vector"])).astype(np.int32)
        return block.append_column("owner", pa.array(list(owner.T), pa.list_(pa.int32())))

    blocks = placed.drop("away").join(cells.select("length", "cell", "blocks"), ["length", "cell"])
    blocks = blocks.select("id", "vector", "length", "cell", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int").alias("block"))
    built = blocks.groupBy("length", "cell", "block").applyInArrow(levels, "id long, vector array<double>, length int, cell int, block int, owner array<int>")
    return stored(built, "levels"), near


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component_id) of every row; vectors link if their cosine is ``cosine`` or more.

    Vectors that are null, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. A component is named by its
    smallest id. Rows that repeat an id should hold the same vector; they count as one.
    """
    built, near = _dealt(stored(usable_vectors(rows, key, vector), "vectors"))
    near = near.where(F.col("gap") <= float(np.sqrt(2 - 2 * cosine)) + SLACK).drop("gap")

    # every block goes to each task that compares it; the key of a task names both its blocks
    task = ["length", "a", "block_a", "b", "block_b"]
    left = (built.withColumnsRenamed({"cell": "a", "block": "block_a"}).join(near, ["length", "a"])
            .withColumn("block_b", F.explode(F.sequence(F.lit(0), F.col("blocks_b") - 1))).withColumn("side", F.lit(0)))
    right = (built.withColumnsRenamed({"cell": "b", "block": "block_b"}).join(near, ["length", "b"])
             .withColumn("block_a", F.explode(F.sequence(F.lit(0), F.col("blocks_a") - 1))).withColumn("side", F.lit(1)))
    columns = [*task, "side", "id", "vector", "owner"]
    sides = (left.where("a != b or block_a <= block_b").select(columns)
             .unionAll(right.where("a != b or block_a < block_b").select(columns)))

    def compare(table: pa.Table) -> pa.Table:
        trees = []
        for side in (0, 1):
            one = table.filter(pa.compute.equal(table["side"], side)).sort_by("id")
            if len(one):
                trees.append(Tree(one["id"].to_numpy(), _unit(one["vector"]), matrix(one["owner"]).T))
        a, b = trees[0], trees[-1]
        n_a, n_b, links = close_pairs(a, b, cosine)
        ids = np.concatenate([a.ids, b.ids, links[0]])
        counts = np.concatenate([n_a, n_b, np.zeros(links.shape[1], np.int64)])
        other = pa.array(np.concatenate([a.ids, b.ids, links[1]]))
        keep = pa.array((counts > 0) | (np.arange(len(ids)) >= len(a.ids) + len(b.ids)))
        return pa.table({"id": ids, "n": counts, "other": other}).filter(keep)

    groups = near.agg(F.sum(F.col("blocks_a") * F.col("blocks_b"))).first()[0] or 1
    found = stored(in_tasks(sides, int(groups), *task).groupBy(task).applyInArrow(compare, "id long, n long, other long"), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (rows.select(F.col(key).cast("long").alias("id")).join(counts, "id", "left").join(components, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
