"""Nearest neighbours by inner product through a pruned graph in every shard.

Each shard of vectors has a directed graph. New vectors search it greedily; of what
they pass they keep as neighbours the nearest ones that no kept neighbour is much
nearer to, so edges point in diverse directions and a walk gets anywhere in
few steps. A query walks every shard's graph with a beam of candidates, and the best
results of all shards are merged.

Largest inner product becomes smallest distance by one more dimension that gives
all vectors of the index the same length.

Equal vectors are one point of a graph, since edges among copies would lead nowhere
else. The point keeps the ids of its copies, as many of the smallest as a search can return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import in_tasks, stored
from stratus.llm.vectors import matrix, usable_vectors

SHARD_ROWS = 8192
DEGREE = 32
BEAM = 64
RELAXED = 1.2  # a neighbour is dropped if a kept one is this many times nearer to it
QUERY_ROWS = 1 << 14
INSERT_ROWS = 512


def _beam(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` nearest vectors met, nearest first, and their squared distances (-1 and inf if fewer).

    All queries step together: each expands its nearest candidate that it has not yet expanded.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", x, x)

    def away(ids: np.ndarray, who: np.ndarray) -> np.ndarray:
        return norms[ids] - 2 * np.einsum("qkd,qd->qk", x[ids], queries[who])

    ids = np.full((n, width), -1)
    ids[:, :len(start)] = start
    d = np.full((n, width), np.inf, x.dtype)
    d[:, :len(start)] = away(ids[:, :len(start)], np.arange(n))
    order = np.argsort(d, axis=1, kind="stable")
    ids, d = np.take_along_axis(ids, order, 1), np.take_along_axis(d, order, 1)
    done = ids < 0
    seen = np.zeros((n, len(x)), bool)
    seen[rows, start] = True
    active = np.arange(n)
    while True:
        open_ = ~done[active]
        active = active[open_.any(1)]
        if not len(active):
            return ids, d + np.einsum("ij,ij->i", queries, queries)[:, None]
        at = np.argmax(~done[active], axis=1)
        done[active, at] = True
        new = graph[ids[active, at]]
        known = (new < 0) | seen[active[:, None], new]
        seen[active[:, None], np.where(new < 0, ids[active, at][:, None], new)] = True
        far = np.where(known, np.inf, away(np.maximum(new, 0), active))
        all_ids = np.concatenate([ids[active], np.where(known, -1, new)], axis=1)
        all_d = np.concatenate([d[active], far], axis=1)
        all_done = np.concatenate([done[active], known], axis=1)
        order = np.argsort(all_d, axis=1, kind="stable")[:, :width]
        ids[active], d[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_d, order, 1)
        done[active] = np.take_along_axis(all_done, order, 1)


def _prune(x: np.ndarray, own: np.ndarray, ids: np.ndarray, d: np.ndarray, degree: int) -> np.ndarray:
    """Diverse neighbours of each vector ``own`` from its candidates ``ids`` (nearest first, -1 for none)."""
    kept = np.full((len(own), degree), -1)
    open_ = (ids >= 0) & (ids != own[:, None])
    points = x[np.maximum(ids, 0)]
    norms = np.einsum("qkd,qkd->qk", points, points)
    rows = np.arange(len(own))
    for k in range(degree):
        any_ = open_.any(1)
        if not any_.any():
            break
        at = np.argmax(open_, axis=1)
        kept[any_, k] = ids[rows, at][any_]
        chosen = points[rows, at]
        between = norms + norms[rows, at][:, None] - 2 * np.einsum("qkd,qd->qk", points, chosen)
        open_ &= between * RELAXED**2 > d
        open_[rows, at] = False
    return kept


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each vector (-1 for none). The vector nearest to the mean, number 0 of its row order, is where walks start."""
    graph = np.full((len(x), degree), -1)
    size = 1
    while size < len(x):
        new = np.arange(size, min(len(x), size + min(INSERT_ROWS, max(size, 1))))
        ids, d = _beam(x[:new[-1] + 1], graph, x[new], np.array([0]), beam)
        # vectors of one batch may be near each other as well
        among = np.maximum(np.einsum("ij,ij->i", x[new], x[new]) + np.einsum("ij,ij->i", x[new], x[new])[:, None] - 2 * x[new] @ x[new].T, 0)
        ids, d = np.concatenate([ids, np.tile(new, (len(new), 1))], axis=1), np.concatenate([d, among], axis=1)
        order = np.argsort(d, axis=1, kind="stable")
        ids, d = np.take_along_axis(ids, order, 1)[:, :beam + degree], np.take_along_axis(d, order, 1)[:, :beam + degree]
        graph[new] = _prune(x, new, ids, d, degree)
        # edges back; a full vector prunes its old and new neighbours together
        source, target = np.repeat(new, degree), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        own, first, n = np.unique(target, return_index=True, return_counts=True)
        for i in range(0, len(own), INSERT_ROWS):
            o, f, m = own[i:i + INSERT_ROWS], first[i:i + INSERT_ROWS], n[i:i + INSERT_ROWS]
            wide = np.full((len(o), int(m.max())), -1)
            column = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
            wide[np.repeat(np.arange(len(o)), m), column] = source[np.repeat(f, m) + column]
            wide[(wide[:, :, None] == graph[o][:, None, :]).any(2)] = -1
            both = np.concatenate([graph[o], wide], axis=1)
            d = np.einsum("qkd,qkd->qk", gap := x[np.maximum(both, 0)] - x[o][:, None], gap)
            d[both < 0] = np.inf
            order = np.argsort(d, axis=1, kind="stable")
            both, d = np.take_along_axis(both, order, 1), np.take_along_axis(d, order, 1)
            full = (both >= 0).sum(1) > degree
            graph[o] = both[:, :degree]
            if full.any():
                graph[o[full]] = _prune(x, o[full], both[full], d[full], degree)
        size = int(new[-1]) + 1
    return graph


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """(vector, ids) of the different vectors, with the ``most`` smallest ids of each in ascending order.

    Every batch first gathers its own copies, so a vector that very many rows share stays small.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column(0).to_numpy(), {}
            for i, x in enumerate(batch.column(1)):
                copies.setdefault(x.values.to_numpy(zero_copy_only=False).tobytes(), []).append(i)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array([c[0] for c in copies.values()], pa.int64())),
                 pa.array([np.sort(ids[c])[:most] for c in copies.values()], pa.list_(pa.int64()))], ["vector", "ids"])

    gathered = vectors.select("id", "vector").mapInArrow(gather, "vector array<double>, ids array<long>")
    return gathered.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, most).alias("ids"))


def build_index(rows: DataFrame, key: str, vector: str, most: int = 20) -> DataFrame:
    """Stored index for searches of up to ``most`` neighbours.

    It holds for each shard its different vectors in order, with their ids and their neighbours' places in that order.
    """
    # one id more, as a search leaves out the query's own
    vectors = stored(distinct_vectors(usable_vectors(rows, key, vector), most + 1).withColumns({"length": F.size("vector"), "id": F.col("ids")[0]}), "vectors")
    sizes = vectors.groupBy("length").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"),
                                          F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x = _level(matrix(table["vector"]), table["longest"][0].as_py())
        order = np.argsort(np.einsum("ij,ij->i", x - x.mean(0), x - x.mean(0)), kind="stable")[:1]
        order = np.concatenate([order, np.delete(np.arange(len(x)), order)])
        graph = build_graph(x[order].astype(np.float32))
        table = table.take(pa.array(order))
        return table.append_column("place", pa.array(np.arange(len(x)))).append_column("near", pa.array(list(graph.astype(np.int32)), pa.list_(pa.int32())))

    dealt = vectors.join(sizes, "length").withColumns({"shard": F.pmod(F.xxhash64("id"), "shards"), "most": F.lit(most)})
    shards = int(sizes.agg(F.sum("shards")).first()[0] or 1)
    return stored(in_tasks(dealt, shards, "length", "shard").groupBy("length", "shard").applyInArrow(
        link, "length int, vector array<double>, ids array<long>, id long, shards long, longest double, shard long, most int, place long, near array<int>"), "graph")


def _level(x: np.ndarray, longest: float) -> np.ndarray:
    """Scale to the longest length 1 and fill the missing length with one more dimension."""
    x = x / np.sqrt(longest)
    return np.concatenate([x, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", x, x), 0))[:, None]], axis=1)


def nearest(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20, beam: int = 2 * BEAM) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` largest inner products found for each query, its own id left out.

    Equal scores go to the smaller id. Unusable query vectors have no results;
    queries meet only vectors of their own length. ``k`` is at most what the index was built for.
    """
    asked = usable_vectors(queries, key, vector).withColumn("length", F.size("vector"))
    shards = index.groupBy("length").agg(F.max("shards").alias("shards"))
    asked = stored(asked.join(shards, "length"), "queries")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))})
    shelves = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def walk(shelf: pa.Table, query: pa.Table) -> pa.Table:
        if not len(shelf) or not len(query):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if k > (most := shelf["most"][0].as_py()):
            raise ValueError(f"the index was built for up to {most} neighbours, not {k}")
        shelf = shelf.sort_by("place")
        exact, copies = matrix(shelf["vector"]), shelf["ids"].combine_chunks()
        ids, size = copies.flatten().to_numpy(), pa.compute.list_value_length(copies).to_numpy().astype(np.int64)
        start = np.cumsum(size) - size
        x, graph = _level(exact, shelf["longest"][0].as_py()).astype(np.float32), matrix(shelf["near"])
        out = []
        for i in range(0, len(query), INSERT_ROWS):
            part = query.slice(i, INSERT_ROWS)
            q, own = matrix(part["vector"]), part["id"].to_numpy()
            level = np.concatenate([q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros((len(q), 1))], axis=1).astype(np.float32)
            found, _ = _beam(x, graph, level, np.array([0]), beam)
            score = np.einsum("qkd,qd->qk", exact[np.maximum(found, 0)], q)
            score[found < 0] = -np.inf
            # each vector has an id, and one may be the query's own, so the k best ids are among k + 1 vectors
            order = np.lexsort((ids[start[np.maximum(found, 0)]], -score), axis=1)[:, :k + 1]
            found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
            r, c = np.nonzero(score > -np.inf)
            n = size[found[r, c]]
            names = ids[np.repeat(start[found[r, c]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            r, score = np.repeat(r, n), np.repeat(score[r, c], n)
            order = np.lexsort((names, -score, r))
            order = order[names[order] != own[r[order]]]
            order = order[np.arange(len(order)) - np.searchsorted(r[order], r[order]) < k]
            out.append(pa.table({"query_id": own[r[order]], "id": names[order], "score": score[order]}))
        return pa.concat_tables(out)

    task = ["length", "shard", "block"]
    groups = blocks * int(shards.agg(F.sum("shards")).first()[0] or 1)
    shelves, asked = in_tasks(shelves, groups, *task), in_tasks(asked.select(*task, "id", "vector"), groups, *task)
    found = shelves.groupBy(task).cogroup(asked.groupBy(task)).applyInArrow(walk, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
