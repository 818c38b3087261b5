"""Hard negatives for contrastive training: rows of another label that an anchor nearly takes for its positives.

Rows are dealt into shelves, and each shelf is packed into an R-tree: rows are
sorted into tiles, by label first and then by one coordinate after another, and
every node knows the smallest and largest value of each coordinate below it. From these
follows the interval that the inner product of an anchor with any row below the node
lies in. A search takes the nodes in order of their highest possible product. It leaves out
nodes outside the wanted scores, and those strictly below the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import in_tasks, stored
from stratus.llm.vectors import finite, matrix, scaled

SHELF_ROWS = 1 << 13
ANCHOR_ROWS = 1 << 13
LEAF_ROWS = 256
CHILDREN = 8
LOWEST, HIGHEST = -(1 << 62), 1 << 62


class BoxTree:
    """Integer vectors in leaves of neighbouring rows, below nodes with the bounds of all coordinates and of the labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order, size = np.lexsort((ids, labels)), len(ids)
        tile = max(LEAF_ROWS, size // max(1, len(np.unique(labels))))
        for c in np.argsort(-x.std(axis=0), kind="stable"):  # tiles are halved along the most spread coordinates
            if tile <= LEAF_ROWS:
                break
            order = order[np.lexsort((x[order, c], np.arange(size) // tile))]
            tile = -(-tile // 2)
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        starts = np.arange(0, size, LEAF_ROWS)
        bounds = [f.reduceat(v, starts) for v in (self.x, self.labels) for f in (np.minimum, np.maximum)]
        self.levels = [bounds]  # from the leaves up
        while len(bounds[0]) > CHILDREN:
            at = np.arange(0, len(bounds[0]), CHILDREN)
            bounds = [f.reduceat(v, at) for f, v in zip((np.minimum, np.maximum) * 2, bounds)]
            self.levels.append(bounds)

    def search(self, anchor: np.ndarray, own: int, label: int, same: bool, ranges: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ``k`` best rows (ids, scores) with the anchor's label, or with another one.

        The row ``own`` is left out. Equal scores go to the smaller id.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ranges)
        least = [low for low, _ in ranges]  # what a further row has to reach
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        queue: list[tuple[int, int, int]] = []

        def wanted(low: int, high: int) -> bool:
            return any(high >= m and low <= top for m, (_, top) in zip(least, ranges))

        def enter(level: int, first: int, last: int) -> None:
            low, high, label_low, label_high = (b[first:last] for b in self.levels[level])
            lowest, highest = low @ up + high @ down, high @ up + low @ down
            fits = (label_low <= label) & (label <= label_high) if same else (label_low != label) | (label_high != label)
            for i in np.flatnonzero(fits):
                if wanted(lowest[i], highest[i]):
                    heappush(queue, (-int(highest[i]), level, first + int(i)))

        enter(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            high, level, node = heappop(queue)
            if -high < min(least):
                break
            if level:
                enter(level - 1, node * CHILDREN, (node + 1) * CHILDREN)
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            score = self.x[rows] @ anchor
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own) & (score >= min(least))
            if not fits.any():
                continue
            ids, score = self.ids[rows][fits], score[fits]
            for i, (_, top) in enumerate(ranges):
                inside = (score >= least[i]) & (score <= top)
                if inside.any():
                    all_ids, all_scores = np.concatenate([best[i][0], ids[inside]]), np.concatenate([best[i][1], score[inside]])
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    best[i] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        least[i] = int(best[i][1][-1])
        return best


def _searched(rows: DataFrame, anchors: DataFrame, same: bool, k: int, percent: tuple[int, int]) -> DataFrame:
    """(anchor, positive, positive_score, id, score) of the best rows of each shelf for every anchor and positive."""
    shelves, blocks = (max(1, -(-df.count() // n)) for df, n in ((rows, SHELF_ROWS), (anchors, ANCHOR_ROWS)))
    task = ["shelf", "block"]
    # every shelf meets every block of anchors
    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        placed = df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})
        return in_tasks(placed, shelves * blocks, *task)

    def compare(shelf: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 5]
        if len(shelf) and len(asked):
            names = pa.chunked_array([*shelf["label"].chunks, *asked["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            tree = BoxTree(shelf["id"].to_numpy(), names[:len(shelf)].astype(np.int64), matrix(shelf["x"]))
            for own, label, x, positives in zip(asked["id"].to_pylist(), names[len(shelf):].tolist(), matrix(asked["x"]), asked["positives"].to_pylist()):
                ranges = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives] if positives else [(LOWEST, HIGHEST)]
                for p, (ids, score) in zip(positives or [{"id": -1, "score": 0}], tree.search(x, own, label, same, ranges, k)):
                    out.append((np.full(len(ids), own), np.full(len(ids), p["id"]), np.full(len(ids), p["score"]), ids, score))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["anchor", "positive", "positive_score", "id", "score"])

    return (dealt(rows, "shelf", shelves, "block", blocks).groupBy(task).cogroup(dealt(anchors, "block", blocks, "shelf", shelves).groupBy(task))
            .applyInArrow(compare, "anchor long, positive long, positive_score long, id long, score long"))


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: float = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``anchors`` tells by its key whether a row is an anchor. Scores are inner
    products of integer vectors, ``floor(scale * x)``. An anchor's positives are the
    ``positives`` best rows with its label; its negatives for each are the best rows with another
    label whose score is between ``percent`` hundredths of the positive's. Equal
    scores go to the smaller key. Rows with a null key or label, or a vector that is
    null or empty or holds null or non-finite components, take no part, nor do vectors of another
    length than the smallest key's. Of rows that repeat a key, the one with the smallest vector and label counts.
    """
    known = rows.where(finite(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0))
    own = known.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.struct(F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))).alias("row"))

    def whole(batches):
        for batch in batches:
            x = batch.column(2)
            size = x.value_lengths().to_numpy()
            values = scaled(x.flatten().to_numpy(zero_copy_only=False)[:, None], scale).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), pa.array(values))], ["id", "label", "x"])

    kind = known.schema[label].dataType.simpleString()
    table = stored(own.select("id", "row.label", "row.vector").mapInArrow(whole, f"id long, label {kind}, x array<long>"), "whole-vectors")
    first = table.orderBy("id").select(F.size("x").alias("n")).limit(1).collect()
    table = table.where(F.size("x") == (first[0].n if first else 0))
    none = F.array().cast("array<struct<id:bigint,score:bigint>>")
    asked = stored(table.where(anchors(F.col("id"))).withColumn("positives", none), "anchors")
    found = _first(_searched(table, asked, True, positives, percent), positives, "anchor")
    near = found.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored(asked.drop("positives").join(near, asked["id"] == near["anchor"]).drop("anchor"), "anchors-with-positives")
    return (_first(_searched(table, asked, False, negatives, percent), negatives, "anchor", "positive")
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
