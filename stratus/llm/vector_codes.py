"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are integers, so the codebooks are the same however the rows are
split over tasks. To find the nearest entry, the entries are sorted along each
dimension, and every place in that order has a mask of the entries before it. A
radius around a part selects a range in each dimension; two masks give the
entries in it, and the ranges of all dimensions are intersected bit by bit. What is
left holds every entry within the radius. Where none is, or the best of them is
further away than the radius, the search is repeated with a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.vectors import finite, scaled, matrix

PAIR_ROWS = 1 << 13  # parts that are compared at a time


class NearestEntry:
    """Exact search for the nearest of up to 64 entries (squared distance, ties to the lower number)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        bits = np.uint64(1) << np.arange(len(entries), dtype=np.uint64)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        self.before = np.zeros((entries.shape[1], len(entries) + 1), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits[order], axis=0).T
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        apart[np.diag_indices(len(entries))] = np.iinfo(np.int64).max
        self.radius = max(1, int(np.sqrt(np.median(apart.min(1)))) if len(entries) > 1 else 1)

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries no further than ``radius`` from each row of ``x`` in any dimension."""
        found = np.full(len(x), ~np.uint64(0))
        for value, places, masks in zip(x.T, self.sorted, self.before):
            found &= masks[np.searchsorted(places, value + radius, "right")] ^ masks[np.searchsorted(places, value - radius, "left")]
        return found

    def search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry to each row, and its squared distance."""
        best, away = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        open_, radius = np.arange(len(x)), np.full(len(x), self.radius)
        while len(open_):
            masks = self.within(x[open_], radius[open_])
            r, e = np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            d = ((x[open_[r]] - self.entries[e]) ** 2).sum(1)
            hit, first = np.unique(r, return_index=True)
            order = np.lexsort((e, d, r))[first]  # rows keep their places, so each one's nearest comes first
            some = open_[hit]
            best[some], away[some] = e[order], d[order]
            near = away[some] <= radius[some] ** 2
            wider = np.ceil(np.sqrt(away[some[~near]])).astype(np.int64) + 1
            none = np.delete(open_, hit)
            radius[none] *= 2
            radius[some[~near]] = wider
            open_ = np.concatenate([none, some[~near]])
        return best, away


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position within the part, as integers; ``scale`` makes components integers."""

    entries: np.ndarray
    scale: float

    @property
    def length(self) -> int:
        """Components of the vectors that have codes."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all entries' integers in order, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (a column for each part) and summed squared distances of integer vectors."""
        codes, error = np.zeros((len(x), len(self.entries)), np.int64), np.zeros(len(x), np.int64)
        width = self.entries.shape[2]
        for part, entries in enumerate(self.entries):
            search = NearestEntry(entries)
            for i in range(0, len(x), PAIR_ROWS):
                rows = slice(i, i + PAIR_ROWS)
                codes[rows, part], away = search.search(x[rows, part * width:(part + 1) * width])
                error[rows] += away
        return codes, error


def fit_codebooks(rows: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256) -> Codebooks | None:
    """Codebooks that start as the parts of the vectors with the smallest keys and move to their parts' means.

    Every component becomes ``floor(scale * x)``, and means are rounded down. An entry
    that is nearest to no part stays as it is. Vectors that are null or hold
    null or non-finite components teach nothing, nor do those of another length than
    the first vector that can be cut into ``parts`` equal parts. None without any such vector.
    """
    if entries > 64:
        raise ValueError("a codebook has at most 64 entries, one for each bit of a mask")
    kept = rows.where(finite(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    first = kept.where((F.size("vector") > 0) & (F.size("vector") % parts == 0)).orderBy("id", "vector").limit(1).collect()
    if not first:
        return None
    length = len(first[0].vector)
    kept = kept.where(F.size("vector") == length)
    start = scaled(np.array([r.vector for r in kept.orderBy("id", "vector").limit(entries).collect()]), scale)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds):
        books = Codebooks(_moved(kept, books), scale)
    return books


def _moved(kept: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries after one round. Tasks send a sum for each entry and component, so what is gathered depends on the vectors' length alone."""
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            x = scaled(matrix(batch.column(0)), books.scale)
            codes, _ = books.assign(x)
            for part in range(parts):
                n[part] += np.bincount(codes[:, part], minlength=size)
                np.add.at(total[part], codes[:, part], x[:, part * width:(part + 1) * width])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(np.repeat(n.ravel(), width))], ["at", "total", "n"])

    found = kept.select("vector").mapInArrow(sums, "at long, total long, n long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
    moved = books.entries.copy().ravel()
    for r in found:
        moved[r["at"]] = int(r["total"]) // r["n"]
    return moved.reshape(books.entries.shape)


def vector_code(vector: Column, books: Codebooks | None) -> Column:
    """Struct of ``code``, a byte for each part, and ``error``, the squared distances summed over parts.

    Both are null for a vector that the codebooks don't fit: null, of another
    length, or with null or non-finite components.
    """
    if books is None:
        return F.lit(None).cast("struct<code:binary,error:bigint>")

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        code, error = [None] * len(vectors), np.zeros(len(vectors), np.int64)
        at = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        if len(at):
            codes, error[at] = books.assign(scaled(matrix(vectors.take(pa.array(at))), books.scale))
            for i, c in zip(at, codes.astype(np.uint8)):
                code[i] = c.tobytes()
        known = np.array([c is None for c in code], bool)
        return pa.StructArray.from_arrays([pa.array(code, pa.binary()), pa.array(error, mask=known)], ["code", "error"])

    return encode(F.when(finite(vector) & (F.size(vector) == books.length), vector.cast("array<double>")))
