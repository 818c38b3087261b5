"""Quality scores by nearest-neighbour voting in a latent-semantic space.

The terms of a text are its words, hashed to a fixed number of places, pairs of neighbouring
character classes (kinds of letters, digits, blanks, single punctuation marks)
and words said twice in a row. So the space describes both what a text says and how
it is written, in any language. A truncated
singular value decomposition of the labelled sample gives the latent vectors.
Each document meets all labelled vectors in blocks of exact cosine
products; its nearest neighbours vote with weights that rise with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4096  # most labelled rows to fit on; bounds what is broadcast
LATENT_SIZE = 64
NEIGHBOURS = 15
SHARPNESS = 8
BLOCK_ROWS = 256
CLASSES = 64
STYLE_TERMS = CLASSES * CLASSES + 1
WORD_TERMS = 4096
TERMS = STYLE_TERMS + WORD_TERMS
WORD_SHARE = 0.5  # length of the part for words, where the part for style has length 1
SLICE_CHARS = 1 << 20


@cache
def _classes() -> np.ndarray:
    """Class of each code point: ASCII marks have their own, letters and blanks share one by kind."""
    def one(i: int) -> int:
        c = chr(i)
        if c.isupper():
            return 1
        if c.isalpha():
            return 2
        if c.isdigit():
            return 3
        if c == "\n":
            return 4
        if c.isspace():
            return 5
        return 8 + i % 56 if i < 128 else 6

    return np.array([one(i) for i in range(0x110000)], np.int64)


@cache
def _lower_case() -> np.ndarray:
    return np.array([ord(chr(i).lower()[0]) for i in range(0x110000)], np.uint32)


def _word_places(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashed place of each run of letters, whatever its case."""
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts
    at = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    mixed = np.where(letters, (_lower_case()[codes] + np.uint64(1)) * (at.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
    mixed ^= mixed >> np.uint64(29)
    return ((np.add.reduceat(mixed, starts) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(40)).astype(np.int64) % WORD_TERMS


def _slices(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a long text that end after a space; a word longer than a whole part counts as several."""
    start = 0
    while start < len(text):
        end = start + SLICE_CHARS
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        yield start, end
        start = end


def term_counts(text: str) -> np.ndarray:
    """Counts of the terms of a whole text."""
    out = np.zeros(TERMS)
    last = [""]
    for start, end in _slices(text):
        codes = np.frombuffer(text[start:end + 1].encode("utf-32-le", "surrogatepass"), np.uint32)  # one character more: pairs across parts count too
        x = _classes()[codes]
        out[:STYLE_TERMS - 1] += np.bincount(x[:-1] * CLASSES + x[1:], minlength=STYLE_TERMS - 1)
        codes, x = codes[:end - start], x[:end - start]
        out[STYLE_TERMS:] += np.bincount(_word_places(codes, (x == 1) | (x == 2)), minlength=WORD_TERMS)
        words = last + text[start:end].split()
        out[STYLE_TERMS - 1] += sum(map(str.__eq__, words, words[1:]))
        last = words[-1:]
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of weighted terms, in which style and words have fixed shares."""
    x = np.log1p(counts)
    x *= weights
    for part, length in ((x[:, :STYLE_TERMS], 1), (x[:, STYLE_TERMS:], WORD_SHARE)):
        part *= length / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12)
    return _unit(x)


@dataclass(frozen=True)
class NeighbourVote:
    """Term weights, projection to latent vectors, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        used = counts.any(0)  # most pairs of classes never occur, and the others alone need a place in the decomposition
        weights = np.zeros(counts.shape[1], np.float32)
        weights[used] = np.log((len(counts) + 1) / (np.count_nonzero(counts, axis=0)[used] + 1)) + 0.1
        x = np.empty((len(counts), int(used.sum())), np.float32)
        for start in range(0, len(x), BLOCK_ROWS):  # a few rows at a time, since each step of the weighting makes a copy
            x[start:start + BLOCK_ROWS] = _weighted(counts[start:start + BLOCK_ROWS], weights)[:, used]
        # range finder: a few power iterations from a fixed start give the leading singular vectors
        y = x @ np.random.default_rng(0).standard_normal((x.shape[1], LATENT_SIZE + 16), np.float32)
        for _ in range(4):
            q, _ = np.linalg.qr(y)
            y = x @ (x.T @ q)
        q, _ = np.linalg.qr(y)
        latent = np.linalg.svd(q.T @ x, full_matrices=False)[2][:LATENT_SIZE].T
        projection = np.zeros((len(used), latent.shape[1]), np.float32)
        projection[used] = latent
        return cls(weights, projection, _unit(x @ latent), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of similarity-weighted votes for label 1; without any similar neighbour, the share of label 1."""
        z = _unit(_weighted(counts, self.weights) @ self.projection)
        similar = np.maximum(z @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(similar, near, 1) ** SHARPNESS
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-30), self.labels.mean())


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                rows: int = SAMPLE_ROWS) -> NeighbourVote | None:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their key.

    Only keys are compared to choose them; then the texts of the chosen ones are read.
    Rows with a null key, text or label teach nothing. Of several texts or labels with one key,
    the smallest counts. None if no row is left.
    """
    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            counts = term_counts(t.as_py())
            at = np.flatnonzero(counts)
            out.append(np.concatenate([at, counts[at]]).astype(np.float32).tobytes())
        return pa.array(out, pa.binary())

    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("t"))
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min(F.col(label).cast("double")).alias("y"))
    chosen = known.join(texts.select("key").distinct(), "key", "left_semi").orderBy(F.xxhash64("key"), "key").limit(rows)
    sample = texts.join(F.broadcast(chosen), "key").groupBy("key", "y").agg(F.min("t").alias("t"))
    found = sample.select("key", terms("t").alias("x"), "y").toArrow().sort_by("key")
    if not found.num_rows:
        return None
    counts = np.zeros((found.num_rows, TERMS), np.float32)
    for row, x in zip(counts, found["x"]):
        at, n = np.frombuffer(x.as_py(), np.float32).reshape(2, -1)
        row[at.astype(np.int64)] = n
    return NeighbourVote.fit(counts, found["y"].to_numpy())


def quality_of(text: Column, model: NeighbourVote | None) -> Column:
    """Score from 0 to 1, higher where label 1 is likelier.

    A null text scores as an empty one. Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros(0)]
            for start in range(0, len(texts), BLOCK_ROWS):
                block = texts.slice(start, BLOCK_ROWS)
                parts.append(model.score(np.stack([term_counts(t.as_py() or "") for t in block]).astype(np.float32)))
            yield pa.array(np.clip(np.concatenate(parts), 0, 1), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, model: NeighbourVote | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add the quality score of every whole text; a column that has this name already is replaced."""
    return docs.withColumn(score, quality_of(F.col(text), model))
