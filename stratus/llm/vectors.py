"""Vectors as the search operators take them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector that isn't null and has neither null nor non-finite components."""
    number = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def usable(vector: Column) -> Column:
    """True for a vector that is :func:`finite` and not zero."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x.cast("double") != 0), F.lit(False))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the usable vectors, in double precision; one row for each id, the smallest vector."""
    return (rows.where(usable(F.col(vector)) & F.col(key).isNotNull())
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.col(vector).cast("array<double>")).alias("vector")))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long list values as a matrix."""
    joined = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return joined.flatten().to_numpy(zero_copy_only=False).reshape(len(joined), -1)


def scaled(x: np.ndarray, scale: float) -> np.ndarray:
    """Components as integers, ``floor(scale * x)``; an error if products of vectors might leave 64 bits."""
    whole = np.floor(np.asarray(x, np.float64) * scale)
    if whole.size and np.abs(whole).max() * 2 * np.sqrt(whole.shape[-1]) >= 2.0**31:
        raise ValueError("a vector's components are too large for exact integer products")
    return whole.astype(np.int64)
