"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import work_dir

#: A word is a run of characters other than the space and the controls tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FILTER_BITS = 26


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then reread files that outlive any executor, in columns and
    compressed, where a checkpoint would keep whole rows uncompressed.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_tasks(df: DataFrame, groups: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` for work on ``groups`` groups that take long: Spark leaves a stated number of partitions as it is.

    Otherwise it merges small ones, and a few tasks do all the work. There are more partitions than groups, so few groups share one.
    """
    return df.repartition(max(1, min(4 * groups, 10_000)), *keys)


_tools: dict[tuple, Any] = {}


def spare_memory() -> None:
    """Give back what a worker process holds beyond its task: the last tool, and freed memory that allocators keep.

    Spark uses a worker for many stages, and an executor has several, so what each keeps adds up.
    """
    _tools.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def worker_tool(make: Callable, *args: Any) -> Any:
    """``make(*args)``, kept for the further tasks of this worker process until another tool is asked for."""
    if (make, *args) not in _tools:
        spare_memory()
        _tools[make, *args] = make(*args)
    return _tools[make, *args]


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a stable split of documents; a null id gives 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def likely_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test of whether an id is in the column ``id`` of ``ids``: never wrong on one that is, seldom on others.

    It looks at one bit of a table of fixed size, 8 MB. So rows can be sorted out where they are
    read, and only the few that remain need an exact join. Give stored ``ids``.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS))
    rows = (ids.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {1 << FILTER_BITS}) & 63 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    packed = table.astype("<i8").view(np.uint8)

    @F.arrow_udf("boolean")
    def known(at: pa.Array) -> pa.Array:
        x = at.to_numpy()
        return pa.array((packed[x >> 3] >> (x & 7).astype(np.uint8)) & 1 == 1)

    return lambda key: known(F.pmod(F.xxhash64(key.cast("long")), F.lit(1 << FILTER_BITS)))
