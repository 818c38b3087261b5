"""Token ids of a corpus as a compact binary archive.

Ids are ranked by frequency, and each rank takes one to four bytes. The
lengths stand apart, two bits each, four to a control byte; a reader turns
control bytes into lengths and masks by table lookup, a whole block at a time.

An archive is a folder of two Parquet datasets, so Spark writes and reads
it on any storage: ``vocabulary`` (rank, id) and ``blocks``, whose rows hold the
controls and data of many documents in ascending order of their ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.chunk_table import FIRST, joined_ids, plain_texts, text_slices

TOKENIZER_NAME = "byte_bpe_50k.json"
BLOCK_TOKENS = 1 << 19
#: Letters of Latin scripts, then ASCII marks but the apostrophe: such a word splits in two everywhere.
PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\\[-`{-~]*)")


def default_tokenizer() -> str:
    """Path of the tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level tokenizer file that encodes whole texts; strings of added tokens get the ids of these.

    Words are cut where the tokenizer's own splitting cuts them everywhere, and ids of up to ``limit`` parts are kept.
    """

    def __init__(self, path: str, kind: str = "<u4", limit: int = 600_000):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind, self.code = kind, {"<u2": "H", "<u4": "I"}[kind]
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.parts, self.limit = {}, limit

    def _part(self, part: str) -> bytes:
        """Ids of a string that the tokenizer's own splitting leaves whole."""
        ids = self.parts.get(part)
        if ids is None:
            written = part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = array(self.code, [t.id for t in self.model.tokenize(written)]).tobytes()
        return ids

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of marked words."""
        for part in list(islice(self.parts, len(self.parts) // 2)) if len(self.parts) > self.limit else ():
            del self.parts[part]
        found, rest, known = [], [], self.parts.get
        for w in words:
            text = w[1:] if w[:1] == FIRST else w if w[:1] == "\n" else " " + w
            ids = known(text)
            if ids is None:
                if m := PLAIN.fullmatch(text):
                    ids = self._part(m[1]) + self._part(m[2]) if m[2] else self._part(text)
                elif (m := PLAIN.fullmatch(text[1:])) and text[0] == "\n" and text[1] != " ":
                    ids = self._part("\n") + self._part(m[1]) + (self._part(m[2]) if m[2] else b"")
                else:
                    rest.append((len(found), text))
            found.append(ids)
        for (at, text), ids in zip(rest, self._whole([text for _, text in rest])):
            found[at] = self.parts[text] = ids
        return found

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as binary; a null text counts as empty."""
        texts = texts.fill_null("")
        whole = pc.invert(plain_texts(texts))
        for x in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, x))
        ids = pa.concat_arrays([joined_ids(texts.filter(pc.invert(whole)), self._words),
                                pa.array(self._whole(texts.filter(whole).to_pylist()), pa.binary())])
        return ids.take(pa.array(np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))))


@cache
def tokenizer(path: str, kind: str = "<u4") -> ByteTokenizer:
    """One tokenizer, with its tables, for each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteTokenizer(path, kind)


def token_ids(text: Column, path: str, kind: str = "<u4") -> Column:
    """Ids of each whole text as binary; a null text counts as empty.

    Ids are little-endian unsigned integers of 32 bits, or of 16 bits (``<u2``) if the vocabulary allows.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = tokenizer(path, kind)
        return pa.concat_arrays([own.encode(part) for part in text_slices(texts)] or [pa.array([], pa.binary())])

    return encode(text)


# --- the byte code -------------------------------------------------------------------------------------------

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
#: The four lengths that each control byte holds, and the bits that a value of each length keeps.
LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    v = values.astype("<u4")
    lengths = 1 + (v > 0xFF).astype(np.uint8) + (v > 0xFFFF) + (v > 0xFFFFFF)
    quads = np.zeros(-(-len(v) // 4) * 4, np.uint8)
    quads[:len(v)] = lengths - 1
    control = np.bitwise_or.reduce(quads.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8) if len(v) else quads
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), v.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack_values` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    words = np.lib.stride_tricks.as_strided(padded, (max(len(padded) - 3, 0), 4), (1, 1))
    return words[at].view("<u4").reshape(-1) & MASKS[lengths]


# --- writing and reading -------------------------------------------------------------------------------------

def frequency_ranks(tokens: DataFrame, ids: str, kind: str = "<u4", extra: Column | None = None) -> DataFrame:
    """(rank, id) of all ids in a binary column, most frequent first, ties by id.

    ``extra``, if given, is one more id that each row counts once. There are as
    many rows as distinct ids, so no more than the vocabulary has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for x in batch.column(0):
                n = np.bincount(np.frombuffer(x.as_py(), kind), minlength=len(total))
                n[:len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select(ids).where(F.length(ids) > 0).mapInArrow(count, "id long, n long")
    if extra is not None:
        counts = counts.unionAll(tokens.groupBy(extra.cast("long").alias("id")).agg(F.count("*").alias("n")))
    counts = counts.groupBy("id").agg(F.sum("n").alias("n"))
    return counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")


def write_archive(tokens: DataFrame, path: str, key: str = "doc_id", ids: str = "ids", end_id: int | None = None, kind: str = "<u4") -> None:
    """Write the ids of each row in ascending order of ``key`` (null first), ``end_id`` after each row's.

    Rows with equal keys stand in an order that their ids decide. ``tokens`` is
    read three times, so give stored rows; ``kind`` is the type of their ids. ``path`` must be new.
    """
    spark = tokens.sparkSession
    frequency_ranks(tokens, ids, kind, F.lit(end_id) if end_id is not None else None).coalesce(1).write.parquet(f"{path}/vocabulary")
    id_of = _vocabulary(spark, path)
    rank_of = np.zeros(int(id_of.max(initial=0)) + 1, np.uint32)
    rank_of[id_of] = np.arange(len(id_of))
    width = np.dtype(kind).itemsize
    end = b"" if end_id is None else np.array([end_id], kind).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, block = TaskContext.get().partitionId(), 0, 0
        keys, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            control, data = pack_values(rank_of[np.frombuffer(b"".join(held), kind)])
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([block]), pa.array([start]), pa.array([size]),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([[len(x) // width for x in held]], pa.list_(pa.int64())),
                 pa.array([control]), pa.array([data])],
                ["part", "block", "start", "n_tokens", "keys", "lengths", "control", "data"])

        for batch in batches:
            for k, x in zip(batch.column(0), batch.column(1)):
                keys.append(k.as_py())
                held.append((x.as_py() or b"") + end)
                size += len(held[-1]) // width
                if size >= BLOCK_TOKENS or len(held) >= BLOCK_TOKENS // 8:
                    yield row()
                    start, block = start + size, block + 1
                    keys, held, size = [], [], 0
        if held:
            yield row()

    rows = tokens.select(F.col(key).cast("long").alias("key"), F.col(ids).alias("ids")).withColumn("tie", F.xxhash64("ids"))
    (rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "ids")
     .mapInArrow(pack, "part long, block long, start long, n_tokens long, keys array<long>, lengths array<long>, control binary, data binary")
     .write.parquet(f"{path}/blocks"))


def _vocabulary(spark: SparkSession, path: str) -> np.ndarray:
    """Id of each rank."""
    rows = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()
    return np.array([r.id for r in rows], np.uint32)


def read_archive(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Rows of ``key``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (binary, as written)."""
    id_of = _vocabulary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                start, n, keys, lengths, control, data = (batch.column(c)[r] for c in range(6))
                ids = id_of[unpack_values(control.as_py(), data.as_py(), n.as_py())].astype("<u4").tobytes()
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.array([ids[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                    [key, "start", "n_tokens", "ids"])

    # one row for each written partition: what all partitions before it hold
    before, total = [], 0
    for part, n in blocks.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect():
        before.append((part, total))
        total += n
    before = spark.createDataFrame(before, "part long, before long")
    placed = blocks.join(before, "part").select((F.col("start") + F.col("before")).alias("start"), "n_tokens", "keys", "lengths", "control", "data")
    return placed.mapInArrow(unpack, f"`{key}` long, start long, n_tokens long, ids binary")
