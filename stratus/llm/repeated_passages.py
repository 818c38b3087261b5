"""Remove passages that occur earlier in the corpus, and keep their first occurrence.

A byte goes if a string of ``length`` bytes that covers it also begins earlier: in
a document with a smaller id, or before in the same one.

Equal strings have to meet in one task. The smallest hash among the short
grams of a string is the same wherever the string occurs, so it is the string's
key. Neighbouring strings mostly share their key; together they are a piece of
text little longer than one string. A piece whose key occurs only once repeats
nothing of others. Equal pieces count as one, its first occurrence, and all others
are repeats. Only different pieces with one key are left to compare: their suffixes
are sorted by their first ``length`` bytes, then by place. In this order
the previous smaller place of a suffix is its neighbour before it, and the next
smaller place never shares ``length`` bytes with it. So the longest earlier match of a suffix
reaches ``length`` exactly if that neighbour begins alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import likely_among, stored, unused_name
from stratus.llm.shingles import ODD, mixed

GRAM_BYTES = 32
SLICE_BYTES = 1 << 20
KEY_BITS = 26  # the table of keys that occur more than once has so many address bits
TASK_PIECES = 1 << 14
CROWDED = 1 << 14  # a key with more different pieces than this is split by whole strings
PIECE_STRINGS = 256  # text without any change, such as one letter repeated, is cut after so many strings


def _text_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts one after another, and where each text starts and ends; null is empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, ends - ends[0] if len(texts) else np.zeros(1, np.int64)


def _sums(data: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch follows, and the factors that make it independent of its place."""
    values = np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64)
    powers = np.full((2, len(data) + 1), ODD)
    powers[1] = np.uint64(pow(int(ODD), -1, 2**64))
    powers[:, 0] = 1
    up, down = np.cumprod(powers, axis=1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return sums, down


def _string_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes."""
    sums, down = _sums(data, seed)
    return mixed((sums[length:] - sums[:-length]) * down[:len(data) - length + 1])


def _smallest(h: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbouring values."""
    have = 1
    while have * 2 <= n:
        h = np.minimum(h[:-have], h[have:])
        have *= 2
    return np.minimum(h[:len(h) - n + have], h[n - have:]) if n > have else h


def cut_pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first string and number of strings of each piece, and whether it may repeat a string itself.

    ``ends`` parts the texts, whose strings stay within them. A string that
    occurs twice in a piece repeats all between, so the gram that gives
    the key soon begins a string, and the next string still has this key.
    """
    gram = max(1, min(GRAM_BYTES, length // 2))
    keys, starts, counts, own = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for at in range(0, len(data) - length + 1, SLICE_BYTES):
        part = data[at:at + SLICE_BYTES + length - 1]
        grams = _string_hashes(part, gram, 11)
        key = _smallest(grams, length - gram + 1)
        # a piece ends where the key changes, where a text ends, and where its last string begins
        edges = np.concatenate([ends, ends - length + 1]) - at
        turns = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, edges[(edges > 0) & (edges < len(key))]])
        turns = np.unique(turns)
        size, cuts = np.diff(turns, append=len(key)), np.arange(0, len(key), PIECE_STRINGS)
        turns = np.union1d(turns, cuts[size[np.searchsorted(turns, cuts, "right") - 1] > PIECE_STRINGS])
        whole = at + turns + length <= ends[np.searchsorted(ends, at + turns, "right")]
        keys.append(key[turns][whole])
        starts.append(at + turns[whole])
        counts.append(np.diff(turns, append=len(key))[whole])
        own.append(np.logical_or.reduceat((grams[:len(key)] == key) & (np.append(key[1:], key[-1:]) == key), turns)[whole])
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(counts), np.concatenate(own)


def _shared_keys(docs: DataFrame, length: int) -> np.ndarray:
    """Bits of the keys that occur more than once, in a table of fixed size: a set bit may be wrong, an unset one never is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, _, own = cut_pieces(*_text_of(batch.column(0)), length)
            keys, n = np.unique(np.concatenate([keys, keys[own]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.minimum(n, 2))], ["key", "n"])

    shared = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    rows = (shared.groupBy(F.expr(f"shiftright(key & {(1 << KEY_BITS) - 1}, 6)").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (KEY_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """(key, id, start, end, text, own) of all pieces whose key may occur more than once; ``own`` if a piece may repeat a string itself."""
    table = _shared_keys(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _text_of(batch.column(1))
            key, start, n, own = cut_pieces(data, ends, length)
            low = key & np.uint64((1 << KEY_BITS) - 1)
            known = (table[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
            key, start, n, own = key[known], start[known], n[known], own[known]
            owner, raw = np.searchsorted(ends, start, "right") - 1, data.tobytes()
            end = start + n + length - 1
            texts = pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0).take(pa.array(owner)), pa.array(start - ends[owner]), pa.array(end - ends[owner]), texts, pa.array(own)],
                                             ["key", "id", "start", "end", "text", "own"])

    return docs.select("id", "text").mapInArrow(cut, "key long, id long, start long, end long, text binary, own boolean")


def _later(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Rows that aren't at one of the first places; places differ, so no hot value gathers in one task."""
    return rows.join(first, ["id", "start"], "left_anti")


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each of the ascending ``starts`` also begin at an earlier one."""
    rank, size = data.astype(np.uint64), 1
    while size * 2 <= length:  # ranks of twice as many bytes follow from those of two halves
        pair = rank[:-size] * (rank.max() + np.uint64(1)) + rank[size:]
        size *= 2
        # eight bytes fit into a number, so sorting can wait until then
        rank = pair if size < 8 else np.unique(pair, return_inverse=True)[1].astype(np.uint64)
    suffix = rank[starts] * (rank.max() + np.uint64(1)) + rank[starts + length - size]
    order = np.argsort(suffix, kind="stable")
    found = np.zeros(len(starts), bool)
    found[order[1:]] = suffix[order[1:]] == suffix[order[:-1]]
    return found


def _compare(length: int):
    """Function that finds repeated strings among the different pieces of some keys: (id, start, end) of what they cover."""
    def compare(table: pa.Table) -> pa.Table:
        _, at, n = np.unique(table["key"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array((n[at] > 1) | table["own"].to_numpy())).sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
        if not len(table):
            return pa.table({"id": pa.array([], pa.int64()), "start": pa.array([], pa.int64()), "end": pa.array([], pa.int64())})
        data, ends = _text_of(table["text"].chunk(0))
        n = np.diff(ends) - length + 1
        piece = np.repeat(np.arange(len(n)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        again = repeated_strings(data, ends[piece] + within, length)
        # neighbouring repeated strings of a piece are one stretch
        piece, within = piece[again], within[again]
        new = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(within, prepend=-1) != 1))
        last = np.append(new[1:], len(piece))[:len(new)] - 1
        base = table["start"].to_numpy()[piece[new]]
        return pa.table({"id": table["id"].to_numpy()[piece[new]], "start": base + within[new], "end": base + within[last] + length})

    return compare


def _crowded_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many different pieces: each string has its own key, so the work spreads evenly."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _text_of(batch.column(2))
            n = np.diff(ends) - length + 1
            piece = np.repeat(np.arange(len(n)), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = ends[piece] + within
            one, other = (_string_hashes(data, length, seed)[at].view(np.int64) if len(at) else np.zeros(0, np.int64) for seed in (12, 13))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(piece)), pa.array(batch.column(1).to_numpy()[piece] + within), pa.array(one), pa.array(other)],
                                             ["id", "start", "one", "other"])

    rows = stored(pieces.select("id", "start", "text").mapInArrow(strings, "id long, start long, one long, other long"), "strings")
    first = rows.groupBy("one", "other").agg(F.min(F.struct("id", "start")).alias("at")).select("at.*")
    return _later(rows, first).select("id", "start", (F.col("start") + length).alias("end"))


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(id, start, end) of stretches of bytes that begin earlier too, for documents (id, text); stretches may overlap."""
    pieces = stored(_pieces(docs, length), "pieces")
    first = stored(pieces.groupBy("key", "text").agg(F.min(F.struct("id", "start")).alias("at"), F.bool_or("own").alias("own")).select("key", "text", "own", "at.*"), "first-pieces")
    copies = _later(pieces.select("id", "start", "end"), first.select("id", "start"))

    # most keys have one piece that repeats nothing of itself, so there is nothing to compare
    keys = stored(first.groupBy(F.col("key").alias("id")).agg(F.count("*").alias("n"), F.bool_or("own").alias("own")).where("n > 1 or own"), "piece-keys")
    first = first.where(likely_among(keys)(F.col("key")))
    crowded = keys.where(F.col("n") > CROWDED)
    tasks = max(1, -(-(keys.agg(F.sum("n")).first()[0] or 0) // TASK_PIECES))
    if crowded.isEmpty():
        return copies.unionAll(_compared(first, tasks, length))
    # the test may take other keys as crowded too, but always all pieces of a key
    split = likely_among(crowded)(F.col("key"))
    return copies.unionAll(_compared(first.where(~split), tasks, length)).unionAll(_crowded_strings(first.where(split), length))


def _compared(pieces: DataFrame, tasks: int, length: int) -> DataFrame:
    return pieces.groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks))).applyInArrow(_compare(length), "id long, start long, end long")


def _without(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """What is left of each text, and the runs of bytes that went."""
    kept, removed = [], []
    for text, cuts in zip(texts, stretches):
        text, runs = text.as_py() or b"", []
        ends = np.array([(c["start"], c["end"]) for c in cuts.as_py() or ()], np.int64).reshape(-1, 2)
        for start, end in ends[np.argsort(ends[:, 0])].tolist():
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], end)
            else:
                runs.append({"start": start, "end": end})
        edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(runs)
    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, runs)], ["kept", "removed"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that stay, and ``removed``, the runs of bytes that went.

    Columns with these names are replaced. Texts count as UTF-8, so a run may
    begin or end within a character. A null text is empty. Matches
    never run from one document into the next. Rows that repeat an id should hold the same text;
    they count as one document. A document with a null id keeps its whole text and makes no other one's a repeat.
    """
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    cuts = stored(repeated_stretches(named, length).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("cuts")), "cuts")
    remove = F.arrow_udf(_without, "kept binary, removed array<struct<start:long,end:long>>")
    # only documents that lose something are shuffled
    mark, cut = unused_name(docs, "cut"), unused_name(docs, "found")
    whole = F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b""))
    marked = docs.withColumn(mark, F.coalesce(likely_among(cuts)(F.col(key)) & F.col(key).isNotNull(), F.lit(False)))
    clean = marked.where(~F.col(mark)).withColumns({"kept": whole, "removed": F.array().cast("array<struct<start:bigint,end:bigint>>")}).drop(mark)
    ids = cuts.select(F.col("id").alias(unused_name(docs, "cut_id")), F.col("cuts").alias(unused_name(docs, "cuts")))
    rest = marked.where(F.col(mark)).join(ids, F.col(key).cast("long") == F.col(ids.columns[0]), "left").withColumn(cut, remove(whole, F.col(ids.columns[1])))
    rest = rest.withColumns({"kept": F.col(cut)["kept"], "removed": F.col(cut)["removed"]}).drop(mark, cut, *ids.columns)
    return clean.unionByName(rest)
