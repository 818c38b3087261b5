"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two sets that are similar enough share a shingle within their prefixes, the
first few shingles in an order that all documents agree on (rare ones first).
Documents with equal sets count as one, and those with equal prefixes and sizes
form one group, so candidates are pairs of groups. Only then are groups expanded
and their members compared.

What is wanted are the links' components, so no pair needs comparing once its
documents are known to be connected. A first step compares every group with just
one other, the one it shares most prefix shingles with; that joins up large
families of near copies. The second step compares all candidates that are still
apart, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import likely_among, spare_memory, stored, unused_name
from stratus.llm.shingles import shingle_set
from stratus.operators.components import connected_components

LEVEL_BITS = 21  # the table of shingle frequencies has so many address bits
WINDOW_HASHES = 1 << 21
PARITY_BITS = 1024
SHORT_BITS = 256  # parities that rows of the join by shingles carry; they have to divide the others
LOOK_BACK = 6  # earlier shingles that such a row knows: more of them cost space, fewer let pairs repeat


def _text_bytes(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def shingle_levels(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How common shingles are, as a logarithm, in a table addressed by the first bits of their hash.

    Every task reports the shingles that different documents of its own share;
    one that is common in the corpus meets itself in some task. The table only
    orders shingles, so its fixed size costs candidates, never results.
    """
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()

        def flush() -> pa.RecordBatch:
            h, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(h[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        spare_memory()
        for batch in batches:
            for t in _text_bytes(batch, 0):
                if t and (key := blake2b(t, digest_size=16).digest()) not in seen:
                    seen.add(key)
                    held.append(shingle_set(t, words))
                    size += len(held[-1])
                    if size > WINDOW_HASHES:
                        yield flush()
                        held, size, seen = [], 0, set()
        yield flush()
        held, seen = [], set()
        spare_memory()

    counts = docs.select(text).mapInArrow(shared, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    level = (F.floor(F.log2("n") * 4) + 1).cast("int")
    rows = counts.groupBy(F.shiftrightunsigned("shingle", 64 - LEVEL_BITS).alias("at")).agg(F.max(level).alias("level")).toArrow()
    levels = np.zeros(1 << LEVEL_BITS, np.uint8)
    levels[rows["at"].to_numpy()] = np.minimum(rows["level"].to_numpy(), 255)
    return levels


def needed_overlap(a: Column, b: Column, percent: int) -> Column:
    """Least common shingles of sets with ``a`` and ``b`` ones whose index is ``percent`` or more."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def may_be_similar(a: Callable[[str], Column], b: Callable[[str], Column], percent: int, bits: int = PARITY_BITS) -> Column:
    """False only for sets that can't be similar enough, by their ``size`` and ``odd`` columns.

    Each class of shingles with different parities holds a shingle that only one of the sets has.
    """
    differ = sum((F.bit_count(a("odd")[i].bitwiseXOR(b("odd")[i])) for i in range(bits // 64)), F.lit(0))
    return ((F.least(a("size"), b("size")) * 100 >= F.greatest(a("size"), b("size")) * percent)
            & (differ <= a("size") + b("size") - 2 * needed_overlap(a("size"), b("size"), percent)))


def short_parities(odd: Column) -> Column:
    """Parities of fewer and larger classes: each is made of several, whose parities add up."""
    words, out = PARITY_BITS // 64, SHORT_BITS // 64
    return F.array(*[reduce(Column.bitwiseXOR, [odd[i] for i in range(at, words, out)]) for at in range(out)])


def prefixes(docs: DataFrame, key: str, text: str, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``key``, number of shingles, digest of the whole set, its parities, and the prefix in common order with its own digest.

    Parities tell for 1,024 classes of shingles whether the set has an odd number of them.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spare_memory()
        for batch in batches:
            sizes, wholes, marks, starts, odd = [], [], [], [], [np.zeros(0, np.uint8)]
            for t in _text_bytes(batch, 1):
                h = shingle_set(t or b"", words)
                n = len(h)
                first = h[np.lexsort((h, levels[h >> np.uint64(64 - LEVEL_BITS)]))][:n - -(-n * percent // 100) + 1] if n else h
                sizes.append(n)
                odd.append(np.packbits(np.bincount((h % np.uint64(PARITY_BITS)).view(np.int64), minlength=PARITY_BITS) & 1))
                wholes.append(blake2b(h.tobytes(), digest_size=16).digest() if n else None)
                starts.append(first.view(np.int64))
                marks.append(blake2b(first.tobytes(), digest_size=16).digest())
            offsets = np.cumsum([0, *map(len, starts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(wholes, pa.binary()), pa.array(marks, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (PARITY_BITS // 64)), pa.array(np.concatenate(odd).view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *starts])))],
                ["id", "size", "whole", "mark", "odd", "prefix"])

    return docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(sketch, "id long, size long, whole binary, mark binary, odd array<long>, prefix array<long>")


def _texts_of(docs: DataFrame, key: str, text: str, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents in ``ids``, one row an id.

    Most other documents are sorted out where they are read, so only those that are needed get shuffled.
    """
    found = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return found.where(likely_among(ids)(F.col("id"))).join(ids, "id", "left_semi")


def _linked(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Those of the stored pairs (a, b) whose texts are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "needed")
    texts = stored(_texts_of(docs, key, text, ids).dropDuplicates(["id"]), "texts")

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out, last, held = [], None, None
        for x, y in zip(one.cast(pa.binary()).to_pylist(), other.cast(pa.binary()).to_pylist()):
            if x != last:
                last, held = x, shingle_set(x or b"", words)
            own = shingle_set(y or b"", words)
            common = len(held) + len(own) - len(np.union1d(held, own))
            out.append(100 * common >= percent * (len(held) + len(own) - common) > 0)
        spare_memory()
        return pa.array(out, pa.bool_())

    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .where(similar("text_a", "text_b")).select("a", "b"))


def _candidates(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of variants in different parts that share a prefix shingle and may be similar enough.

    A pair counts at the first shingle that its prefixes share, so what follows there bounds how much
    they have in common. ``before`` holds the last few shingles before a row's own: if these share one, the
    pair has been met there. Otherwise texts with a common passage would pair once for each of its shingles.
    """
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    within_reach = F.least(x("size") - x("at"), y("size") - y("at")) >= needed_overlap(x("size"), y("size"), percent)
    return (apart.where("part != main").alias("x").join(apart.alias("y"), (x("token") == y("token")) & (x("part") != y("part"))
                                                        & ((x("group") != y("group")) | (x("at") == 0)) & ((y("part") == y("main")) | (x("part") < y("part")))
                                                        & within_reach & may_be_similar(x, y, percent, SHORT_BITS) & ~F.arrays_overlap(x("before"), y("before")))
            .select(x("variant").alias("a"), y("variant").alias("b")))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Documents link when the Jaccard index of their shingle sets is ``percent``
    hundredths or more; a component is named by its smallest id. Words are
    parted by spaces and the controls from tab to carriage return; A-Z count as
    a-z. A text with fewer than ``words`` words has its whole sequence as its one
    shingle. A text without words, or null, links with nothing. Rows that
    repeat an id should hold the same text. A row with a null id keeps its own
    count and a null component.
    """
    levels = shingle_levels(docs, text, words)
    found = stored(prefixes(docs, key, text, words, percent, levels), "prefixes")

    # equal sets are one variant, named by its smallest id; equal prefixes and sizes make a group of variants
    variants = stored(found.where("size > 0 and id is not null").groupBy("whole").agg(
        F.min("id").alias("variant"), *[F.first(c).alias(c) for c in ("size", "mark", "odd", "prefix")]), "variants")
    groups = variants.groupBy("size", "mark").agg(F.min("variant").alias("group"), F.first("prefix").alias("prefix"), (F.count("*") > 1).alias("several"))
    members = stored(variants.join(groups.drop("prefix", "several"), ["size", "mark"]).select("variant", "group", "size", "odd"), "members")

    # prefix shingles that more than one group has; the first shingle of a group with several variants also brings these together
    tokens = groups.select("group", "several", F.posexplode("prefix").alias("at", "token"))
    tokens = stored(tokens.withColumn("shared", F.count("*").over(Window.partitionBy("token")) > 1).where("shared or several and at = 0").drop("several"), "tokens")
    shared, tokens = tokens.where("shared").drop("shared"), tokens.drop("shared")

    # first step: each shared shingle leads to the group with most shared shingles, which edits have changed least;
    # each group meets the one that most of its shingles lead to, and each variant the first of its group
    known = shared.groupBy("group").agg(F.count("*").alias("n_shared")).join(members.select(F.col("variant").alias("group"), "size"), "group")
    lead = Window.partitionBy("token").orderBy(F.desc("n_shared"), "size", "group")
    votes = shared.join(known, "group").withColumn("lead", F.first("group").over(lead)).where("lead != group").groupBy("group", "lead").agg(F.count("*").alias("n"))
    first = members.where("variant = group").drop("variant")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    votes = (votes.join(first.alias("x"), votes["group"] == x("group")).join(first.alias("y"), votes["lead"] == y("group"))
             .where(may_be_similar(x, y, percent)).select(votes["group"], votes["lead"], "n"))
    chosen = votes.groupBy("group").agg(F.max_by("lead", F.struct("n", "lead")).alias("a")).select("a", F.col("group").alias("b"))
    within = members.where("variant != group").select(F.col("group").alias("a"), F.col("variant").alias("b"))
    first_links = _linked(stored(chosen.unionAll(within), "first-pairs"), docs, key, text, words, percent)
    joined = stored(connected_components(first_links), "joined")

    # second step: all candidates still apart; groups whose members are in several parts count once for each
    parts = stored(members.join(joined.withColumnRenamed("id", "variant"), "variant", "left").withColumn("part", F.coalesce("component", "variant")).drop("component"), "parts")
    units = tokens.join(parts.select("group", "part").distinct(), "group")
    shares = units.groupBy("token", "part").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("token").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("n_parts")).where("n_parts > 1").select("token", "main")
    earlier = Window.partitionBy("group", "part").orderBy("at").rowsBetween(-LOOK_BACK, -1)
    units = units.join(mixed, "token").withColumn("before", F.collect_list("token").over(earlier))
    # expand groups to their members, which carry short parities
    apart = stored(units.join(parts.withColumn("odd", short_parities(F.col("odd"))), ["group", "part"]), "apart")
    pairs = stored(_candidates(apart, percent).distinct(), "near-pairs")
    pairs = (pairs.join(members.alias("x"), F.col("a") == x("variant")).join(members.alias("y"), F.col("b") == y("variant"))
             .where(may_be_similar(x, y, percent)).select("a", "b"))
    second_links = _linked(stored(pairs, "second-pairs"), docs, key, text, words, percent)

    # parts that a later link connects, then every document by its variant
    links = joined.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(second_links)
    merged = connected_components(links)
    final = (variants.select("whole", "variant").join(merged.withColumnRenamed("id", "variant"), "variant", "left")
             .select("whole", F.coalesce("component", "variant").alias("component")))
    return (found.select("id", "size", "whole").join(final, "whole", "left")
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of :func:`similar_documents`, the one with the smallest id.

    Of rows that repeat an id one stays; rows without an id stay.
    """
    found = stored(similar_documents(docs, key, text, words, percent), "components")
    doubtful = stored(found.where("id is not null").groupBy("id").agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
                      .where("n > 1 or first != id"), "doubtful")
    maybe = F.coalesce(likely_among(doubtful)(F.col(key)) & F.col(key).isNotNull(), F.lit(False))
    mark = unused_name(docs, "maybe")
    marked = docs.withColumn(mark, maybe)
    rest = marked.where(F.col(mark)).drop(mark)
    exact = rest[key].cast("long") == doubtful["id"]
    repeated = rest.join(doubtful.where("first = id"), exact, "left_semi").dropDuplicates([key])
    return marked.where(~F.col(mark)).drop(mark).unionByName(rest.join(doubtful, exact, "left_anti")).unionByName(repeated)
