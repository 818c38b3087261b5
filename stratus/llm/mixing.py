"""Mix overlapping sources to target sizes with as little repetition as possible.

Documents that belong to the same sources are alike for the mix, so they are
summed up by membership pattern. A flow routes the words of each pattern to the
quotas of its sources; each further copy of a pattern costs more than the one
before. A seeded choice of documents then realises each pattern's amount.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import WORD_PATTERN, stored, unused_name

MAX_COPIES = 3
BUCKET_ROWS = 5_000
WEIGHTS = (5, 2, 1)


def source_targets(patterns: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, shared, target) of every source in ``patterns`` (m: its sources, n: its size).

    Sources in code point order, null last, weigh ``weights`` in turn and share the size of all patterns;
    what exceeds ``most`` times a source's size goes to the others by weight. ``shared`` tells
    whether a pattern has the source and others too.
    """
    sources = (patterns.select("n", F.explode("m").alias("source"), (F.size("m") > 1).alias("shared"))
               .groupBy("source").agg(F.sum("n").alias("source_size"), F.max("shared").alias("shared")))
    order = F.col("source").isNull(), F.col("source")
    ranged = stored(sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sources")
    # a source's place is its place in its range after the sizes of the ranges before, of which there are few
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[(place % len(weights)).cast("int")]
    weighed = stored(ranged.join(F.broadcast(starts), "part").withColumn("weight", weight).drop("part", "start"), "weighed")

    total = patterns.agg(F.sum("n")).first()[0] or 0
    level, last = 0.0, None  # size for each unit of weight; it rises as sources reach their limit, until no further one does
    full = F.col("source_size") * most
    while level != last:
        closed = full <= F.lit(level) * F.col("weight")
        sums = weighed.agg(F.sum(F.when(closed, full)).alias("closed"), F.sum(F.when(~closed, F.col("weight"))).alias("open")).first()
        level, last = (total - (sums.closed or 0)) / sums.open if sums.open else level, level
    return weighed.withColumn("target", F.least(full.cast("double"), F.lit(level) * F.col("weight"))).drop("weight")


def route(patterns: list[tuple[float, list[int]]], targets: list[float], most: int = MAX_COPIES) -> list[float]:
    """Amount to take from each pattern (its size, its sources) so that quotas fill at least repetition cost.

    Only copies cost, the first of all patterns less than any second one. So
    the cheapest flow comes from filling quotas copy by copy, along paths that
    may reroute what earlier copies sent.
    """
    sent = [dict.fromkeys(sources, 0.0) for _, sources in patterns]
    users: list[list[int]] = [[] for _ in targets]
    for p, (_, sources) in enumerate(patterns):
        for s in sources:
            users[s].append(p)
    missing = list(targets)
    least = 1e-9 * max([1.0, *targets])
    for _ in range(most):
        for p, (size, _) in enumerate(patterns):
            room = size
            while room > least:
                came: dict[int, tuple[int, int]] = {}  # source: (pattern that reaches it, source that this one leaves)
                queue, seen, end = deque([(p, -1)]), {p}, -1
                while queue and end < 0:
                    q, left = queue.popleft()
                    for s in sent[q]:
                        if s in came:
                            continue
                        came[s] = (q, left)
                        if missing[s] > least:
                            end = s
                            break
                        for other in users[s]:
                            if other not in seen and sent[other][s] > least:
                                seen.add(other)
                                queue.append((other, s))
                if end < 0:
                    break
                steps, s = [], end
                while s >= 0:
                    q, left = came[s]
                    steps.append((q, s, left))
                    s = left
                amount = min([room, missing[end], *(sent[q][left] for q, _, left in steps if left >= 0)])
                for q, s, left in steps:
                    sent[q][s] += amount
                    if left >= 0:
                        sent[q][left] -= amount
                missing[end] -= amount
                room -= amount
    return [sum(x.values()) for x in sent]


def _ends(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """For each pattern, copies that all its documents get, and where one more copy ends in the order of draws.

    Documents up to ``last`` get one more copy, and so does the later one, ``fill``, that best
    makes up for what is then missing. Sums by bucket of draws find the bucket
    where that is, and only its rows are summed one by one.
    """
    buckets = max(1, rows.count() // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.floor(F.col("draw") / float(1 << 63) * buckets))
    every = F.when(F.col("whole") > 0, F.floor(F.col("amount") / F.col("whole") + 1e-9)).otherwise(0)
    wanted = amounts.select("pattern", every.alias("every"), (F.col("amount") - every * F.col("whole")).alias("extra"))
    before = Window.partitionBy("pattern").orderBy("bucket")
    sums = (rows.groupBy("pattern", "bucket").agg(F.sum("size").alias("in_bucket"))
            .withColumn("before", F.sum("in_bucket").over(before) - F.col("in_bucket")).join(wanted, "pattern")
            .where("before <= extra and before + in_bucket > extra"))
    within = Window.partitionBy("pattern", "bucket")
    end = rows.join(sums.drop("in_bucket"), ["pattern", "bucket"]).withColumn("at", F.struct("draw", "size"))
    end = end.withColumn("fits", F.col("before") + F.sum("size").over(within.orderBy("at")) <= F.col("extra"))
    end = end.withColumn("gap", F.col("extra") - F.col("before") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(within))
    off = F.abs(F.col("size") - F.col("gap"))
    ends = end.groupBy("pattern").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("at"))), F.struct((F.min("bucket") / buckets * float(1 << 63)).cast("long").alias("draw"), F.lit(-1).cast("long").alias("size"))).alias("last"),
        F.min_by(F.when(~F.col("fits") & (off < F.col("gap")), F.col("at")), F.when(~F.col("fits") & (off < F.col("gap")), F.struct(off, "at"))).alias("fill"))
    return wanted.select("pattern", "every").join(ends, "pattern", "left")


@dataclass(frozen=True)
class Mix:
    """What to take: a row for each pattern in ``ends``; (source, source_size, target) in ``sources``."""

    ends: DataFrame
    sources: DataFrame
    seed: int

    def copies(self, docs: DataFrame, members: Column, size: Column, key: str, name: str = "copies") -> DataFrame:
        """``docs`` with the number of copies to take of each; only the few rows of ``ends`` are joined."""
        columns = dict(pattern=unused_name(docs, "pattern"), at=unused_name(docs, "at"))
        rows = docs.withColumns({columns["pattern"]: _pattern(members), columns["at"]: F.struct(_draw(key, self.seed).alias("draw"), size.alias("size"))})
        ends = self.ends.select(*[F.col(c).alias(unused_name(docs, f"mix_{c}")) for c in self.ends.columns])
        pattern, every, last, fill = (F.col(c) for c in ends.columns)
        at = F.col(columns["at"])
        more = F.coalesce((at <= last) | F.coalesce(at == fill, F.lit(False)), F.lit(False)).cast("int")
        return (rows.join(ends, F.col(columns["pattern"]) == pattern).withColumn(name, (every + more).cast("int"))
                .drop(*columns.values(), *ends.columns))


def _pattern(members: Column) -> Column:
    return F.to_json(F.struct(F.array_sort(F.array_distinct(members)).alias("m")), {"ignoreNullFields": "false"})


def _draw(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def plan_mix(sized: DataFrame, members: str = "members", size: str = "size", key: str = "doc_id", seed: int = 0,
             weights: tuple[float, ...] = WEIGHTS) -> Mix:
    """Plan copies of documents so that every source comes near its target.

    ``members`` is the array of sources a document belongs to (null is a source
    too). Targets are those of :func:`source_targets`. Documents with equal keys and sizes are
    taken alike, so reruns agree. Where no pattern has further sources beside a source,
    all flow to it comes from its own pattern and is its target. The driver routes the rest: it
    holds a row for each pattern that has a source which others share. ``sized`` is read several times, so give stored rows.
    """
    rows = sized.select(_pattern(F.col(members)).alias("pattern"), F.array_distinct(members).alias("m"), F.col(size).cast("long").alias("size"), _draw(key, seed).alias("draw"))
    patterns = stored(rows.groupBy("pattern").agg(F.first("m").alias("m"), F.sum("size").alias("n")), "patterns")
    sources = stored(source_targets(patterns, weights), "targets")
    whole = F.col("n").cast("double").alias("whole")
    amounts = (patterns.where(F.size("m") == 1).join(sources.where("not shared"), F.col("m")[0].eqNullSafe(F.col("source")))
               .select("pattern", whole, F.col("target").alias("amount")))
    shared = {r.source: r.target for r in sources.where("shared").orderBy("source").collect()}
    if shared:
        place = {s: i for i, s in enumerate(shared)}
        joined = patterns.select("pattern", "m", "n", F.explode("m").alias("s")).join(sources.where("shared"), F.col("s").eqNullSafe(F.col("source")))
        found = joined.select("pattern", "m", "n").distinct().orderBy("pattern").collect()
        routed = route([(float(r.n), [place[s] for s in r.m]) for r in found], list(shared.values()))
        amounts = amounts.unionByName(sized.sparkSession.createDataFrame([(r.pattern, float(r.n), a) for r, a in zip(found, routed)], "pattern string, whole double, amount double"))
    return Mix(stored(_ends(rows.drop("m"), stored(amounts, "amounts")), "mix"), sources.drop("shared"), seed)


def word_count(text: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_copies(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """(``key``, source, size, copies, source_size, target) of every document in a mix of the sources by words."""
    sized = stored(docs.select(F.col(key), F.col(source).cast("string").alias("source"), word_count(text).alias("size")), "sized")
    sized = sized.withColumn("members", F.array("source"))
    mix = plan_mix(sized, key=key, seed=seed)
    copied = mix.copies(sized, F.col("members"), F.col("size"), key).drop("members")
    return copied.join(mix.sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns."""
    sized = stored(docs.select(F.col(key), F.array(F.col(source).cast("string")).alias("members"), word_count(text).alias("size")), "sized")
    copies = unused_name(docs, "copies")
    taken = plan_mix(sized, key=key, seed=seed).copies(docs, F.array(F.col(source).cast("string")), word_count(text), key, copies)
    return taken.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)
