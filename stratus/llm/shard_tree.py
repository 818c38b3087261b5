"""Place rows in weighted shards by descending a tree of regions, racks and shards.

At every level each child draws a number from a hash of the row's key and the
child's own name, divided by the child's weight, and the smallest draw wins. A
change of weight therefore moves rows only into or out of the subtree whose
weight changed. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import stored

RACKS, RACK_SHARDS = 4, 2  # racks in a founding region, shards in a rack


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def founded(shards: int, added: int = 0) -> list[Shard]:
    """Shards 0 to ``shards - 1`` in regions of eight, then ``added`` ones, each in a region of its own.

    A shard that joins a fleet alone in its region takes rows only into itself;
    all other subtrees keep their weights and so their rows.
    """
    size = RACKS * RACK_SHARDS
    first = [Shard(str(s // size), str(s % size // RACK_SHARDS), s) for s in range(shards)]
    return first + [Shard(f"added-{s}", "0", s) for s in range(shards, shards + added)]


def _children(shards: list[Shard]) -> list[dict[str, dict[str, float]]]:
    """For each level, the weights of the children of each node by path."""
    levels: list[dict[str, dict[str, float]]] = [defaultdict(lambda: defaultdict(float)) for _ in range(3)]
    for s in shards:
        region, rack = s.region, f"{s.region}/{s.rack}"
        for level, parent, child in ((0, "", region), (1, region, rack), (2, rack, f"{rack}/{s.shard}")):
            levels[level][parent][child] += s.weight
    return levels


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard number of each key; a null key is a key like any other, and shards of weight 0 get nothing."""
    text = key.cast("string")
    node = F.lit("")
    for level in _children(shards):
        known = F.create_map(*[x for parent, weights in level.items() for x in (
            F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in weights.items() if w > 0]))])

        def draw(child: Column) -> Column:
            chance = (F.shiftrightunsigned(F.xxhash64(text, child["name"]), 11) + 0.5) / float(1 << 53)
            return F.struct((-F.ln(chance) / child["weight"]).alias("draw"), child["name"].alias("name"))

        node = F.array_min(F.transform(F.element_at(known, node), draw))["name"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def number_slots(placed: DataFrame, shard: str, order: list[str], part: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    ``part`` is a column that deals the rows of a shard over many tasks. Rows
    are ordered by part, then by ``order``; a count for each shard and part gives
    where its numbers start, so no task holds a whole shard.
    """
    counts = placed.groupBy(shard, part).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(shard).orderBy(part)
    starts = counts.select(shard, part, (F.sum("n").over(earlier) - F.col("n")).alias("first_slot"))
    within = Window.partitionBy(shard, part).orderBy(*order)
    return (placed.withColumn(slot, F.row_number().over(within) - 1).join(starts, [shard, part])
            .withColumn(slot, F.col(slot) + F.col("first_slot")).drop("first_slot"))


def sharded_documents(docs: DataFrame, shards: list[Shard], grown: list[Shard], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, slot and digest of every document, and its shard in the ``grown`` fleet.

    The size is the text's length in UTF-8 bytes plus 8 for the key; a null text
    has no bytes and the checksum of an empty one. Equal rows get slots of their own.
    """
    found = docs.select(F.col(key), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
                        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).alias("text_crc32"),
                        shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), grown).alias("grown_shard"),
                        F.spark_partition_id().alias("part"))
    return number_slots(stored(found, "sharded"), "shard", [key, "text_crc32", "size"], "part").drop("part")
