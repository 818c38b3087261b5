"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) of every linked node; the component is its smallest node id.

    Each round turns the links of every node towards its smallest neighbour,
    first those to larger nodes, then those to smaller ones, so even a long
    chain folds into stars in a few rounds. Rounds go on until nothing changes.
    Links to oneself and repeated links are harmless; nulls link nothing.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(links[a].isNotNull() & links[b].isNotNull() & (F.col("u") != F.col("v"))).distinct())
    edges = cut_lineage(edges)
    state = None
    while True:
        # every node's larger neighbours point to its smallest one
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = (both.join(smallest(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # every node and its smaller neighbours point to the smallest of them
        low = smallest(edges)
        edges = cut_lineage(edges.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionAll(low.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
