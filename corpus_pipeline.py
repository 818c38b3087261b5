"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns a DataFrame. :func:`run` writes every stage's result as Parquet
in the shared checkpoint folder and gives the next stage what it reads back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import jaccard_join, language_id, mixing, piece_codec, quality
from stratus.llm.common import stored, unused_name

LEAST_FIT = 0.3  # texts that fit their best language less than this are in none that was learned
LEAST_QUALITY = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those in no known language."""
    found = unused_name(docs, "found")
    judged = docs.withColumn(found, language_id.language_of(F.col("text"), language_id.learn_profiles(docs)))
    return judged.where((F.col(found)["language"] != language_id.UNDETERMINED) & (F.col(found)["score"] >= LEAST_FIT)).drop(found)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents written like those labelled as bad."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(quality.quality_of(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: runs of five words, similarity 0.8 or more."""
    return jaccard_join.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document, as little-endian unsigned 32-bit integers with begin and end."""
    encoded = docs.select("doc_id", "lang", "source", piece_codec.encode_pieces(F.col("text"), piece_codec.default_model()).alias("piece_ids"))
    return encoded.withColumn("n_tokens", F.expr("cast(length(piece_ids) / 4 as long)"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
