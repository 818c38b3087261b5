"""Corpus jobs over a folder of Parquet tables; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (cover_tree, graph_search, host_trust, jaccard_join, language_id, mixing, piece_codec, quality, repeated_passages,
                         shard_tree, token_archive, vector_codes)
from stratus.llm.common import id_remainder, stored
from stratus.llm.vectors import finite
from stratus.session import work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned on about two thirds of them.

    Documents whose id hash leaves remainder 1 of 3 are held out: they teach
    nothing, so the prediction on them measures accuracy.
    """
    docs = _table(spark, base_dir, "documents").withColumn("held_out", id_remainder(F.col("doc_id"), 3) == 1)
    profiles = language_id.learn_profiles(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned on the labels of about four fifths of them.

    Documents whose id hash leaves remainder 0 of 5 are held out of learning.
    A score of 0.3 or more predicts label 1.
    """
    docs = _table(spark, base_dir, "documents").withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 0)
    model = quality.fit_quality(docs.where(~F.col("held_out")), _table(spark, base_dir, "labels"))
    return (quality.score_quality(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the token ids of all documents and read it back: each one's place, length and checksum."""
    docs = _table(spark, base_dir, "documents")
    ids = token_archive.token_ids(F.col("text"), token_archive.default_tokenizer(), "<u2")
    path = work_dir(spark, "token-archive")
    token_archive.write_archive(stored(docs.select("doc_id", ids.alias("ids")), "token-ids"), path, end_id=0, kind="<u2")
    return token_archive.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into pieces and decode it again: id count and digests of both directions."""
    found = piece_codec.encode_and_decode(F.col("text"), piece_codec.default_model())
    return (_table(spark, base_dir, "documents").select("doc_id", found.alias("pieces"))
            .select("doc_id", F.expr("cast(length(pieces.ids) / 4 as long)").alias("n_tokens"),
                    F.sha2("pieces.ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("pieces.decoded", "UTF-8"), 256).alias("decoded_sha256")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents over 24 shards by key, and show where a 25th shard would take them."""
    placed = shard_tree.sharded_documents(_table(spark, base_dir, "documents"), shard_tree.founded(24), shard_tree.founded(24, added=1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document, repeats included."""
    mixed = mixing.document_copies(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every document when 90 % similar ones, by runs of three words, are linked."""
    found = jaccard_join.similar_documents(_table(spark, base_dir, "documents"), words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


PAGE_RULES = [host_trust.Rule("com/", "allow"), host_trust.Rule("example.com/en/", "block"), host_trust.Rule("www.example.com/en/", "allow"),
              host_trust.Rule("net/es/", "block"), host_trust.Rule("net/fr/", "block")]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page, by rule where one fits its url, else by the distrust that reaches its host."""
    return host_trust.judge_pages(_table(spark, base_dir, "pages"), PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "distrust")


def embedding_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every vector when cosines of 0.95 or more link; one of each component is kept."""
    found = cover_tree.similar_vectors(_table(spark, base_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.equal_null("id", "component_id").alias("kept"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for each query vector: those whose id is divisible by 20."""
    vectors = _table(spark, base_dir, "embeddings")
    index = graph_search.build_index(vectors, "vec_id", "embedding")
    found = graph_search.nearest(index, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and runs that every document loses when strings of 100 bytes stay only where they occur first."""
    found = repeated_passages.without_repeats(_table(spark, base_dir, "documents"))
    kept, removed = F.length("kept").cast("long"), F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)")
    return found.select("doc_id", (kept + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, its error, and the errors summed over its label."""
    vectors = _table(spark, base_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors, "vec_id", "embedding")
    coded = vectors.where(finite(F.col("embedding"))).select("vec_id", "label", vector_codes.vector_code(F.col("embedding"), books).alias("found"))
    coded = stored(coded.select("vec_id", "label", "found.*"), "codes")
    sums = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("of_label")), "left")
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")))
