"""The operators of this package applied to a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import bpe, centroids, mixing, packing, simhash, suffix_dedup, top_k, toxicity, vector_join

RANKS = "byte_bpe_50k.tiktoken"
WORDS = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by checksum of the id, is kept for measuring the toxicity model."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict:
    return toxicity.fit(docs, labels, usable=~held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model fitted without the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select(F.col("node").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand at an earlier place too, by word positions."""
    found = suffix_dedup.repeated_passages(_table(spark, folder, "documents"), min_words=50)
    return found.select(F.col("doc").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"),
                        F.col("source").alias("source_doc_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    found = vector_join.near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)
    return found.select(F.col("node").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("node") == F.col("component"), F.lit(True)).alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth one."""
    vectors = top_k.whole_vectors(_table(spark, folder, "embeddings"))
    return top_k.top_k(vectors.where(F.col("id") % 100 == 0), vectors, k=10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix that lifts small sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    return mixing.mix(docs, by=("doc_id", "text_hash")).select("doc_id", "source", "mix_slot", "mix_place")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    pieces = packing.token_pieces(docs, vocabulary).select(
        F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces, ["doc_id", "start", "length", "ids_crc32"])


def pack_mixed_documents(docs: DataFrame, vocabulary: str | None = None, slots: int = 32) -> DataFrame:
    """pack_documents for documents with a place in a mix: the sequences follow the mix, `slots` of its slots at a time."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    placed = docs.select(F.struct("mix_slot", "mix_place", "doc_id").alias("doc"), "text")
    pieces = packing.token_pieces(placed, vocabulary, "doc").select(
        "doc.*", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", F.floor(F.col("doc.mix_slot") / slots).alias("stretch"))
    return packing.pack_in_order(pieces, "stretch", ["mix_slot", "mix_place", "start"]).drop("stretch", "mix_slot", "mix_place")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in eight clusters, with each vector's squared distance and the quality of its cluster and of all."""
    vectors = _table(spark, folder, "embeddings")
    start = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found = centroids.fit(vectors, start, k=8, dims=64, rounds=10)
    long = lambda n: F.lit(n if n < 2**63 else None).cast("long")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.at]
    of_cluster = lambda values, kind: F.element_at(F.array(*values).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return centroids.assign(vectors, found.at, dims=64).select(
        F.col("id").alias("vec_id"), "cluster", "distance", of_cluster([long(n) for n in found.inertia], "long").alias("cluster_inertia"),
        long(sum(found.inertia)).alias("inertia"), of_cluster([F.lit(d) for d in digests], "string").alias("centroid_sha256"))


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORDS)
    ids = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return bpe.decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
