"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages that stand elsewhere
already are cut out, sources are interleaved by their weights, and what is left is packed into sequences.
Each stage's result is written as Parquet, and the next one reads it.

Null and empty texts are clean, near-duplicates of each other and hold no passage, so one of them is packed, as a single
closing token.  Of rows with equal id and text one stays.  Further columns pass through all stages but the last, which returns
places.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import mixing, simhash, suffix_dedup, toxicity
from cumulus.llm.queries import pack_mixed_documents, toxicity_model
from cumulus.plans.storage import new_run_dir


def _small_batches(spark: SparkSession) -> None:
    """Let texts go to Python workers in batches of 4 MB at most.

    The session's limit counts rows, and ten thousand long texts fill memory on both sides, in every stage anew.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half.  Labels come from the folder's `labels` table."""
    _small_batches(spark)
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "toxicity"
    while score in map(str.lower, docs.columns):  # a column of that name is the user's
        score += "_"
    return toxicity.score(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    _small_batches(spark)
    return simhash.keep_one(docs, shingle=3, radius=3)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier place has already."""
    _small_batches(spark)
    return suffix_dedup.remove_repeats(docs, min_words=50)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their places in an order that interleaves the sources by their weights."""
    _small_batches(spark)
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, which follow the mix."""
    _small_batches(spark)
    return pack_mixed_documents(docs)


STAGES = [
    ("toxicity", clean),
    ("near duplicates", distinct),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    folder = new_run_dir(spark, label="corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
