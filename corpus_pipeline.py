"""Prepares a text corpus for training: from raw documents to packed token sequences.

Each stage takes all documents that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, jaccard_join, packing, secret_scan, toxicity
from tidemark.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the table ``labels``, is below the threshold.

    Raises an error if the labels teach nothing, as every text would then count as toxic.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out(F.col("doc_id")))
    weights = toxicity.toxicity_model(docs, labels)
    if not weights and not docs.isEmpty():
        raise ValueError(f"toxicity can't be learnt: {sf_dir}/labels.parquet has no usable labels of these documents")
    # A column of the documents that is called like the score keeps its values.
    scored = toxicity.toxicity_scores(docs.withColumnRenamed("toxicity", "_given"), weights)
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).drop("toxicity").withColumnRenamed("_given", "toxicity")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    # The id alone may repeat, so a document is known by its id and text together.
    key = lambda sha: F.concat_ws(":", F.col("doc_id"), sha)
    found = exact_dedup.exact_duplicates(docs)
    stay = found.filter("kept").select(key(F.col("text_sha256")).alias("key"))
    bare = exact_dedup.without_spaces(F.coalesce("text", F.lit("")))
    keyed = docs.select(F.struct("*").alias("doc"), key(F.sha2(bare, 256)).alias("key"))
    return keyed.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts.

    An id may repeat with another text, so a document is known by a hash of both.
    """
    key = F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit("")))
    ids = docs.select(F.col("doc_id").alias("id"), key.alias("key"), "text")
    groups = jaccard_join.similar_texts(ids, id_col="key").select(F.col("doc_id").alias("key"), "component_id")
    # A group is named by one of its members' hashes; only members with another one lead to groups of several.
    named = groups.filter("component_id != key")
    named = named.unionByName(named.select(F.col("component_id").alias("key"), "component_id")).distinct()
    members = materialize(named.join(ids.drop("text"), "key"), spark, "corpus_pipeline", "similar", fresh=True)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"].alias("stays"))
    gone = members.join(first, "component_id").filter("key != stays").select(F.struct("key").alias("gone")).distinct()
    return docs.join(gone, key == F.col("gone.key"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths counted again."""
    masked = secret_scan.mask_secrets(docs)
    changed = F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))
    return masked.withColumn("n_chars", changed) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of one length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, "corpus_pipeline", fresh=True)
    return docs
