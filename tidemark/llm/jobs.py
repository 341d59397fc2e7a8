"""Corpus jobs: each applies one operator to a whole table below a folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe, exact_dedup, hidden_markov, jaccard_join, minhash_dedup, packing, passages, secret_scan, shard_tree, toxicity,
    vp_tree,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among the documents, with the row that stays of each group."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document by its id, its place there, and its shard after one is added."""
    return shard_tree.assign_shards(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents' tokens lie in sequences of 2048, with a checksum of each piece."""
    return packing.pack_documents(_table(spark, root, "documents")).drop("ids")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the documents' tokens and of the text decoded from them."""
    decoded = bpe.decode_tokens(bpe.encode_texts(_table(spark, root, "documents")), marks=True)
    return decoded.mapInArrow(_token_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _token_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and SHA-256 of each row's ids, as little-endian 32-bit integers, and SHA-256 of its text."""
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        doc_ids, ids, texts = batch.columns
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids, pa.array([len(i) for i in ids], pa.int64()),
                pa.array([sha(i.values.to_numpy().astype("<i4", copy=False)) for i in ids], pa.string()),
                pa.array([sha(t.as_buffer()) for t in texts], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The documents' toxicity, learnt from the labels of three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.toxicity_scores(docs, toxicity.toxicity_model(docs, labels))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the documents; a document's source is both its repository and its owner."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vp_tree.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of the documents, learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = hidden_markov.score_texts(_table(spark, root, "documents"), ~held_out)
    return scored.withColumn("learnt", ~F.col("learnt")).withColumnRenamed("learnt", "held_out")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their 5-word shingles."""
    return jaccard_join.similar_texts(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages of 13 words or more that earlier ones have."""
    return passages.remove_repeated_passages(_table(spark, root, "documents")).drop("kept_text")


def edited_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and the one to keep of each."""
    return minhash_dedup.near_duplicates(_table(spark, root, "documents"))
