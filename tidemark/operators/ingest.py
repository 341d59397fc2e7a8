"""Offline feature-table ingestion.

Each feature group is an append-only Parquet table of records: the source row plus
``record_id``, ``event_time`` and ``ingested_at``. Inputs are checked against their declared
schemas before anything is written. Rows without a record id or event time go to a rejected
table with a reason. Every run writes one ``batch_id`` partition with dynamic partition
overwrite, so a restarted run replaces its own partial output instead of appending twice,
while other batches stay untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import check_schema


@dataclass(frozen=True)
class FeatureGroup:
    table: str             # source table whose schema the input must have
    record_id: str
    event_time: Callable[[], Column]  # built lazily: Columns need an active session


FEATURE_GROUPS = {
    "user-features": FeatureGroup("players", "user_id", lambda: F.col("updated_at")),
    # A game's event time is its launch day at midnight UTC, whatever the session time zone.
    "game-features": FeatureGroup("games", "game_id", lambda: F.timestamp_seconds(F.unix_date("launched_on") * 86400)),
    "interaction-features": FeatureGroup("interactions", "interaction_id", lambda: F.col("received_at")),
}


def batch_key(batch_id: str) -> str:
    return hashlib.sha1(batch_id.encode()).hexdigest()[:16]


def ingest_feature_groups(spark: SparkSession, inputs: dict[str, DataFrame], store: str, batch_id: str) -> DataFrame:
    """Append each input to its feature group table; returns records and rejects per group."""
    for name, df in inputs.items():
        check_schema(df, FEATURE_GROUPS[name].table)
    key = batch_key(batch_id)
    now = F.current_timestamp()
    schemas = {}
    for name, df in inputs.items():
        spec = FEATURE_GROUPS[name]
        stamped = df.withColumns({
            "record_id": F.col(spec.record_id), "event_time": spec.event_time(), "ingested_at": now,
            "batch_id": F.lit(key),
        })
        reason = (
            F.when(F.col("record_id").isNull(), F.lit("null_record_id"))
            .when(F.col("event_time").isNull(), F.lit("null_event_time"))
        )
        flagged = stamped.withColumn("reject_reason", reason)
        for part, cond in (("records", F.col("reject_reason").isNull()), ("rejected", F.col("reject_reason").isNotNull())):
            out = flagged.where(cond)
            if part == "records":
                out = out.drop("reject_reason")
            schemas[(part, name)] = out.schema
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{store}/{part}/{name}"))
    counts = []
    for name in inputs:
        for part in ("records", "rejected"):
            counts.append(
                # With the schema given, a table that received no rows reads as empty.
                spark.read.schema(schemas[(part, name)]).parquet(f"{store}/{part}/{name}")
                .where(F.col("batch_id") == key)
                .groupBy().count().select(F.lit(name).alias("feature_group"), F.lit(part).alias("part"), "count")
            )
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c)
    return merged.groupBy("feature_group").agg(
        F.sum(F.when(F.col("part") == "records", F.col("count"))).cast("bigint").alias("records"),
        F.sum(F.when(F.col("part") == "rejected", F.col("count"))).cast("bigint").alias("rejected"),
    )
