"""Feature-table ingestion: counts against SQL, schema checks before writing, safe reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tidemark.operators.ingest import ingest_feature_groups
from tidemark.sources import read_table


def test_odd_rows_are_all_kept_and_null_keys_rejected(spark, odd, tmp_path):
    players = read_table(spark, odd, "players")
    # One made-up row without an update time: it must be rejected, not dropped.
    extra = players.limit(1).withColumn("updated_at", F.lit(None).cast("timestamp"))
    out = ingest_feature_groups(spark, {"user-features": players.unionByName(extra)}, str(tmp_path), "b1").first()
    assert (out.records, out.rejected) == (players.count(), 1)
    rejected = spark.read.parquet(str(tmp_path / "rejected" / "user-features")).select("reject_reason").collect()
    assert [r.reject_reason for r in rejected] == ["null_event_time"]


def test_schema_mismatch_fails_before_writing(spark, sf, tmp_path):
    games = read_table(spark, sf, "games")
    bad = read_table(spark, sf, "players").withColumn("birth_year", F.col("birth_year").cast("string"))
    with pytest.raises(ValueError, match="birth_year"):
        ingest_feature_groups(spark, {"game-features": games, "user-features": bad}, str(tmp_path), "b1")
    assert not os.path.exists(tmp_path / "records")


def test_rerun_of_a_batch_appends_nothing_twice(spark, sf, tmp_path):
    games = read_table(spark, sf, "games")
    ingest_feature_groups(spark, {"game-features": games}, str(tmp_path), "b1")
    ingest_feature_groups(spark, {"game-features": games}, str(tmp_path), "b1")
    ingest_feature_groups(spark, {"game-features": games}, str(tmp_path), "b2")
    stored = spark.read.parquet(str(tmp_path / "records" / "game-features"))
    assert stored.count() == 2 * games.count()
    assert stored.select("batch_id").distinct().count() == 2
