"""Streams end equal to the batch results, and resume after a stop without loss or repeats."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemark.operators.engagement import game_daily_activity, latest_sessions
from tidemark.plans import engagement, sales
from tidemark.sources import SCHEMAS, read_table
from tidemark.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _split_feed(src_root: str, table: str, order: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in arrival order into fresh folders, one per part."""
    tab = pq.read_table(os.path.join(src_root, f"{table}.parquet")).sort_by(order)
    step = -(-tab.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(tempfile.mkdtemp(prefix="tidemark-feed-"), f"{table}_{i:03d}.parquet")
        pq.write_table(tab.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_interaction_stream_matches_batch(spark, odd):
    streamed = jobs.stream_interaction_ingest(spark, odd)
    batch = engagement.latest_interactions(spark, odd)
    cols = ["interaction_id", "received_at"]
    assert _rows(streamed, cols) == _rows(batch, cols)


@pytest.mark.parametrize("compact_after", [20, 1])
def test_sales_stream_resumes_after_stop(spark, odd, monkeypatch, compact_after):
    # With 1, the first run folds its batches into a snapshot that the second run builds on.
    monkeypatch.setattr(jobs, "COMPACT_AFTER", compact_after)
    parts = _split_feed(odd, "daily_sales", "loaded_at", 4)
    feed = tempfile.mkdtemp(prefix="tidemark-feed-")
    # First run sees half of the feed, as if the job stopped there.
    for p in parts[:2]:
        shutil.copy(p, os.path.join(feed, os.path.basename(p)))
    jobs.stream_daily_sales_upsert(spark, feed, max_files_per_trigger=1)
    for p in parts[2:]:
        shutil.copy(p, os.path.join(feed, os.path.basename(p)))
    streamed = jobs.stream_daily_sales_upsert(spark, feed, max_files_per_trigger=1)
    batch = sales.latest_daily_sales(spark, odd)
    cols = ["sku_id", "date", "loaded_at"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert streamed.count() == streamed.select("sku_id", "date").distinct().count()


def test_window_stream_matches_batch_hours(spark, odd):
    from pyspark.sql import functions as F

    parts = _split_feed(odd, "interactions", "received_at", 3)
    feed = tempfile.mkdtemp(prefix="tidemark-feed-")
    for p in parts:
        shutil.copy(p, os.path.join(feed, os.path.basename(p)))
    streamed = jobs.stream_game_activity_windows(spark, feed, max_files_per_trigger=1)
    sessions = latest_sessions(read_table(spark, odd, "interactions"))
    hourly = sessions.withColumn("started_at", F.date_trunc("hour", "started_at"))
    batch = game_daily_activity(hourly)
    # Same totals per game: hourly windows partition the sessions exactly.
    want = {r.game_id: (r.s, r.p) for r in batch.groupBy("game_id").agg(
        F.sum("sessions").alias("s"), F.round(F.sum("stake"), 6).alias("p")).collect()}
    got = {r.game_id: (r.s, r.p) for r in streamed.groupBy("game_id").agg(
        F.sum("sessions").alias("s"), F.round(F.sum("stake"), 6).alias("p")).collect()}
    assert got == want
    assert streamed.count() == sessions.select("game_id", F.date_trunc("hour", "started_at")).distinct().count()


def test_study_stream_rejects_known_names(spark, odd):
    from pyspark.sql import functions as F

    from tidemark.operators import studies as st
    from tidemark.session import work_path

    feed = tempfile.mkdtemp(prefix="tidemark-feed-")
    for p in _split_feed(odd, "trials", "datetime_start", 4):
        shutil.copy(p, os.path.join(feed, os.path.basename(p)))
    for t in ("artifacts", "runs", "experiments"):
        shutil.copy(os.path.join(odd, f"{t}.parquet"), os.path.join(feed, f"{t}.parquet"))
    store = jobs.stream_study_consolidation(spark, feed, max_files_per_trigger=1)
    per_name = store.groupBy("study_name").agg(F.countDistinct("run_id", "source").alias("n"))
    assert per_name.where("n > 1").count() == 0
    assert store.count() > 0

    rejected = spark.read.parquet(work_path(spark, "streams", "study_consolidation", jobs.batch_key(feed), "rejected"))
    files = {tuple(r) for r in store.select("study_name", "run_id", "source").distinct().collect()}
    refused = {tuple(r) for r in rejected.select("study_name", "run_id", "source").distinct().collect()}
    runs = read_table(spark, odd, "runs").join(
        read_table(spark, odd, "experiments").select("experiment_id", "experiment_name"), "experiment_id")
    expected = st.select_experiment_trials(runs, read_table(spark, odd, "artifacts"), read_table(spark, odd, "trials"),
                                           dedupe=False)
    want = {tuple(r) for r in expected.select("study_name", "run_id", "source").distinct().collect()}
    assert refused and not (files & refused)
    # Trial dedupe may keep one name of a file whose repeats differ, so stored files are a subset.
    assert files <= want and refused <= want
    assert {(r, s) for _, r, s in files | refused} == {(r, s) for _, r, s in want}


def test_keyed_table_compaction_keeps_the_latest_versions(spark, tmp_path):
    from pyspark.sql import types as T

    from tidemark.streaming.upsert import KeyedTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("t", T.LongType())])
    table = KeyedTable(spark, str(tmp_path / "kt"), ["k"], "t", schema)
    batches = [
        [(1, "a", 1), (2, "b", 1), (1, "a2", 3)],
        [(2, "b2", 2), (3, "c", 1)],
        [(1, "old", 2), (4, None, 5)],  # a late, older version of key 1 must not win
        [(3, "c2", 4), (5, "e", 1)],
    ]
    seen = []
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, schema), i)
        seen += rows
        if i == 1:
            assert table.compact(min_batches=2)
            assert not table.compact(min_batches=1)
    want = {}
    for k, v, t in seen:
        if k not in want or t > want[k][1]:
            want[k] = (v, t)
    got = {r.k: (r.v, r.t) for r in table.current().collect()}
    assert got == want
    assert table.changes(1).select("batch_id").distinct().count() == 2
    some = spark.createDataFrame([(1,), (3,)], "k long")
    assert {r.k: (r.v, r.t) for r in table.current_for(some).collect()} == {1: want[1], 3: want[3]}


def test_stream_reads_a_table_stored_as_a_folder(spark, odd, tmp_path):
    sessions = read_table(spark, odd, "interactions")
    sessions.repartition(3).write.parquet(f"{tmp_path}/interactions.parquet")
    got = jobs.stream_interaction_ingest(spark, str(tmp_path))
    assert got.count() == latest_sessions(sessions).count() > 0


def test_window_stream_restarts_between_its_writes(spark, odd, monkeypatch):
    feed = tempfile.mkdtemp(prefix="tidemark-feed-")
    for p in _split_feed(odd, "interactions", "received_at", 3):
        shutil.copy(p, os.path.join(feed, os.path.basename(p)))
    write, stopped = jobs.KeyedTable.write_batch, []

    def stop_once(self, batch, batch_id):
        write(self, batch, batch_id)
        if batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(jobs.KeyedTable, "write_batch", stop_once)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.stream_game_activity_windows(spark, feed, max_files_per_trigger=1)
    got = jobs.stream_game_activity_windows(spark, feed, max_files_per_trigger=1)
    whole = jobs.stream_game_activity_windows(spark, odd)
    assert stopped
    key = lambda df: sorted((r.game_id, r.window_start, r.sessions, r.players, round(r.stake or 0, 6)) for r in df.collect())
    assert key(got) == key(whole)


def test_study_stream_judges_files_against_the_store(spark, tmp_path, monkeypatch):
    from datetime import datetime, timezone

    at, place = datetime(2025, 1, 1, tzinfo=timezone.utc), "tuning_db/study.db"
    trial = lambda run, seq, name, n: (run, place, seq, name, n, "COMPLETE", 1.0, {}, at, at)
    parts = [
        [trial("r1", 1, "second", 0), trial("r2", 0, "b", 0)],
        [trial("r1", 0, "first", 0), trial("r2", 0, "b", 0), trial("r2", 0, "b", 1), trial("r2", 1, "later", 5)],
        [trial("r1", 0, "first", 0), trial("r1", 1, "second", 1)],
    ]
    save = lambda rows, table, name: spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    save([(r, place, False, 1, at) for r in ("r1", "r2")], "artifacts", "artifacts")
    save([(r, "7", r, "FINISHED", at, at, {}) for r in ("r1", "r2")], "runs", "runs")
    save([("7", "seven", "active", at)], "experiments", "experiments")
    for i, rows in enumerate(parts):
        save(rows, "trials", f"trials{i}")
        for file in (tmp_path / f"trials{i}.parquet").glob("part-*"):
            os.utime(file, (i + 1, i + 1))  # the stream takes the oldest first
    # Each batch runs twice, as after a stop before it was marked as done.
    run = jobs.run_to_end
    monkeypatch.setattr(jobs, "run_to_end", lambda stream, sink, *a: run(stream, lambda b, i: (sink(b, i), sink(b, i)), *a))
    store = jobs.stream_study_consolidation(spark, str(tmp_path), max_files_per_trigger=1)
    assert sorted((r.run_id, r.study_name, r.trial_number) for r in store.collect()) == [("r1", "first", 0), ("r2", "b", 0), ("r2", "b", 1)]
