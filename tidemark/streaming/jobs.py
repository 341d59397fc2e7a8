"""Streaming jobs over the session, sales and trial feeds.

Each job reads its feed folder as a file stream with an explicit schema, processes everything
available with ``trigger(availableNow=True)`` and returns the resulting table. State lives in
a checkpoint and tables below the work folder, keyed by the source folder, so rerunning a job
on the same feed resumes instead of starting over, and different feeds never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import studies as st
from tidemark.operators.ingest import batch_key
from tidemark.operators.versions import latest_by_key
from tidemark.session import work_path
from tidemark.sources import SCHEMAS, STORE_COLUMNS, read_table
from tidemark.streaming.upsert import KeyedTable, _exists, file_stream, run_to_end

# Width of the activity windows.
WINDOW = "1 hour"
# Batches after the last snapshot that make a finished run fold its keyed table's change log.
COMPACT_AFTER = 20


def _base(spark: SparkSession, name: str, source: str) -> str:
    return work_path(spark, "streams", name, batch_key(source.rstrip("/")))


def upsert_stream(spark: SparkSession, source: str, table: str, keys: list[str], order: str,
                  base: str, max_files_per_trigger: int | None = None) -> KeyedTable:
    """Stream ``<source>/<table>.parquet`` files into a keyed table at ``base``."""
    schema = SCHEMAS[table]
    target = KeyedTable(spark, f"{base}/table", keys, order, schema)
    stream = file_stream(spark, source, schema, f"{table}*.parquet", max_files_per_trigger)
    run_to_end(stream, target.write_batch, f"{base}/checkpoint")
    target.compact(COMPACT_AFTER)
    return target


def stream_interaction_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions keyed by interaction_id, latest received_at winning, resumable after a stop."""
    base = _base(spark, "interaction_ingest", root)
    table = upsert_stream(spark, root, "interactions", ["interaction_id"], "received_at", base, max_files_per_trigger)
    return table.current()


def stream_daily_sales_upsert(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales rows keyed by (sku_id, date), latest loaded_at winning, including weeks-late loads."""
    base = _base(spark, "daily_sales_upsert", root)
    table = upsert_stream(spark, root, "daily_sales", ["sku_id", "date"], "loaded_at", base, max_files_per_trigger)
    return table.current()


def _window_start(started_at) -> F.Column:
    return F.window(started_at, WINDOW).start


def stream_game_activity_windows(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly activity per game, recomputed for the windows each micro-batch touches.

    A batch writes its sessions to the keyed session table, then recomputes every window that a
    new session or the version it replaces falls in, from the current sessions of those windows
    only. Sessions are merged for the touched keys only: first the ids in the batch (to find the
    versions they replace), then the ids with any version in a touched window (the latest of
    which may lie there), so each batch aggregates what it touches, not the whole table.
    Windows left without sessions get a zero row that the final view drops. Each batch's window
    rows go to their own change folder.
    """
    base = _base(spark, "game_activity_windows", root)
    schema = SCHEMAS["interactions"]
    sessions = KeyedTable(spark, f"{base}/sessions", ["interaction_id"], "received_at", schema)
    windows_path = f"{base}/windows"

    def sink(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("interaction_id").distinct()
        before = sessions.current_for(ids, batch_id) if _exists(spark, f"{sessions.path}/changes") else None
        sessions.write_batch(batch, batch_id)
        touched = batch.select("game_id", _window_start(F.col("started_at")).alias("window_start"))
        if before is not None:
            touched = touched.unionByName(
                before.select("game_id", _window_start(F.col("started_at")).alias("window_start"))
            )
        touched = touched.distinct()
        lo, hi = touched.agg(F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_start"))).first()
        scan = sessions.all_rows()
        if lo is not None:
            # A range the scan can push down: change files and row groups outside it are skipped.
            scan = scan.where((F.col("started_at") >= F.timestamp_micros(F.lit(lo)))
                              & (F.col("started_at") < F.timestamp_micros(F.lit(hi)) + F.expr(f"INTERVAL {WINDOW}")))
        in_touched = scan.withColumn("window_start", _window_start(F.col("started_at"))).join(
            touched, ["game_id", "window_start"], "left_semi").select("interaction_id").distinct()
        current = sessions.current_for(in_touched).withColumn("window_start", _window_start(F.col("started_at")))
        current = current.join(touched, ["game_id", "window_start"], "left_semi")
        agg = current.groupBy("game_id", "window_start").agg(
            F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("players"),
            F.sum("stake").alias("stake"), F.sum("payout").alias("payout"),
        )
        rows = touched.join(agg, ["game_id", "window_start"], "left").fillna(0, subset=["sessions", "players"])
        rows.write.mode("overwrite").parquet(f"{windows_path}/batch_id={batch_id}")

    stream = file_stream(spark, root, schema, "interactions*.parquet", max_files_per_trigger)
    run_to_end(stream, sink, f"{base}/checkpoint")
    sessions.compact(COMPACT_AFTER)
    if not _exists(spark, windows_path):
        return spark.createDataFrame([], "game_id bigint, window_start timestamp, sessions bigint, players bigint, "
                                         "stake double, payout double")
    latest = latest_by_key(spark.read.parquet(windows_path), ["game_id", "window_start"], "batch_id")
    return latest.where(F.col("sessions") > 0).select(
        "game_id", "window_start", "sessions", "players", "stake", "payout"
    )


def stream_study_consolidation(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append first studies of newly arriving study files to a consolidated store.

    Trial rows stream in; each batch keeps rows of listed study files (``tuning_db/<name>.db``),
    the first study per file, and the run's experiment. A study whose name the store already
    holds from another file, or that two files of the batch share, is rejected into a log
    instead of being added. Store folders are keyed by batch id, so a replayed batch rewrites
    its own folders. A file's later studies, and trials that come again in a later batch, are left out when the
    store is read, whatever order they came in.
    """
    base = _base(spark, "study_consolidation", root)
    store, rejected, names = f"{base}/store", f"{base}/rejected", f"{base}/names"
    files = st.study_files(read_table(spark, root, "artifacts"))
    runs = read_table(spark, root, "runs").join(
        read_table(spark, root, "experiments").select("experiment_id", "experiment_name"), "experiment_id", "inner"
    ).select("run_id", "experiment_name")
    fields = {f.name: f for f in SCHEMAS["trials"].fields}
    fields["experiment_name"] = T.StructField("experiment_name", T.StringType(), True)
    store_schema = T.StructType([fields[c] for c in STORE_COLUMNS])

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = st.first_study_per_source(st.trials_of_files(batch, files)).join(runs, "run_id", "inner")
        if _exists(spark, names):
            known = spark.read.schema("run_id string, source string, study_seq int, batch_id long").parquet(names)
            known = known.where(F.col("batch_id") != F.lit(batch_id)).groupBy("run_id", "source").agg(F.min("study_seq").alias("_first"))
            first = first.join(known, ["run_id", "source"], "left").where("_first is null or study_seq <= _first").drop("_first")
        trials = st.dedupe_trials(first).select(*STORE_COLUMNS)
        sources = first.select("study_name", "run_id", "source", "study_seq").distinct()
        if _exists(spark, names):
            # One row per stored study file, not per trial: the check reads a small table.
            stored = spark.read.schema("study_name string, run_id string, source string, batch_id long").parquet(
                names).where(F.col("batch_id") != F.lit(batch_id)).select(
                "study_name", F.col("run_id").alias("_r"), F.col("source").alias("_s"))
            clash = sources.join(stored, "study_name").where(
                (F.col("run_id") != F.col("_r")) | (F.col("source") != F.col("_s"))
            ).select("study_name", "run_id", "source")
        else:
            clash = sources.drop("study_seq").limit(0)
        shared = sources.groupBy("study_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("study_name")
        bad = clash.unionByName(sources.join(shared, "study_name", "left_semi").drop("study_seq")).distinct()
        bad.withColumn("reason", F.lit("study_name_exists")).write.mode("overwrite").parquet(
            f"{rejected}/batch_id={batch_id}")
        good = trials.join(bad, ["study_name", "run_id", "source"], "left_anti")
        good.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("experiment_name", "batch_id").parquet(store)
        # Written after the store: a replay of this batch rewrites both folders the same way.
        sources.join(bad, ["study_name", "run_id", "source"], "left_anti").write.mode("overwrite").parquet(
            f"{names}/batch_id={batch_id}")

    stream = file_stream(spark, root, SCHEMAS["trials"], "trials*.parquet", max_files_per_trigger)
    run_to_end(stream, sink, f"{base}/checkpoint")
    if not _exists(spark, store):
        return spark.createDataFrame([], store_schema)
    rows = spark.read.schema(store_schema).parquet(store).select(*STORE_COLUMNS)
    return st.dedupe_trials(st.first_study_per_source(rows)).select(*STORE_COLUMNS)
