"""Tracking tables: experiments, runs and artifact listings.

Runs are selected with joins against the experiments dimension instead of per-run service
calls, and artifact listings are filtered as a table, so every run is handled in the same
distributed pass and a run without files becomes a row instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.common import top_level_name
from tidemark.operators.versions import latest_by_key

RUN_COLUMNS = ["run_id", "experiment_id", "experiment_name", "run_name", "status", "start_time", "end_time", "params"]


def experiment_ids(experiments: DataFrame, names: list[str]) -> DataFrame:
    """The experiments with these exact names; raises ``ValueError`` naming any unknown one.

    The check collects at most one row per requested name.
    """
    found = experiments.where(F.col("experiment_name").isin(*names)).select("experiment_id", "experiment_name")
    present = {r.experiment_name for r in found.select("experiment_name").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"Experiment {missing[0]} not found")
    return found


def experiment_runs(experiments: DataFrame, runs: DataFrame, names: str | list[str]) -> DataFrame:
    """All runs of the named experiment(s), any status, with ``experiment_name``."""
    names = [names] if isinstance(names, str) else list(names)
    exp = experiment_ids(experiments, names)
    return runs.join(exp, "experiment_id", "inner").select(*RUN_COLUMNS)


def runs_with_names(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Runs with their experiment's name; NULL when the experiment is unknown."""
    names = experiments.select("experiment_id", "experiment_name")
    return runs.join(names, "experiment_id", "left")


def listing(artifacts: DataFrame) -> DataFrame:
    """One row per (run_id, path); repeated listing rows keep the largest ``file_size``."""
    return latest_by_key(artifacts, ["run_id", "path"], "file_size")


def filter_artifacts(files: DataFrame, folder: str) -> DataFrame:
    """Files (not folders) whose top-level name contains ``folder`` (case-sensitive)."""
    return files.where(~F.col("is_dir") & top_level_name(F.col("path")).contains(folder))


def collect_artifacts(runs: DataFrame, artifacts: DataFrame, folder: str) -> DataFrame:
    """Matching files of the given runs, one row per (run_id, path)."""
    matched = filter_artifacts(listing(artifacts), folder)
    return matched.join(runs.select("run_id"), "run_id", "left_semi").select("run_id", "path", "file_size")


def artifact_errors(runs: DataFrame, experiments: DataFrame, artifacts: DataFrame, folder: str) -> DataFrame:
    """Runs yielding no matching files: 'no artifacts' (nothing listed) or 'no matching folder'."""
    per_run = artifacts.groupBy("run_id").agg(
        F.max((~F.col("is_dir") & top_level_name(F.col("path")).contains(folder)).cast("int")).alias("_hit")
    )
    flagged = runs_with_names(runs, experiments).join(per_run, "run_id", "left")
    error = (
        F.when(F.col("_hit").isNull(), F.lit("no artifacts"))
        .when(F.col("_hit") == 0, F.lit("no matching folder"))
    )
    return flagged.select("run_id", "experiment_name", "status", error.alias("error")).where(
        F.col("error").isNotNull()
    )


def list_run_artifacts(artifacts: DataFrame) -> DataFrame:
    """Top-level entries per run with file counts and bytes below them."""
    entries = listing(artifacts).withColumn("name", top_level_name(F.col("path")))
    is_file = ~F.col("is_dir")
    return entries.groupBy("run_id", "name").agg(
        F.max((F.col("path") != F.col("name")) | F.col("is_dir")).alias("is_dir"),
        F.count(F.when(is_file, F.lit(1))).alias("files"),
        F.coalesce(F.sum(F.when(is_file, F.col("file_size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def run_status_summary(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    agg = runs.groupBy("experiment_id", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count(F.when(F.col("end_time").isNull(), F.lit(1))).alias("running_open"),
    )
    names = experiments.select("experiment_id", "experiment_name")
    return agg.join(names, "experiment_id", "left").select(
        "experiment_id", "status", "experiment_name", "runs", "first_start", "last_start", "running_open"
    )


def artifact_bytes_by_experiment(runs: DataFrame, experiments: DataFrame, artifacts: DataFrame) -> DataFrame:
    files = listing(artifacts).where(~F.col("is_dir")).withColumn("folder", top_level_name(F.col("path")))
    owned = files.join(runs_with_names(runs, experiments).select("run_id", "experiment_name"), "run_id", "inner")
    return owned.groupBy("experiment_name", "folder").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").cast("bigint").alias("bytes"),
    )
