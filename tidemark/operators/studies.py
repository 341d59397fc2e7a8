"""Trial tables: study files, first studies, conflicts, consolidation and best trials.

A study file is a listed artifact ``<folder>/<name>.db`` directly inside a run's study folder;
its trials are the rows of ``trials`` with ``(run_id, source) = (run_id, path)``. Studies are
read in place as table rows: selecting files is a semi-join, "first study per file" is a
partial aggregate joined back, and a conflict check runs before anything is written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.common import sorted_entries, strict_double, strict_int
from tidemark.operators.versions import latest_by_key
from tidemark.sources import SCHEMAS, STORE_COLUMNS

TRIAL_KEY = ["run_id", "source", "study_seq", "trial_number"]
STUDY_KEY = ["run_id", "source", "study_seq"]
TRIAL_COLUMNS = [c for c in STORE_COLUMNS if c != "experiment_name"]


class StudyConflictError(ValueError):
    """A study name is provided by more than one study file."""


def study_file_pattern(folder: str, suffix: str = ".db") -> str:
    return "^" + re.escape(folder) + "/[^/]+" + re.escape(suffix) + "$"


def study_files(artifacts: DataFrame, folder: str = "tuning_db", suffix: str = ".db") -> DataFrame:
    """Distinct (run_id, source) of listed files directly inside ``folder`` ending in ``suffix``."""
    return (
        artifacts.where(~F.col("is_dir") & F.col("path").rlike(study_file_pattern(folder, suffix)))
        .select("run_id", F.col("path").alias("source"))
        .distinct()
    )


def trials_of_files(trials: DataFrame, files: DataFrame) -> DataFrame:
    return trials.join(files.select("run_id", "source"), ["run_id", "source"], "left_semi")


def dedupe_trials(trials: DataFrame) -> DataFrame:
    """One row per (run_id, source, study_seq, trial_number), deterministic among repeats."""
    return latest_by_key(trials, TRIAL_KEY)


def first_study_per_source(trials: DataFrame) -> DataFrame:
    """Only each (run_id, source)'s lowest ``study_seq``.

    The minimum is a partial aggregate (one row per file) joined back, so a file holding many
    trials is never gathered into one window partition.
    """
    first = trials.groupBy("run_id", "source").agg(F.min("study_seq").alias("study_seq"))
    return trials.join(first, ["run_id", "source", "study_seq"], "left_semi")


def conflicting_names(studies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Study names (per ``by`` group) that come from two or more distinct files."""
    files = studies.select(*by, "study_name", "run_id", "source").distinct()
    return (
        files.groupBy(*by, "study_name").agg(F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_files") > 1).select(*by, "study_name")
    )


def raise_on_conflict(studies: DataFrame) -> None:
    """Raise ``StudyConflictError`` when a study name comes from two files (collects <= 1 row)."""
    hit = conflicting_names(studies).limit(1).collect()
    if hit:
        raise StudyConflictError(f"study name {hit[0].study_name!r} is provided by more than one study file")


def select_experiment_trials(runs: DataFrame, artifacts: DataFrame, trials: DataFrame,
                             folder: str = "tuning_db", first_only: bool = True,
                             dedupe: bool = True) -> DataFrame:
    """Trials of the study files of ``runs`` (which carry ``experiment_name``).

    With ``dedupe=False`` repeated trial rows are all kept; conflict checks use that form, so
    the study names a file carries do not depend on which of two differing repeats survives.
    """
    files = study_files(artifacts.join(runs.select("run_id"), "run_id", "left_semi"), folder)
    picked = trials_of_files(trials, files)
    if first_only:
        picked = first_study_per_source(picked)
    if dedupe:
        picked = dedupe_trials(picked)
    return picked.join(runs.select("run_id", "experiment_name"), "run_id", "inner").select(*STORE_COLUMNS)


def write_store(trials: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a trial store as Parquet partitioned by experiment name."""
    trials.select(*STORE_COLUMNS).write.mode(mode).partitionBy("experiment_name").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The trials of a store. The declared schema keeps names like ``007`` text and lets a store be empty."""
    schema = StructType([StructField("experiment_name", StringType()), *SCHEMAS["trials"]])
    return spark.read.schema(schema).parquet(path).select(*STORE_COLUMNS)


def append_study(spark: SparkSession, target: str, studies: DataFrame) -> DataFrame:
    """Append ``studies`` to the store at ``target`` unless one of its names is already there.

    The name check runs before the write, so on a conflict nothing is written and the target
    keeps its rows. Returns the store read back.
    """
    existing = read_store(spark, target).select("study_name").distinct()
    hit = studies.select("study_name").distinct().join(existing, "study_name", "left_semi").limit(1).collect()
    if hit:
        raise StudyConflictError(f"study name {hit[0].study_name!r} already exists in {target}")
    write_store(studies, target, mode="append")
    return read_store(spark, target)


def best_trials(trials: DataFrame, by: Sequence[str] = STUDY_KEY) -> DataFrame:
    """Per study, the COMPLETE trial of lowest finite value (ties: lowest trial_number).

    A partial aggregate over ``min(struct(value, trial_number, ...))``; NULL and NaN values are
    filtered first because ordering would otherwise put NaN last and NULL first.
    """
    done = finished(trials)
    best = done.groupBy(*by).agg(
        F.min(F.struct("value", "trial_number", "study_name", sorted_entries(F.col("params")).alias("p"))).alias("_b")
    )
    return best.select(
        *by, F.col("_b.study_name").alias("study_name"), F.col("_b.trial_number").alias("trial_number"),
        F.col("_b.value").alias("value"), F.map_from_entries("_b.p").alias("params"),
    )


def finished(trials: DataFrame) -> DataFrame:
    """COMPLETE trials with a finite objective value."""
    return trials.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull() & ~F.isnan("value"))


def top_k_trials(trials: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best finished trials per study, ranked by value then trial number.

    Trial repeats collapse to their best version first; the rank filter plans as a
    ``WindowGroupLimit``, which keeps only ``k`` rows per study in each task before the shuffle.
    """
    per_trial = finished(trials).groupBy(*STUDY_KEY, "trial_number").agg(
        F.min(F.struct("value", "study_name", sorted_entries(F.col("params")).alias("p"))).alias("_b")
    ).select(
        *STUDY_KEY, "trial_number", F.col("_b.value").alias("value"),
        F.col("_b.study_name").alias("study_name"), F.map_from_entries("_b.p").alias("params"),
    )
    w = Window.partitionBy(*STUDY_KEY).orderBy("value", "trial_number")
    return per_trial.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        *STUDY_KEY, "rank", "study_name", "trial_number", "value", "params"
    )


def best_settings(trials: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` best distinct ``params`` of each ``by``, as ``rank`` (from 1), ``params`` and ``stored_value``.

    Settings are the same whatever the order of their entries. One with several trials counts with its lowest value;
    among equals, the one that reached it in the first run, file and trial comes first.
    """
    place = ["value", "run_id", "source", "trial_number"]
    settings = finished(trials).groupBy(by, F.array_sort(F.map_entries("params")).alias("_p")).agg(F.min(F.struct(*place)).alias("_b"))
    order = Window.partitionBy(by).orderBy(*[f"_b.{c}" for c in place], "_p")
    return settings.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        by, "rank", F.map_from_entries("_p").alias("params"), F.col("_b.value").alias("stored_value")
    )


def study_completeness(first_studies: DataFrame, runs: DataFrame) -> DataFrame:
    """Trials held per study file against the run's configured ``n_trials``."""
    def n_state(state: str):
        return F.countDistinct(F.when(F.col("state") == state, F.col("trial_number")))

    per_file = first_studies.groupBy("run_id", "source").agg(
        F.min("study_name").alias("study_name"),
        F.countDistinct("trial_number").alias("trials"),
        n_state("COMPLETE").alias("complete"), n_state("PRUNED").alias("pruned"),
        n_state("FAIL").alias("failed"), n_state("RUNNING").alias("running"),
    )
    run_info = runs.select("run_id", "status", strict_int(F.col("params").getItem("n_trials")).alias("configured"))
    return per_file.join(run_info, "run_id", "left").select(
        "run_id", "source", "study_name", "status", "configured", "trials", "complete", "pruned",
        "failed", "running", (F.col("configured") - F.col("trials")).cast("bigint").alias("missing"),
    )


def value_by_param_bucket(trials: DataFrame, by: Sequence[str] = ("experiment_name",), buckets: int = 4,
                          accuracy: int = 10_000) -> DataFrame:
    """Objective values of finished trials per ``by`` group, numeric hyperparameter and bucket.

    Each parameter's values are cut at approximate quantiles (``percentile_approx``, a mergeable
    summary, rank error ``1 / accuracy``) into at most ``buckets`` ranges; a trial falls in the
    bucket of the number of cut points below its value. Per bucket: trials, the parameter range
    seen, mean and best (lowest) objective. Non-numeric parameter values are left out.
    """
    by = list(by)
    done = finished(trials).select(*by, "value", F.explode("params").alias("param", "_text"))
    nums = done.withColumn("x", strict_double(F.col("_text"))).where(F.col("x").isNotNull()).drop("_text")
    qs = [i / buckets for i in range(1, buckets)]
    cuts = nums.groupBy(*by, "param").agg(F.percentile_approx("x", qs, accuracy).alias("_cuts"))
    bucket = F.size(F.filter("_cuts", lambda c: c < F.col("x"))) + F.lit(1)
    return (
        nums.join(cuts, [*by, "param"], "inner").withColumn("bucket", bucket.cast("int"))
        .groupBy(*by, "param", "bucket").agg(
            F.count(F.lit(1)).alias("trials"), F.min("x").alias("param_min"), F.max("x").alias("param_max"),
            F.avg("value").alias("mean_value"), F.min("value").alias("best_value"),
        )
    )


def optimization_history(first_studies: DataFrame, block_trials: int = 10_000) -> DataFrame:
    """The best objective value of each file's study up to each trial, and whether the trial improved it.

    ``value`` is the lowest finished one of a trial's rows. A long study is cut into blocks of trials: windows run
    within a block, and the best value of earlier blocks is added.
    """
    file = ["run_id", "source"]
    value = F.when((F.col("state") == "COMPLETE") & ~F.isnan("value"), F.col("value"))
    trials = first_studies.groupBy(*file, "trial_number").agg(F.min(value).alias("value"))
    trials = trials.withColumn("_block", F.floor(F.col("trial_number") / block_trials))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    carried = trials.groupBy(*file, "_block").agg(F.min("value").alias("_best")).withColumn(
        "_best", F.min("_best").over(before(Window.partitionBy(*file).orderBy("_block")))
    )
    earlier = F.least("_best", F.min("value").over(before(Window.partitionBy(*file, "_block").orderBy("trial_number"))))
    return trials.join(carried, [*file, "_block"]).withColumn("_earlier", earlier).select(
        *file, "trial_number", "value", F.least("_earlier", "value").alias("best_value"),
        (F.col("value").isNotNull() & (F.col("_earlier").isNull() | F.coalesce(F.col("value") < F.col("_earlier"), F.lit(False)))).alias("improved"),
    )
