"""Tracking and study jobs: run listings, artifact checks, study consolidation and best trials."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import studies as st
from tidemark.operators import tracking as tr
from tidemark.operators.study_files import consolidate_files, write_study_files
from tidemark.session import fresh_work_path, work_path
from tidemark.sources import read_table

log = logging.getLogger(__name__)

# Experiment and study folder used by the single-experiment jobs.
EXPERIMENT = "electronics-smartphones"
STUDY_FOLDER = "tuning_db"
# Experiments merged together, and the append job's target and appended experiments.
MERGED_EXPERIMENTS = ["electronics-laptops", "electronics-tablets"]
APPEND_TARGET, APPEND_SOURCE = "electronics-laptops", "electronics-tablets"
# Names that a log message lists at most; the written tables have them all.
LOGGED = 5
# Number of best trials listed per study.
TOP_K = 5
# Rank error allowed for approximate quantiles, as percentile_approx accuracy (1 / error).
QUANTILE_ACCURACY = 10_000


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- runs and artifacts -------------------------------------------------------------------

def experiment_runs(spark: SparkSession, root: str) -> DataFrame:
    """All runs of the configured experiment, whatever their status; fails for an unknown name."""
    return tr.experiment_runs(_t(spark, root, "experiments"), _t(spark, root, "runs"), EXPERIMENT)


def list_run_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Each run's top-level artifact entries with their file counts and bytes."""
    return tr.list_run_artifacts(_t(spark, root, "artifacts"))


def filter_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Listed artifact files whose top-level folder name contains the study folder name."""
    return tr.filter_artifacts(tr.listing(_t(spark, root, "artifacts")), STUDY_FOLDER).select(
        "run_id", "path", "file_size"
    )


def collect_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Matching study-folder artifact files of every run of the configured experiment."""
    return tr.collect_artifacts(experiment_runs(spark, root), _t(spark, root, "artifacts"), STUDY_FOLDER)


def artifact_errors(spark: SparkSession, root: str) -> DataFrame:
    """Runs that yield no study-folder artifacts, recorded instead of stopping the others."""
    return tr.artifact_errors(
        _t(spark, root, "runs"), _t(spark, root, "experiments"), _t(spark, root, "artifacts"), STUDY_FOLDER
    )


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per experiment and status, with first and last start times."""
    return tr.run_status_summary(_t(spark, root, "runs"), _t(spark, root, "experiments"))


def artifact_bytes_by_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Stored artifact files and bytes per experiment and top-level folder."""
    return tr.artifact_bytes_by_experiment(
        _t(spark, root, "runs"), _t(spark, root, "experiments"), _t(spark, root, "artifacts")
    )


# ---- studies ------------------------------------------------------------------------------

def _trial_store(spark: SparkSession, root: str, name: str) -> str:
    """Where a job keeps its trials: one folder for each folder of input tables, which reruns replace."""
    return work_path(spark, "trial_store", name, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16])


def _named_runs(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Runs of known experiments with their names; restricted to ``names`` when given."""
    if names is not None:
        return tr.experiment_runs(_t(spark, root, "experiments"), _t(spark, root, "runs"), names)
    exp = _t(spark, root, "experiments").select("experiment_id", "experiment_name")
    return _t(spark, root, "runs").join(exp, "experiment_id", "inner")


def experiment_trials(spark: SparkSession, root: str, names: list[str] | None = None,
                      first_only: bool = True, dedupe: bool = True) -> DataFrame:
    """Trials of the study files of the experiments' runs (all known experiments by default)."""
    return st.select_experiment_trials(
        _named_runs(spark, root, names), _t(spark, root, "artifacts"), _t(spark, root, "trials"),
        STUDY_FOLDER, first_only, dedupe,
    )


def _all_first_studies(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    """First study of every study file of any run (repeated trial rows kept unless ``dedupe``)."""
    files = st.study_files(_t(spark, root, "artifacts"), STUDY_FOLDER)
    picked = st.first_study_per_source(st.trials_of_files(_t(spark, root, "trials"), files))
    return st.dedupe_trials(picked) if dedupe else picked


def scan_studies(spark: SparkSession, root: str) -> DataFrame:
    """All trials of the study files directly inside each run's tuning_db folder, repeats collapsed."""
    files = st.study_files(_t(spark, root, "artifacts"), STUDY_FOLDER)
    return st.dedupe_trials(st.trials_of_files(_t(spark, root, "trials"), files)).select(*st.TRIAL_COLUMNS)


def first_study_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Only the first study of every (run, source), repeats collapsed."""
    trials = st.dedupe_trials(_t(spark, root, "trials"))
    return st.first_study_per_source(trials).select(*st.TRIAL_COLUMNS)


def study_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Study names that first studies of two or more study files carry, one row per file."""
    first = _all_first_studies(spark, root, dedupe=False)
    names = st.conflicting_names(first)
    per_file = first.join(names, "study_name", "left_semi").groupBy("study_name", "run_id", "source").agg(
        F.countDistinct("trial_number").alias("n_trials")
    )
    runs = tr.runs_with_names(_t(spark, root, "runs"), _t(spark, root, "experiments"))
    return per_file.join(runs.select("run_id", "experiment_name"), "run_id", "left").select(
        "study_name", "run_id", "source", "experiment_name", "n_trials"
    )


def study_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per study file, the first study's trials by state against the run's configured count."""
    return st.study_completeness(_all_first_studies(spark, root, dedupe=False), _t(spark, root, "runs"))


def optimization_history(spark: SparkSession, root: str) -> DataFrame:
    """How each search's best objective value improved from trial to trial."""
    history = st.optimization_history(_all_first_studies(spark, root, dedupe=False))
    runs = tr.runs_with_names(_t(spark, root, "runs"), _t(spark, root, "experiments"))
    return history.join(runs.select("run_id", "experiment_name").distinct(), "run_id", "left").select(
        "experiment_name", "run_id", "source", "trial_number", "value", "best_value", "improved"
    )


def best_trials(spark: SparkSession, root: str) -> DataFrame:
    """Each study's best finished trial (lowest finite value)."""
    return st.best_trials(_t(spark, root, "trials"))


def top_k_trials(spark: SparkSession, root: str) -> DataFrame:
    """Each study's five best finished trials in rank order."""
    return st.top_k_trials(_t(spark, root, "trials"), TOP_K)


def best_trial_per_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's best finished trial among the studies consolidation keeps."""
    done = st.finished(experiment_trials(spark, root))
    best = done.groupBy("experiment_name").agg(
        F.min(F.struct("value", "trial_number", "study_name", "run_id", "source",
                       F.array_sort(F.map_entries("params")).alias("p"))).alias("_b")
    )
    return best.select(
        "experiment_name", F.col("_b.run_id").alias("run_id"), F.col("_b.source").alias("source"),
        F.col("_b.study_name").alias("study_name"), F.col("_b.trial_number").alias("trial_number"),
        F.col("_b.value").alias("value"), F.map_from_entries("_b.p").alias("params"),
    )


def trial_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, min, max and total duration of finished trials per experiment."""
    trials = experiment_trials(spark, root).where(
        (F.col("state") == "COMPLETE") & F.col("datetime_complete").isNotNull()
    )
    seconds = (F.unix_micros("datetime_complete") - F.unix_micros("datetime_start")) / F.lit(1e6)
    return trials.withColumn("_s", seconds).groupBy("experiment_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_s").alias("mean_s"), F.min("_s").alias("min_s"),
        F.max("_s").alias("max_s"), F.sum("_s").alias("total_s"),
    )


def approx_trial_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile per experiment from Spark's mergeable quantile summaries
    (rank error ``1 / QUANTILE_ACCURACY``), so no experiment's values are sorted in one task."""
    done = st.finished(experiment_trials(spark, root))
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return done.groupBy("experiment_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "experiment_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def trial_value_by_param(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and numeric hyperparameter, finished trials' objective by quartile bucket
    of the parameter, over the trials consolidation keeps: which settings a search favours."""
    return st.value_by_param_bucket(experiment_trials(spark, root), by=["experiment_name"], buckets=4,
                                    accuracy=QUANTILE_ACCURACY)


def merge_studies(spark: SparkSession, root: str) -> DataFrame:
    """All studies of the merged experiments' study files; fails on a name from two files."""
    st.raise_on_conflict(experiment_trials(spark, root, MERGED_EXPERIMENTS, first_only=False, dedupe=False))
    trials = experiment_trials(spark, root, MERGED_EXPERIMENTS, first_only=False)
    return trials


def consolidated_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows the consolidation of one experiment writes; fails on a study-name conflict."""
    st.raise_on_conflict(experiment_trials(spark, root, [name], dedupe=False))
    return experiment_trials(spark, root, [name])


def consolidate_experiment(spark: SparkSession, root: str) -> DataFrame:
    """First study of each study file of the experiment's runs into one store, replacing it."""
    trials = consolidated_rows(spark, root, EXPERIMENT)
    path = _trial_store(spark, root, "consolidate_experiment")
    st.write_store(trials, path)
    return st.read_store(spark, path)


def consolidate_all_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Every experiment into one store; experiments with conflicting names are set aside."""
    trials = experiment_trials(spark, root)
    raw = experiment_trials(spark, root, dedupe=False)
    blocked = st.conflicting_names(raw, by=["experiment_name"]).select("experiment_name").distinct()
    base = _trial_store(spark, root, "consolidate_all_experiments")
    blocked.withColumn("reason", F.lit("study_name_conflict")).write.mode("overwrite").parquet(f"{base}/left_out")
    left_out = spark.read.parquet(f"{base}/left_out")
    if names := [r.experiment_name for r in left_out.orderBy("experiment_name").limit(LOGGED).collect()]:
        log.warning("%d experiments left out for study-name conflicts, such as %s", left_out.count(), ", ".join(names))
    kept = trials.join(spark.read.parquet(f"{base}/left_out"), "experiment_name", "left_anti")
    st.write_store(kept, f"{base}/store")
    return st.read_store(spark, f"{base}/store")


def overwrite_study_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated rows twice to one store; the second write replaces the first."""
    trials = consolidated_rows(spark, root, EXPERIMENT)
    path = _trial_store(spark, root, "overwrite_study_store")
    st.write_store(trials, path)
    st.write_store(trials, path)
    return st.read_store(spark, path)


def append_study(spark: SparkSession, root: str) -> DataFrame:
    """Write one experiment's store, then append another's, refusing known study names."""
    path = _trial_store(spark, root, "append_study")
    st.write_store(consolidated_rows(spark, root, APPEND_TARGET), path)
    return st.append_study(spark, path, consolidated_rows(spark, root, APPEND_SOURCE))


def consolidate_study_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge the studies of all experiments from real study files in the runs' folders into one store.

    The trial table is first written out as one file per study file. Studies whose names clash are renamed;
    unreadable files, trials with differing rows and new names are reported beside the store. A rerun over the same
    tables replaces both.
    """
    folder = fresh_work_path(spark, "study_files")
    write_study_files(_t(spark, root, "trials"), folder)
    store = _trial_store(spark, root, "consolidate_study_files")
    return consolidate_files(spark, folder, _t(spark, root, "runs"), _t(spark, root, "experiments"), store)
