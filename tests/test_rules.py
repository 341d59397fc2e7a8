"""Hand-worked cases, failure modes and properties of the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.operators import studies as st
from tidemark.operators.preparation import exact_split, label_encode
from tidemark.operators.tracking import experiment_runs
from tidemark.plans import sales, studies
from tidemark.sources import read_table

PARAMS = [
    ("smartphones", 500, 299.0, 1299.0, -0.3, 150, 80),
    ("laptops", 200, 499.0, 2499.0, -0.15, 100, 40),
    ("tablets", 300, 199.0, 999.0, -0.25, 120, 60),
    ("accessories", 400, 9.0, 149.0, -0.2, 150, 80),
]
PARAM_SCHEMA = ("category string, base_demand int, price_min double, price_max double, "
                "price_sensitivity double, promo_boost int, weekend_boost int")


def test_label_codes_follow_levels_present(spark):
    df = spark.createDataFrame([("a", " Low"), ("a", "medium"), ("a", "HIGH "), ("b", "low"), ("b", "medium"),
                                ("b", None)], "category string, stock_level string")
    got = {(r.category, r.stock_level): r.code for r in label_encode(df, "stock_level", ["category"], "code").collect()}
    assert got[("a", " Low")] == 1 and got[("a", "medium")] == 2 and got[("a", "HIGH ")] == 0
    assert got[("b", "low")] == 0 and got[("b", "medium")] == 1 and got[("b", None)] is None


@pytest.mark.parametrize("n,valid", [(1000, 250), (10, 3), (1, 1), (100, 25)])
def test_split_is_exact(spark, n, valid):
    df = spark.range(n).withColumn("g", F.lit("x"))
    got = exact_split(df, keys=["id"], by=["g"], test_size=0.25, seed=42).where("split = 'valid'").count()
    assert got == valid


def test_split_ignores_partitioning_and_depends_on_seed(spark):
    df = spark.range(5000).withColumn("g", (F.col("id") % 3).cast("string"))
    a = {r.id for r in exact_split(df, ["id"], ["g"], 0.3, 7).where("split = 'valid'").collect()}
    b = {r.id for r in exact_split(df.repartition(13), ["id"], ["g"], 0.3, 7).where("split = 'valid'").collect()}
    c = {r.id for r in exact_split(df, ["id"], ["g"], 0.3, 8).where("split = 'valid'").collect()}
    assert a == b and a != c
    assert len(a) == sum(-(-int(0.3 * 1e9) * n // int(1e9)) for n in (1667, 1667, 1666))


def test_split_size_uses_double_precision(spark):
    df = spark.range(100).withColumn("g", F.lit("x"))
    assert exact_split(df, ["id"], ["g"], 0.07, 1).where("split = 'valid'").count() == 8


def test_training_split_sizes_match(spark, sf):
    rows = sales.prepare_features(spark, sf)
    counts = {(r.category, r.split): r.n for r in rows.groupBy("category", "split").agg(F.count("*").alias("n")).collect()}
    for cat in {c for c, _ in counts}:
        n = counts.get((cat, "valid"), 0) + counts.get((cat, "train"), 0)
        assert counts.get((cat, "valid"), 0) == -(-n // 4)


def test_unknown_experiment_raises(spark, sf):
    with pytest.raises(ValueError, match="not found"):
        experiment_runs(read_table(spark, sf, "experiments"), read_table(spark, sf, "runs"), "no-such-experiment")


def test_first_study_keeps_first(spark):
    trials = spark.createDataFrame(
        [("r", "s.db", 0, "z", 0), ("r", "s.db", 1, "a", 0), ("r", "s.db", 1, "a", 1)],
        "run_id string, source string, study_seq int, study_name string, trial_number int",
    )
    assert {r.study_name for r in st.first_study_per_source(trials).collect()} == {"z"}


def test_best_trial_skips_nan_and_null(spark):
    trials = spark.createDataFrame(
        [("r", "s", 0, "x", i, "COMPLETE", v, {"k": str(i)}) for i, v in
         enumerate([float("nan"), 3.0, 3.0, None])],
        "run_id string, source string, study_seq int, study_name string, trial_number int, state string, "
        "value double, params map<string,string>",
    )
    assert st.best_trials(trials).first().trial_number == 1


def test_conflicting_studies_fail_merge(spark, data_dir):
    trials = spark.createDataFrame(
        [("r1", "tuning_db/a.db", "s"), ("r2", "tuning_db/a.db", "s"), ("r1", "tuning_db/b.db", "t"),
         ("r1", "tuning_db/b.db", "t")],
        "run_id string, source string, study_name string",
    )
    with pytest.raises(st.StudyConflictError, match="'s'"):
        st.raise_on_conflict(trials)
    st.raise_on_conflict(trials.where("study_name = 't'"))
    with pytest.raises(st.StudyConflictError):
        studies.consolidated_rows(spark, f"{data_dir}/sf0.1", "electronics-audio").collect()


def test_append_refuses_known_names_and_keeps_target(spark, sf, tmp_path):
    target = str(tmp_path / "store")
    rows = studies.consolidated_rows(spark, sf, "electronics-laptops")
    st.write_store(rows, target)
    before = st.read_store(spark, target).count()
    with pytest.raises(st.StudyConflictError):
        st.append_study(spark, target, rows)
    assert st.read_store(spark, target).count() == before


def test_overwrite_twice_equals_once(spark, sf, tmp_path):
    rows = studies.consolidated_rows(spark, sf, "electronics-smartphones")
    st.write_store(rows, str(tmp_path / "once"))
    st.write_store(rows, str(tmp_path / "twice"))
    st.write_store(rows, str(tmp_path / "twice"))
    cols = ["run_id", "source", "trial_number", "value"]
    once = sorted(map(repr, st.read_store(spark, str(tmp_path / "once")).select(*cols).collect()))
    twice = sorted(map(repr, st.read_store(spark, str(tmp_path / "twice")).select(*cols).collect()))
    assert once == twice


def test_param_buckets_partition_the_finished_trials(spark):
    rows = [("e", "s", i, "COMPLETE", float(i % 7), {"depth": str(i % 10), "name": "x"}) for i in range(40)]
    rows += [("e", "s", 40, "FAIL", None, {"depth": "3"}), ("e", "s", 41, "COMPLETE", float("nan"), {"depth": "3"}),
             ("e", "s", 42, "COMPLETE", 1.0, {"depth": " 12 "}), ("f", "t", 0, "COMPLETE", 2.0, {"depth": "bad"})]
    trials = spark.createDataFrame(rows, "experiment_name string, study_name string, trial_number int, state string, "
                                         "value double, params map<string,string>")
    out = sorted(st.value_by_param_bucket(trials).collect(), key=lambda r: (r.experiment_name, r.param, r.bucket))
    assert {(r.experiment_name, r.param) for r in out} == {("e", "depth")}
    assert sum(r.trials for r in out) == 41
    assert [r.bucket for r in out] == sorted({r.bucket for r in out}) and out[0].bucket == 1
    for lo, hi in zip(out, out[1:]):
        assert lo.param_max < hi.param_min
    values = {}
    for _, _, i, state, v, p in rows[:40]:
        values.setdefault(int(p["depth"]), []).append(v)
    values.setdefault(12, []).append(1.0)
    for r in out:
        inside = [v for d, vs in values.items() if r.param_min <= d <= r.param_max for v in vs]
        assert r.trials == len(inside) and r.best_value == min(inside)
        assert r.mean_value == pytest.approx(sum(inside) / len(inside))


def test_trial_value_by_param_covers_every_finished_trial(spark, sf):
    out = studies.trial_value_by_param(spark, sf)
    done = st.finished(studies.experiment_trials(spark, sf))
    want = done.select("experiment_name", F.explode("params").alias("param", "v")).where(
        F.trim("v").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    ).groupBy("experiment_name", "param").count()
    got = out.groupBy("experiment_name", "param").agg(F.sum("trials").alias("count"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_days_are_utc_in_any_session_time_zone(spark):
    from tidemark.operators.engagement import utc_day

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        day = spark.sql("SELECT timestamp_seconds(86400 * 20000 + 5) AS t").select(utc_day("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2024-10-04"


def test_trial_store_may_be_empty_and_keeps_names_as_text(spark, tmp_path):
    from tidemark.operators.studies import read_store, write_store
    from tidemark.sources import SCHEMAS

    trials = spark.createDataFrame([], SCHEMAS["trials"]).withColumn("experiment_name", F.lit("007"))
    write_store(trials, f"{tmp_path}/empty")
    assert read_store(spark, f"{tmp_path}/empty").count() == 0
    one = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["trials"]), F.lit("007").alias("experiment_name"))
    write_store(one, f"{tmp_path}/one")
    assert [r.experiment_name for r in read_store(spark, f"{tmp_path}/one").collect()] == ["007"]
