"""Boosted-tree trials, the per-category search and run logging."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.operators import block_booster, booster, gbt, packed
from tidemark.operators import studies as st
from tidemark.operators.booster import Binner, BoosterParams, HistBooster
from tidemark.operators.packed import pack_groups, unpack
from tidemark.sources import read_table

FEATURES = ["x1", "x2", "x3"]


def _rows(n: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[rng.random(x.shape) < 0.03] = np.nan
    y = 4 * np.nan_to_num(x[:, 0]) + np.abs(np.nan_to_num(x[:, 1])) * 3 + rng.normal(scale=0.3, size=n)
    return pd.DataFrame({"x1": x[:, 0], "x2": x[:, 1], "x3": x[:, 2], "label": y})


def test_booster_beats_the_mean_on_held_out_rows():
    train, valid = _rows(1500, 1), _rows(500, 2)
    X, y = train[FEATURES].to_numpy(), train["label"].to_numpy()
    model = HistBooster(BoosterParams(n_trees=80, max_depth=4, learning_rate=0.1)).fit(X, y)
    pred = model.predict(valid[FEATURES].to_numpy())
    rmse = np.sqrt(np.mean((pred - valid["label"].to_numpy()) ** 2))
    assert rmse < 0.35 * valid["label"].std()


def test_features_counted_together_give_the_same_sums(monkeypatch):
    rng = np.random.default_rng(5)
    B = np.column_stack([rng.integers(0, k, 400) for k in (2, 3, 30, 12)]).astype(np.uint8)
    local, g = rng.integers(0, 4, 400), rng.integers(-9, 9, 400).astype(float)
    alone = booster.JointBins(B, 33)
    monkeypatch.setattr(booster, "JOINT_ROWS", 1)
    joint = booster.JointBins(B, 33)
    assert len(joint.codes) < len(alone.codes) == 4
    for a, b in zip(alone.sums(slice(None), local, g, None, 4), joint.sums(slice(None), local, g, None, 4)):
        np.testing.assert_array_equal(a, b)


def test_large_groups_count_the_smaller_child_of_each_split(monkeypatch):
    rows, counted, sums = _rows(3000, 4), [], booster.JointBins.sums
    X, y = rows[FEATURES].to_numpy(), rows["label"].to_numpy()
    params = BoosterParams(n_trees=5, max_depth=6, subsample=0.8)
    want = HistBooster(params).fit(X, y).predict(X)
    monkeypatch.setattr(booster, "JOINT_ROWS", 1)
    monkeypatch.setattr(booster.JointBins, "sums", lambda self, rows, *a: (counted.append(len(rows)), sums(self, rows, *a))[1])
    np.testing.assert_allclose(HistBooster(params).fit(X, y).predict(X), want, rtol=1e-9)
    assert len(counted) == 30 and all(n <= 1500 for i, n in enumerate(counted) if i % 6)


def test_leaves_of_large_groups_are_not_counted_again(monkeypatch):
    rows, counted, bincount = _rows(3000, 4), [], np.bincount
    X, y = rows[FEATURES].to_numpy(), rows["label"].to_numpy()
    want = HistBooster(BoosterParams(n_trees=1, max_depth=1)).fit(X, y).predict(X)
    monkeypatch.setattr(booster, "JOINT_ROWS", 1)
    binner = booster.Binner(X, 32)
    bins = booster.JointBins(binner.transform(X), binner.n_bins)
    monkeypatch.setattr(np, "bincount", lambda x, *a, **kw: (counted.append(len(x)), bincount(x, *a, **kw))[1])
    np.testing.assert_allclose(HistBooster(BoosterParams(n_trees=1, max_depth=1)).fit_binned(bins, y, binner).predict(X), want, rtol=1e-9)
    # One pass over the rows for the gradients and one for the weights of each joint histogram.
    assert counted == [3000] * 2 * len(bins.codes)


def test_packed_groups_keep_values_in_key_order(spark):
    rows = [("a", i, float(i % 3) if i % 5 else None) for i in range(500)]
    source = spark.createDataFrame(rows[::-1], "group string, id int, x double").repartition(3)
    records = pack_groups(source, ["group"], ["id"], ["x", "id"]).toPandas()
    (values, codes), (ids, places) = unpack(records)
    np.testing.assert_array_equal(values[codes], [np.nan if r[2] is None else r[2] for r in rows])
    np.testing.assert_array_equal(ids[places], np.arange(500))
    assert len(records["codes"][0]) == 500  # one byte a row


def test_keys_are_kept_without_the_other_columns(tmp_path):
    table = pa.table({"k0": np.arange(10_000), **{f"x{i}": np.zeros(10_000) for i in range(9)}})
    with pa.OSFile(str(tmp_path / "rows"), "wb") as out, pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    before = pa.total_allocated_bytes()
    with pa.OSFile(str(tmp_path / "rows")) as source:
        kept = [packed._copied(batch, ["k0"]) for batch in pa.ipc.open_stream(source)]
    assert kept[0]["k0"].to_pylist() == list(range(10_000))
    assert pa.total_allocated_bytes() - before < 2 * 80_000


def test_trials_by_period_learn_from_earlier_rows_only(spark, trial_rows):
    pdf, rows = trial_rows
    dated = rows.where("group = 'b'").withColumn("period", (F.col("sku_id") / 50).cast("int"))
    plan = spark.range(4).select(F.lit("b").alias("group"), F.col("id").cast("int").alias("trial_number"), F.create_map(F.lit("n_estimators"), F.lit("9")).alias("params"))
    b = pdf[pdf["group"] == "b"].sort_values("sku_id")
    X, y, period = b[FEATURES].to_numpy(), b["label"].to_numpy(), b["sku_id"].to_numpy() // 50
    for limit in (1000, 100):
        got = {r.trial_number: r.value for r in gbt.run_trials(dated, plan, ["group"], FEATURES, period="period", max_local_rows=limit).collect()}
        assert got[0] is None
        for n in (1, 2, 3):
            pred = HistBooster(BoosterParams(n_trees=9)).fit(X[period < n], y[period < n]).predict(X[period == n])
            assert got[n] == pytest.approx(np.sqrt(np.mean((pred - y[period == n]) ** 2)))


@pytest.fixture(scope="module")
def trial_rows(spark):
    frames = []
    for g, n, seed in (("a", 300, 3), ("b", 200, 4)):
        df = _rows(n, seed)
        df["group"], df["sku_id"] = g, np.arange(n, dtype=np.int64)
        df["date"] = dt.date(2024, 1, 1)
        df["split"] = np.where(np.arange(n) % 4 == 0, "valid", "train")
        frames.append(df)
    # Group "c" has training rows only, so every fit on it must become a FAIL row.
    c = _rows(20, 9)
    c["group"], c["sku_id"], c["date"], c["split"] = "c", np.arange(20, dtype=np.int64), dt.date(2024, 1, 1), "train"
    frames.append(c)
    pdf = pd.concat(frames, ignore_index=True)
    return pdf, spark.createDataFrame(pdf[["group", "sku_id", "date", *FEATURES, "label", "split"]])


def _plan(spark):
    rows = []
    for g in ("a", "b", "c"):
        for t in range(7):
            p = {"n_estimators": str(10 + 5 * t), "max_depth": str(2 + t % 3), "learning_rate": "0.1",
                 "subsample": "0.8", "min_child_weight": "2"}
            if g == "a" and t == 6:
                p["max_depth"] = "deep"  # not a number: the fit fails
            rows.append((g, t, p))
    return spark.createDataFrame(rows, "group string, trial_number int, params map<string,string>")


def test_trials_equal_direct_fits_and_failures_are_rows(spark, trial_rows):
    pdf, rows = trial_rows
    got = gbt.run_trials(rows, _plan(spark), by=["group"], features=FEATURES, seed=11, trials_per_batch=3)
    res = {(r.group, r.trial_number): r for r in got.collect()}
    assert len(res) == 21
    for (g, t), r in res.items():
        if g == "c" or (g, t) == ("a", 6):
            assert (r.state, r.value) == ("FAIL", None)
            continue
        part = pdf[pdf["group"] == g].sort_values(["sku_id", "date"], kind="mergesort")
        tr, va = part[part["split"] == "train"], part[part["split"] == "valid"]
        X = tr[FEATURES].to_numpy()
        bp = BoosterParams.from_map(dict(r.params), seed=gbt.trial_seed(11, t))
        pred = HistBooster(bp).fit(X, tr["label"].to_numpy(), Binner(X, BoosterParams.n_bins)).predict(
            va[FEATURES].to_numpy())
        want = float(np.sqrt(np.mean((pred - va["label"].to_numpy()) ** 2)))
        assert r.state == "COMPLETE" and r.value == pytest.approx(want, rel=1e-12)


def test_trials_do_not_depend_on_partitioning_or_batching(spark, trial_rows):
    _, rows = trial_rows
    a = gbt.run_trials(rows, _plan(spark), ["group"], FEATURES, seed=5, trials_per_batch=2)
    b = gbt.run_trials(rows.repartition(7), _plan(spark), ["group"], FEATURES, seed=5, trials_per_batch=7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_results_do_not_depend_on_where_a_group_is_fitted(spark, trial_rows, monkeypatch):
    monkeypatch.setattr(block_booster, "SAVED_TREES", 2)
    _, rows = trial_rows
    plan = _plan(spark).where("trial_number in (0, 1, 6)")
    small = {(r.group, r.trial_number): r for r in gbt.run_trials(rows, plan, ["group"], FEATURES, seed=5).collect()}
    # Groups "a" and "b" have more rows than the limit, "c" has fewer.
    large = gbt.run_trials(rows.repartition(3), plan, ["group"], FEATURES, seed=5, max_local_rows=100).collect()
    assert sorted((r.group, r.trial_number) for r in large) == sorted(small)
    for r in large:
        want = small[r.group, r.trial_number]
        assert r.state == want.state and (r.value is None) == (want.value is None)
        assert r.value is None or r.value == pytest.approx(want.value, rel=1e-9)
    pred = [{(r.group, r.sku_id): r.prediction for r in gbt.fit_predict(
        rows, ["group"], FEATURES, params={"n_estimators": "5", "subsample": "0.7"}, max_local_rows=n).collect()} for n in (100, 1000)]
    assert pred[0] == pytest.approx(pred[1], rel=1e-9)


def test_fit_predict_gives_every_valid_row_a_prediction(spark, trial_rows):
    pdf, rows = trial_rows
    out = gbt.fit_predict(rows, ["group"], FEATURES, params={"n_estimators": "20"}).collect()
    assert len(out) == int((pdf["split"] == "valid").sum())
    assert all(r.prediction is not None and np.isfinite(r.prediction) for r in out)


def test_one_failing_fit_of_a_large_group_is_one_row(spark, trial_rows):
    _, rows = trial_rows
    params = {"n_estimators": "3", "max_depth": "2"}
    plan = spark.createDataFrame(
        [("a", t, {**params, "max_depth": "45"} if t == 1 else params) for t in range(3)],
        "group string, trial_number int, params map<string,string>",
    )
    got = gbt.run_trials(rows, plan, ["group"], FEATURES, max_local_rows=100).collect()
    assert {r.trial_number: r.state for r in got} == {0: "COMPLETE", 1: "FAIL", 2: "COMPLETE"}


def test_saved_models_predict_the_same(spark, trial_rows):
    pdf, rows = trial_rows
    settings = spark.createDataFrame([("a", {"n_estimators": "12", "subsample": "0.7", "seed": "5"})], "group string, params map<string,string>")
    saved = [gbt.fit_models(rows, settings, ["group"], FEATURES, max_local_rows=n) for n in (1000, 100)]
    part = pdf[pdf["group"] == "a"]
    want = HistBooster(BoosterParams(n_trees=12, subsample=0.7, max_depth=BoosterParams.max_depth, seed=5)).fit(
        part[FEATURES].to_numpy(), part["label"].to_numpy()).predict(part[FEATURES].to_numpy())
    for models in saved:
        got = gbt.predict_saved(models, rows.drop("label", "split"), ["group"], FEATURES).collect()
        assert len(got) == len(pdf)
        assert all(r.prediction is None for r in got if r.group != "a")
        assert [r.prediction for r in sorted(got, key=lambda r: r.sku_id) if r.group == "a"] == pytest.approx(want.tolist(), rel=1e-9)


def test_settings_with_equal_values_and_entries_in_another_order(spark):
    # Trials made up for the test.
    a, b, again, none = {"x": "1", "y": "2"}, {"x": "3"}, {"y": "2", "x": "1"}, {"x": "9"}
    trials = [("r2", 0, a, 5.0), ("r1", 1, b, 5.0), ("r3", 2, again, 4.0), ("r3", 3, again, 4.0), ("r1", 0, none, float("nan")), ("r0", 0, {}, 5.0)]
    df = spark.createDataFrame([("c", r, "f", i, p, v, "COMPLETE") for r, i, p, v in trials],
                               "g string, run_id string, source string, trial_number int, params map<string,string>, value double, state string")
    got = [(r.rank, r.params, r.stored_value) for r in st.best_settings(df, "g", 3).orderBy("rank").collect()]
    assert got == [(1, a, 4.0), (2, {}, 5.0), (3, b, 5.0)]
