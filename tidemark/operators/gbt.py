"""Boosted-tree fitting and hyperparameter trials per group.

One learner fits groups of every size; a counted group size only decides where its sums are made:

* **small groups** (the usual case: a category's rows fit in one task): one Spark job over
  ``(group, batch)`` keys with ``cogroup(...).applyInPandas``. A group's rows are packed once into a
  few bytes each and sent once per *batch* of trials (not once per trial); each task fits its batch
  with the NumPy histogram booster. Many groups and batches run in parallel across the cluster.
* **large groups** (more rows than ``max_local_rows``): ``block_booster`` grows the same trees from
  histograms that Spark sums over the whole cluster, so no task holds a group.

A fit that raises, or scores a non-finite error, becomes a ``FAIL`` row; it never fails the job.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.block_booster import fit_boosters
from tidemark.operators.booster import Binner, BoosterParams, HistBooster, JointBins
from tidemark.operators.packed import pack_groups, spread_groups, unpack
from tidemark.session import materialize

log = logging.getLogger(__name__)

# Groups with more rows than this are fitted by the whole cluster instead of inside one task.
MAX_LOCAL_ROWS = 8_000_000
# Trials fitted by one task.
TRIALS_PER_BATCH = 5
# Rows scored by one task with a saved model, about.
SCORED_ROWS = 500_000


def _matrix(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    return pdf[list(cols)].astype("float64").to_numpy(dtype=np.float64, na_value=np.nan)


def trial_seed(seed: int, trial_number: int) -> int:
    """Seed of one trial's fit, derived from the search seed and the trial number."""
    return (int(seed) * 1_000_003 + int(trial_number)) % (2**32)


def trial_seed_col(seed: int, trial_number: Column) -> Column:
    """``trial_seed`` as a Column expression."""
    return F.pmod(F.lit(int(seed) * 1_000_003) + trial_number.cast("bigint"), F.lit(2**32))


class _Group:
    """A packed group's features, label and last column, binned for the rows that a model learns from."""

    def __init__(self, records: pd.DataFrame):
        *self.features, (labels, codes), (marks, marked) = unpack(records)
        self.y, self.marks = labels[codes], marks[marked]

    def binned(self, train: np.ndarray, *parts: np.ndarray) -> tuple[Binner, list[np.ndarray]]:
        """The bins of the ``train`` rows, and the binned rows of each of ``parts``."""
        n_bins = BoosterParams.n_bins
        edges = [Binner(values[codes[train]][:, None], n_bins).edges[0] for values, codes in self.features]
        binner = Binner.of_edges(edges, n_bins)
        out = [np.empty((np.count_nonzero(part), len(edges)), np.min_scalar_type(binner.n_bins)) for part in parts]
        for j, (values, codes) in enumerate(self.features):
            bins = Binner.of_edges([edges[j]], n_bins).transform(values[:, None])[:, 0]
            for B, part in zip(out, parts):
                B[:, j] = bins[codes[part]]
        return binner, out


def _errors(train: np.ndarray, valid: np.ndarray, group: _Group) -> Callable[[BoosterParams], float]:
    """Fits a model on the ``train`` rows and returns its error on the ``valid`` ones; the rows are binned once."""
    ready = train.any() and valid.any()
    if ready:
        binner, (Bt, Bv) = group.binned(train, train, valid)
        bins, yt, yv = JointBins(Bt, binner.n_bins), group.y[train], group.y[valid]

    def error(params: BoosterParams) -> float:
        if not ready:
            raise ValueError("no training or validation rows")
        err = HistBooster(params).fit_binned(bins, yt, binner).predict_binned(Bv) - yv
        rmse = float(np.sqrt(np.mean(err * err)))
        if not math.isfinite(rmse):
            raise ValueError("non-finite validation error")
        return rmse

    return error


def _group_sizes(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))


def _split_by_size(rows: DataFrame, by: Sequence[str], max_local_rows: int):
    """(rows of small groups, list of large group keys). Collects one row per large group."""
    sizes = _group_sizes(rows, by)
    large = [tuple(r[c] for c in by) for r in sizes.where(F.col("_n") > max_local_rows).select(*by).collect()]
    if not large:
        return rows, []
    big = sizes.where(F.col("_n") > max_local_rows).select(*by)
    return rows.join(big, list(by), "left_anti"), large


def _is_group(by: Sequence[str], key: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(by, key):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return cond


def run_trials(rows: DataFrame, plan: DataFrame, by: Sequence[str], features: Sequence[str],
               label: str = "label", keys: Sequence[str] = ("sku_id", "date"), seed: int = 42,
               trials_per_batch: int = TRIALS_PER_BATCH, max_local_rows: int = MAX_LOCAL_ROWS, period: str | None = None) -> DataFrame:
    """Fit and score every planned trial of every group.

    ``rows``: ``by`` + ``keys`` + ``features`` + ``label`` + ``split`` ('train'/'valid').
    ``plan``: ``by`` + ``trial_number`` + ``params`` (map of hyperparameter text).
    With ``period``, an integer column of ``rows``, there is no split: trial ``n`` learns from the rows whose period
    is below ``n`` and is scored on those of period ``n``.
    Returns ``by`` + ``trial_number, state, value, params``.
    """
    by, features, keys = list(by), list(features), list(keys)
    spark = rows.sparkSession
    mark = F.col(period) if period else (F.when(F.col("split") == "valid", 1).when(F.col("split") == "train", 0))
    rows = rows.select(*by, *keys, *features, label, mark.alias("_mark"))
    small_rows, large = _split_by_size(rows, by, max_local_rows)
    by_fields = [rows.schema[c] for c in by]
    out_schema = T.StructType(
        [*by_fields, T.StructField("trial_number", T.IntegerType()), T.StructField("state", T.StringType()),
         T.StructField("value", T.DoubleType()), T.StructField("params_json", T.StringType())]
    )
    batched_plan = plan.select(
        *by, "trial_number", F.to_json("params").alias("params_json"),
        (F.col("trial_number") / F.lit(trials_per_batch)).cast("int").alias("_batch"),
    )
    batches = batched_plan.select(*by, "_batch").distinct()
    packed = materialize(pack_groups(small_rows, by, keys, [*features, label, "_mark"]), spark, "boosted_trees", "groups", fresh=True)
    replicated = packed.join(batches, by, "inner")
    # The plan side groups by renamed keys: both sides may derive from the same table.
    plan_keys = [f"plan_{c}" for c in [*by, "_batch"]]
    small_plan = batched_plan
    for key in large:
        small_plan = small_plan.where(~_is_group(by, key))
    plan_side = small_plan.select(
        *[F.col(c).alias(k) for c, k in zip([*by, "_batch"], plan_keys)], "trial_number", "params_json"
    )

    def fit_batch(data: pd.DataFrame, trials: pd.DataFrame) -> pd.DataFrame:
        if trials.empty:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in out_schema.fields})
        group, error, out = _Group(data) if len(data) else None, None, []
        for t in trials.sort_values("trial_number").itertuples(index=False):
            try:
                bp = BoosterParams.from_map(json.loads(t.params_json), seed=trial_seed(seed, t.trial_number))
                if period or error is None:
                    valid_mark = t.trial_number if period else 1
                    error = _errors(group.marks < valid_mark, group.marks == valid_mark, group)
                value, state = error(bp), "COMPLETE"
            except Exception:
                value, state = None, "FAIL"
            out.append({**{c: getattr(t, f"plan_{c}") for c in by}, "trial_number": int(t.trial_number),
                        "state": state, "value": value, "params_json": t.params_json})
        return pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    # The fits are CPU-bound on little data: an explicit partition count keeps one task per
    # (group, batch) up to a multiple of the cluster's parallelism instead of letting AQE coalesce them by bytes.
    n_tasks = max(1, min(batches.count(), 16 * spark.sparkContext.defaultParallelism))
    small = (
        replicated.repartition(n_tasks, *by, "_batch").groupBy(*by, "_batch")
        .cogroup(plan_side.repartition(n_tasks, *plan_keys).groupBy(*plan_keys))
        .applyInPandas(fit_batch, schema=out_schema)
    )
    results = [small]
    for key in large:
        group, trials = rows.where(_is_group(by, key)), batched_plan.where(_is_group(by, key))
        for n in [r.trial_number for r in trials.select("trial_number").collect()] if period else [None]:
            valid_mark = 1 if n is None else n
            split = F.when(F.col("_mark") == valid_mark, "valid").when(F.col("_mark") < valid_mark, "train")
            results.append(_large_trials(group.withColumn("split", split), trials if n is None else trials.where(F.col("trial_number") == n),
                                         key, keys, features, label, seed, out_schema))
    merged = results[0]
    for r in results[1:]:
        merged = merged.unionByName(r)
    return merged.select(
        *by, "trial_number", "state", "value",
        F.from_json("params_json", "map<string,string>").alias("params"),
    )


def _fitted(train: DataFrame, keys, features, label, params: dict[int, BoosterParams]) -> dict[int, HistBooster]:
    """The models that can be fitted. They are fitted together; if that fails, in halves until the failing ones are alone."""
    try:
        return dict(zip(params, fit_boosters(train, keys, features, label, list(params.values()))))
    except Exception as error:
        if len(params) == 1:
            log.warning("a boosted-tree fit failed: %s", str(error)[:200])
            return {}
    items, half = list(params.items()), len(params) // 2
    return {i: m for part in (items[:half], items[half:]) for i, m in _fitted(train, keys, features, label, dict(part)).items()}


def _large_trials(rows: DataFrame, plan: DataFrame, key, keys, features, label, seed, schema) -> DataFrame:
    """Trials of one large group, fitted together by the whole cluster."""
    trials = plan.select("trial_number", "params_json").orderBy("trial_number").collect()
    params = {}
    for i, t in enumerate(trials):
        try:
            params[i] = BoosterParams.from_map(json.loads(t.params_json), seed=trial_seed(seed, t.trial_number))
        except Exception:
            continue  # not a number: the trial has no fit
    values = {}
    if params and not rows.where(F.col("split") == "train").isEmpty():
        models = _fitted(rows.where(F.col("split") == "train"), keys, features, label, params)

        def errors(batches):
            for pdf in batches:
                X, y = _matrix(pdf, features), pdf["_y"].to_numpy(dtype=np.float64, na_value=np.nan)
                yield pd.DataFrame([(i, float(np.sum((m.predict(X) - y) ** 2)), len(y)) for i, m in models.items()],
                                   columns=["i", "sse", "n"])

        valid = rows.where(F.col("split") == "valid").select(*features, F.col(label).cast("double").alias("_y"))
        sums = valid.mapInPandas(errors, "i int, sse double, n long").groupBy("i").agg(F.sum("sse"), F.sum("n"))
        values = {i: math.sqrt(sse / n) for i, sse, n in sums.collect() if n and math.isfinite(sse)}
    out = [(*key, int(t.trial_number), "COMPLETE" if i in values else "FAIL", values.get(i), t.params_json)
           for i, t in enumerate(trials)]
    return rows.sparkSession.createDataFrame(out, schema)


def fit_predict(rows: DataFrame, by: Sequence[str], features: Sequence[str], label: str = "label",
                keys: Sequence[str] = ("sku_id", "date"), params: dict[str, str] | None = None,
                seed: int = 42, max_local_rows: int = MAX_LOCAL_ROWS,
                group_params: DataFrame | None = None) -> DataFrame:
    """Fit one model per group on its 'train' rows and predict its 'valid' rows.

    ``group_params`` (``by`` + ``params`` map, one row per group) gives each group its own
    hyperparameters, on top of ``params``, and optionally its own ``seed``; groups without a
    row there are not fitted.
    Returns ``keys`` + ``by`` + ``label`` + ``prediction``; a group without training rows gets
    NULL predictions.
    """
    by, features, keys = list(by), list(features), list(keys)
    if group_params is None:
        group_params = rows.select(*by).distinct().withColumn("params", F.from_json(F.lit("{}"), "map<string,string>"))
    else:
        rows = rows.join(group_params.select(*by), by, "left_semi")
    models = fit_models(rows.where(F.col("split") == "train"), group_params, by, features, label, keys, seed, max_local_rows, params)
    models = materialize(models, rows.sparkSession, "boosted_trees", "models", fresh=True)
    valid = rows.where(F.col("split") == "valid").select(*keys, *by, *features, label)
    return predict_saved(models, valid, by, features, keys).select(*keys, *by, label, "prediction")


def fit_models(rows: DataFrame, group_params: DataFrame, by: Sequence[str], features: Sequence[str], label: str = "label",
               keys: Sequence[str] = ("sku_id", "date"), seed: int = 42, max_local_rows: int = MAX_LOCAL_ROWS,
               params: dict[str, str] | None = None) -> DataFrame:
    """One model per group of ``group_params`` (``by`` + ``params``), fitted on all its rows: ``by`` + ``model`` (bytes).

    ``params`` holds for all groups where their own say nothing else.
    """
    by, features, keys = list(by), list(features), list(keys)
    settings = group_params.select(*by, F.to_json("params").alias("_params"))
    source = rows.select(*by, *keys, *features, label).join(settings.select(*by), by, "left_semi")
    small_rows, large = _split_by_size(source, by, max_local_rows)
    schema = T.StructType([*(rows.schema[c] for c in by), T.StructField("model", T.BinaryType())])

    def booster_params(text: str) -> BoosterParams:
        merged = {**(params or {}), **json.loads(text)}
        return BoosterParams.from_map(merged, seed=int(merged.get("seed", seed)))

    def fit_group(data: pd.DataFrame) -> pd.DataFrame:
        group = _Group(data)
        everything = np.ones(len(group.y), bool)
        binner, (B,) = group.binned(everything, everything)
        model = HistBooster(booster_params(data["_params"].iloc[0])).fit_binned(JointBins(B, binner.n_bins), group.y, binner)
        return data[by].head(1).assign(model=[model.to_bytes()])

    packed = pack_groups(small_rows.withColumn("_mark", F.lit(0)), by, keys, [*features, label, "_mark"])
    models = spread_groups(packed.join(settings, by), by, settings.count()).groupBy(*by).applyInPandas(fit_group, schema=schema)
    for key in large:
        (model,) = fit_boosters(source.where(_is_group(by, key)), keys, features, label,
                                [booster_params(settings.where(_is_group(by, key)).select("_params").first()[0])])
        models = models.unionByName(rows.sparkSession.createDataFrame([(*key, model.to_bytes())], schema))
    return models


def predict_saved(models: DataFrame, rows: DataFrame, by: Sequence[str], features: Sequence[str],
                  keys: Sequence[str] = ("sku_id", "date")) -> DataFrame:
    """``rows`` with the ``prediction`` of their group's saved model, null for a group without one.

    Each group is dealt into parts of bounded size, and its model is sent once to each part.
    """
    by, features, keys = list(by), list(features), list(keys)
    parts = -(-rows.count() // SCORED_ROWS) or 1
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    sent = models.select(*[F.col(c).alias(f"m_{c}") for c in by], "model", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("m_part"))
    schema = T.StructType([*rows.schema.fields, T.StructField("prediction", T.DoubleType())])

    def score(data: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        out = data[rows_columns].copy()
        known = len(model) and len(data)
        out["prediction"] = HistBooster.from_bytes(model["model"].iloc[0]).predict(_matrix(data, features)) if known else None
        return out

    rows_columns = rows.columns
    return dealt.groupBy(*by, "_part").cogroup(sent.groupBy(*[f"m_{c}" for c in by], "m_part")).applyInPandas(score, schema=schema)
