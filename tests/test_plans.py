"""Physical plans of the demand-feature jobs, and models that ignore validation labels."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import gbt
from tidemark.plans import sales

# Jobs that keep one output row per sales row: no shuffle at all (the parameter table is broadcast).
ROW_JOBS = ["attach_category_params", "marketing_uplift", "stock_multiplier", "effective_price", "price_effect",
            "competitor_effect", "demand_score", "expected_units", "sales_projection"]
# Jobs over the current product-day rows: the one shuffle is the latest-version reduction.
PRODUCT_DAY_JOBS = ["calendar_features", "seasonality_factor", "promo_propensity"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+partitioning\([^)]*\)|SinglePartition)", plan)


@pytest.mark.parametrize("name", ROW_JOBS + PRODUCT_DAY_JOBS)
def test_demand_jobs_stay_in_the_jvm(spark, sf, name):
    plan = _plan(getattr(sales, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ROW_JOBS)
def test_row_jobs_do_not_shuffle_the_sales_table(spark, sf, name):
    assert _shuffles(_plan(getattr(sales, name)(spark, sf))) == []


@pytest.mark.parametrize("name", PRODUCT_DAY_JOBS)
def test_product_day_jobs_shuffle_once_by_key(spark, sf, name):
    shuffles = _shuffles(_plan(getattr(sales, name)(spark, sf)))
    assert len(shuffles) == 1 and "sku_id" in shuffles[0] and "date" in shuffles[0], shuffles


def test_boosted_tree_predictions_ignore_validation_labels(spark):
    rng = np.random.default_rng(0)
    rows = [("g", i, float(x), float(2 * x + rng.normal()), "valid" if i % 4 == 0 else "train")
            for i, x in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame(rows, "g string, sku_id long, x double, label double, split string")
    shifted = df.withColumn("label", F.when(F.col("split") == "valid", F.col("label") + 1000).otherwise(F.col("label")))
    a = gbt.fit_predict(df, ["g"], ["x"], keys=["sku_id"], params={"n_estimators": "30"})
    b = gbt.fit_predict(shifted, ["g"], ["x"], keys=["sku_id"], params={"n_estimators": "30"})
    pa = {r.sku_id: r.prediction for r in a.collect()}
    pb = {r.sku_id: r.prediction for r in b.collect()}
    assert pa == pb and len(pa) == 50
