"""Regression metrics per group as one aggregate pass (partial aggregation, no collect)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, by: Sequence[str] = (), prediction: str = "prediction",
                       label: str = "label") -> DataFrame:
    """n, RMSE, MAE and R^2 of ``prediction`` against ``label`` per ``by`` group.

    ``n`` counts all rows; the error terms use the rows where both values are known, and R^2 is
    ``1 - SS_res / SS_tot`` over those same rows (``SS_tot = count * var_pop(label)``), NULL when
    every such label of the group is equal.
    """
    err = F.col(prediction) - F.col(label)
    known = F.when(err.isNotNull(), F.col(label))
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(known) * F.count(known)).alias("_ss_tot"),
    )
    return agg.select(
        *by, "n", F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
    )
