"""Least-squares estimates of the demand model's parameters, one fit per category.

Spark sums up the terms' means and covariances in one aggregation, so a category of any size costs one small
row; the fit itself solves seven equations per category.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import demand as D

ESTIMATES = ["base_demand", "price_effect", "competitor_effect", "weekend_boost", "promo_boost", "spend_effect", "rating_effect"]
# Terms whose correlation matrix has a smaller eigenvalue are taken as dependent on each other.
LEAST_EIGENVALUE = 1e-9


def least_squares(rows: DataFrame, by: str, label: Column, terms: dict[str, Column], intercept: str) -> DataFrame:
    """Ordinary least squares of ``label`` on ``terms`` and an ``intercept`` for each group ``by``.

    Returns ``by``, the row count ``n`` and a column for each estimate. All estimates are null where they
    aren't unique, or where a row's term is null. Covariances are taken around the means, so large values
    with small differences keep their precision.
    """
    names = list(terms)
    data = rows.select(by, label.cast("double").alias("y"), *[c.cast("double").alias(f"x{i}") for i, c in enumerate(terms.values())])
    columns = [f"x{i}" for i in range(len(names))] + ["y"]
    pairs = list(combinations_with_replacement(columns, 2))
    sums = data.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.array_contains(F.array(*[F.col(c).isNull() for c in columns]), True), 0).otherwise(1)).alias("known"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            out = []
            for group in groups.itertuples(index=False):
                estimates = [None] * (len(names) + 1)
                if group.known and group.n > len(names):
                    estimates = _solved(np.array(group.means, float), np.array(group.covariances, float)) or estimates
                out.append([group[0], group.n, *estimates])
            yield pd.DataFrame(out, columns=[by, "n", intercept, *names])

    kinds = ", ".join(f"`{c}` double" for c in [intercept, *names])
    return sums.mapInPandas(solve, f"`{by}` {rows.schema[by].dataType.simpleString()}, n bigint, {kinds}")


def _solved(means: np.ndarray, covariances: np.ndarray) -> list[float] | None:
    """Intercept and slopes from the means and the upper triangle of the covariances, the label last."""
    size = len(means)
    full = np.zeros((size, size))
    full[np.triu_indices(size)] = covariances
    full = full + np.triu(full, 1).T
    spread = np.sqrt(np.diag(full)[:-1])
    if not np.isfinite(full).all() or (spread <= 1e-12 * np.maximum(1.0, np.abs(means[:-1]))).any():
        return None
    correlation = full[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
        return None
    slopes = np.linalg.solve(correlation, full[:-1, -1] / spread) / spread
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def estimate_category_params(kept: DataFrame, params: DataFrame) -> DataFrame:
    """The demand parameters of each category that fit its units sold best.

    ``kept`` holds validated sales rows; those without a discount or promotion flag are left out. Units are
    taken before the seasonal and stock multipliers. A category whose minimum price is 0 has no estimates.
    """
    rows = kept.where(F.col("discount_pct").isNotNull() & F.col("is_promo").isNotNull()).join(
        params.select("category", "price_min"), "category"
    )
    price = D.effective_price(F.col("price"), F.col("discount_pct"))
    lowest = F.nullif("price_min", F.lit(0.0))
    multiplier = D.seasonality(F.col("date")) * D.stock_multiplier(F.col("stock_level"))
    terms = [
        price / lowest, (F.col("competitor_price") - price) / lowest, D.weekend_flag(F.col("date")), F.col("is_promo"),
        D.spend_after_uplift(F.col("marketing_spend"), F.col("is_promo")), F.col("avg_rating") - D.NEUTRAL_RATING,
    ]
    return least_squares(rows, "category", F.col("units_sold") / multiplier, dict(zip(ESTIMATES[1:], terms)), ESTIMATES[0])
