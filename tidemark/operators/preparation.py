"""Training-set preparation: validation, label encoding, feature/label split, exact holdout.

The holdout is exact (``ceil(test_size * n)`` rows per group) and seeded, yet needs no
per-group sort of the whole group: rows are hashed into ``2^bucket_bits`` hash buckets, the
small table of bucket counts gives each bucket's offset within its group, and rows are
ranked only inside their bucket. Buckets are uniform, so a group holding a third of all rows
is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import demand as D
from tidemark.functions.common import seeded_hash52
from tidemark.operators.versions import latest_with_conflicts

FEATURES = [
    "price", "competitor_price", "discount_pct", "is_weekend", "is_promo", "marketing_spend",
    "avg_rating", "stock_code",
]
VALID_STOCK_LEVELS = ("low", "medium", "high")
# Checks in the order they are reported; the first failing one is the row's reason.
QUARANTINE_REASONS = ("conflict", "unknown_category", "missing_feature", "bad_label", "bad_stock_level")


def quarantine_reason(has_params: Column, conflict: Column, labelled: bool = True) -> Column:
    """The first failing validation check of a latest sales version, or NULL when it passes.

    Units sold are not checked unless ``labelled``, as for rows to predict.
    """
    missing = (
        D.is_missing(F.col("price")) | D.is_missing(F.col("competitor_price"))
        | D.is_missing(F.col("marketing_spend")) | D.is_missing(F.col("avg_rating"))
    )
    level = D.normalized_level(F.col("stock_level"))
    bad_level = level.isNull() | ~level.isin(*VALID_STOCK_LEVELS)
    return (
        F.when(conflict, F.lit("conflict"))
        .when(~has_params, F.lit("unknown_category"))
        .when(missing, F.lit("missing_feature"))
        .when(F.lit(labelled) & (F.col("units_sold").isNull() | (F.col("units_sold") < 0)), F.lit("bad_label"))
        .when(bad_level, F.lit("bad_stock_level"))
    )


def validate_sales(sales: DataFrame, params: DataFrame, labelled: bool = True) -> DataFrame:
    """Latest version per (sku_id, date) with a ``reason`` column (NULL when it passes)."""
    latest = latest_with_conflicts(sales, ["sku_id", "date"], "loaded_at")
    known = params.select("category").distinct().withColumn("_has_params", F.lit(True))
    return (
        latest.join(known, "category", "left")
        .withColumn("reason", quarantine_reason(F.coalesce(F.col("_has_params"), F.lit(False)), F.col("conflict"), labelled))
        .drop("_has_params", "conflict")
    )


def level_codes(df: DataFrame, col: str, by: Sequence[str], out: str = "code") -> DataFrame:
    """Per ``by`` group, the distinct non-NULL normalised levels numbered 0.. in code-point order.

    Returns the small mapping table ``(*by, level, code)``; the distinct runs as a partial
    aggregate, and the numbering window works on the mapping only.
    """
    levels = (
        df.select(*by, D.normalized_level(F.col(col)).alias("level"))
        .where(F.col("level").isNotNull())
        .distinct()
    )
    w = Window.partitionBy(*by).orderBy("level") if by else Window.orderBy("level")
    return levels.withColumn(out, (F.dense_rank().over(w) - 1).cast("int"))


def label_encode(df: DataFrame, col: str, by: Sequence[str] = (), out: str | None = None,
                 mapping: DataFrame | None = None) -> DataFrame:
    """Add ``out`` (default ``<col>_code``): the row's normalised level code within its group."""
    out = out or f"{col}_code"
    by = list(by)
    mapping = mapping if mapping is not None else level_codes(df, col, by, out)
    keyed = df.withColumn("_level", D.normalized_level(F.col(col)))
    m = mapping.withColumnRenamed("level", "_level")
    if out != "code" and "code" in m.columns:
        m = m.withColumnRenamed("code", out)
    return keyed.join(m, [*by, "_level"], "left").drop("_level")


def feature_target_split(df: DataFrame, keys: Sequence[str] = ("sku_id", "date"),
                         label: str = "units_sold", features: Sequence[str] = FEATURES) -> DataFrame:
    """Key columns, the model features in order, and ``label``; the key is not a feature."""
    missing = [c for c in [*keys, *features, label] if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*keys, *features, F.col(label).alias("label"))


def exact_split(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), test_size: float | str = 0.25,
                seed: int = 42, bucket_bits: int = 16, out: str = "split") -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows of each ``by`` group 'valid', the rest 'train'.

    ``test_size`` is a number, or the name of a column constant within each group. Membership
    is a seeded hash order of ``keys``: repeatable for a seed and independent of partitioning
    and input order. The size is computed in double precision.
    """
    if isinstance(test_size, str):
        share = F.col(test_size).cast("double")
        if test_size not in by:
            by = [*by, test_size]
    else:
        if not 0.0 < float(test_size) < 1.0:
            raise ValueError("test_size must lie strictly between 0 and 1")
        share = F.lit(float(test_size))
    by, keys = list(by), list(keys)
    h = seeded_hash52(seed, *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 52 - bucket_bits))
    counts = hashed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    running = grp.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (
        counts.withColumn("_before", F.sum("_c").over(running) - F.col("_c"))
        .withColumn("_k", F.ceil(share * F.sum("_c").over(grp)))
        .select(*by, "_b", "_before", "_k")
    )
    in_bucket = Window.partitionBy(*by, "_b").orderBy("_h", *keys)
    return (
        hashed.join(offsets, [*by, "_b"], "inner")
        .withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket))
        .withColumn(out, F.when(F.col("_rank") <= F.col("_k"), F.lit("valid")).otherwise(F.lit("train")))
        .drop("_h", "_b", "_before", "_k", "_rank")
    )


def prepare_features(df: DataFrame, test_size: float = 0.25, seed: int = 42,
                     by: Sequence[str] = ("category",), keys: Sequence[str] = ("sku_id", "date")) -> DataFrame:
    """Encode the stock level per group, separate features and label, and split exactly."""
    encoded = label_encode(df, "stock_level", by=by, out="stock_code")
    split = feature_target_split(encoded, keys=[*keys, *by])
    return exact_split(split, keys=keys, by=by, test_size=test_size, seed=seed)
