"""The validated training set built from the raw daily sales feed.

Steps: latest version per (sku_id, date) with a conflict flag, validation with a first failing
reason, stock-level codes per category from the kept rows, then an exact seeded holdout per
category. All steps are aggregates, joins with small tables and bucket-local windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.preparation import (
    FEATURES, exact_split, label_encode, level_codes, validate_sales,
)

TRAINING_COLUMNS = ["sku_id", "date", "category", *FEATURES, "label", "split"]


@dataclass
class TrainingSet:
    rows: DataFrame        # kept rows: keys, category, eight features, label, split
    quarantine: DataFrame  # rejected keys: sku_id, date, loaded_at, reason
    mapping: DataFrame     # category, stock_level, code


def build_training_set(sales: DataFrame, params: DataFrame, test_size: float = 0.25,
                       seed: int = 42) -> TrainingSet:
    checked = validate_sales(sales, params)
    kept = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull()).select("sku_id", "date", "loaded_at", "reason")
    mapping = level_codes(kept, "stock_level", ["category"], "code")
    encoded = label_encode(kept, "stock_level", by=["category"], out="stock_code", mapping=mapping)
    rows = exact_split(
        encoded.withColumn("label", F.col("units_sold")),
        keys=["sku_id", "date"], by=["category"], test_size=test_size, seed=seed,
    ).select(*TRAINING_COLUMNS)
    return TrainingSet(rows, quarantine, mapping.select("category", F.col("level").alias("stock_level"), "code"))
