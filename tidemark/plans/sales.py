"""Sales jobs: demand features, the current sales view, validation and the training set.

Every job takes ``(spark, root)``, reads its tables from ``root`` and returns a DataFrame.
Jobs that write (``sales_training_set``) put their tables below the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import demand as D
from tidemark.operators import drift, estimation, sales_history
from tidemark.operators import features as feat
from tidemark.operators.preparation import FEATURES, exact_split, feature_target_split, label_encode, validate_sales
from tidemark.operators.training import build_training_set
from tidemark.operators.versions import latest_by_key
from tidemark.session import work_path
from tidemark.sources import read_table

KEYS = ["sku_id", "date"]
CARRY = ["sku_id", "date", "loaded_at"]

# Defaults of the calendar built for every product.
SPINE_END, SPINE_DAYS = "2025-12-31", 1000
# Categories selected by the category filter job, as job-parameter JSON text.
SELECTED_CATEGORIES_JSON = '["headphones","speakers"]'


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_sales")


def _params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_params")


def current_sales(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each (sku_id, date): greatest ``loaded_at``, resends collapsed."""
    return latest_by_key(_sales(spark, root), KEYS, "loaded_at")


def latest_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and day: the latest version by loaded_at, resends and late corrections applied."""
    return current_sales(spark, root)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """A fixed number of consecutive days per product, ending on the spine's end date."""
    skus = _sales(spark, root).select("sku_id").distinct()
    return feat.date_spine(skus, SPINE_END, SPINE_DAYS)


def attach_category_params(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with its category's demand parameters; fails naming a category without parameters."""
    rows = _sales(spark, root).select(*CARRY, "category")
    return feat.attach_category_params(rows, _params(spark, root)).select(
        *CARRY, "category", *feat.PARAM_COLUMNS
    )


def _distinct_days(spark: SparkSession, root: str) -> DataFrame:
    return _sales(spark, root).select(*KEYS).distinct()


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Day of week (Monday = 0), weekend flag and month for every current product-day."""
    return feat.calendar_features(_distinct_days(spark, root)).select(
        *KEYS, "day_of_week", "is_weekend", "month"
    )


def seasonality_factor(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal demand multiplier of every current product-day, by calendar month."""
    return feat.seasonality_factor(_distinct_days(spark, root))


def promo_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Promotion probability of every current product-day, from its season."""
    return feat.promo_propensity(_distinct_days(spark, root))


def marketing_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Marketing spend raised on promotion days and clipped to [0, 1], per sales row."""
    return feat.marketing_uplift(_sales(spark, root)).select(*CARRY, "marketing_spend", "spend_after")


def stock_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Demand multiplier of each sales row's normalised stock level."""
    return feat.stock_multiplier(_sales(spark, root)).select(*CARRY, "stock_level", "stock_multiplier")


def effective_price(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row's price after its percentage discount."""
    return feat.effective_price(_sales(spark, root)).select(*CARRY, "effective_price")


def _with_params(spark: SparkSession, root: str, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else _sales(spark, root)
    return feat.attach_category_params(sales, _params(spark, root), strict=False)


def price_effect(spark: SparkSession, root: str) -> DataFrame:
    """Own-price demand effect of each sales row, relative to its category's minimum price."""
    return feat.price_effect(_with_params(spark, root)).select(*CARRY, "category", "price_effect")


def competitor_effect(spark: SparkSession, root: str) -> DataFrame:
    """Demand effect of the competitor's price gap to each row's effective price."""
    return feat.competitor_effect(_with_params(spark, root)).select(*CARRY, "category", "competitor_effect")


def demand_score(spark: SparkSession, root: str) -> DataFrame:
    """The additive demand model's score of each sales row with known category parameters."""
    return feat.demand_score(_with_params(spark, root)).select(*CARRY, "category", "demand")


def expected_units(spark: SparkSession, root: str) -> DataFrame:
    """Expected whole units of each sales row after seasonality and stock multipliers."""
    scored = feat.expected_units(feat.demand_score(_with_params(spark, root)))
    return scored.select(*CARRY, "category", "expected_units")


def sales_projection(spark: SparkSession, root: str) -> DataFrame:
    """The eleven standard sales columns in order, with prices and rating rounded to 2 places and spend to 3."""
    return feat.sales_projection(_sales(spark, root), keep=["sku_id", "loaded_at"])


def _current_expected(spark: SparkSession, root: str) -> DataFrame:
    current = current_sales(spark, root)
    return feat.expected_units(feat.demand_score(_with_params(spark, root, current)))


def category_month_units(spark: SparkSession, root: str) -> DataFrame:
    """Per category and month: expected units of the demand model against units sold."""
    rows = _current_expected(spark, root)
    return rows.groupBy("category", F.trunc("date", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("expected_units").alias("expected_units"),
        F.count("expected_units").alias("n_expected"),
    )


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R^2 per category of expected units against units sold."""
    from tidemark.operators.metrics import regression_metrics

    rows = _current_expected(spark, root).where(
        F.col("expected_units").isNotNull() & F.col("units_sold").isNotNull()
    )
    return regression_metrics(
        rows.select("category", F.col("expected_units").cast("double").alias("prediction"),
                    F.col("units_sold").cast("double").alias("label")),
        by=["category"],
    )


def quarantine_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current product-days that fail validation, with the first failing reason."""
    return build_training_set(_sales(spark, root), _params(spark, root)).quarantine


def daily_sales_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing days inside each SKU's reported span, from gaps between consecutive days."""
    days = _distinct_days(spark, root)
    nxt = F.lead("date").over(Window.partitionBy("sku_id").orderBy("date"))
    gaps = days.withColumn("_next", nxt).where(F.datediff(F.col("_next"), F.col("date")) > 1)
    return gaps.select(
        "sku_id",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"),
    )


def stock_level_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the code of each stock level the training set uses, for scoring new data."""
    return build_training_set(_sales(spark, root), _params(spark, root)).mapping


def label_encode_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row's stock level as a per-category integer code (sorted order of levels present)."""
    sales = _sales(spark, root)
    return label_encode(sales, "stock_level", by=["category"], out="stock_code").select(
        *CARRY, "category", "stock_level", "stock_code"
    )


def _encoded_current(spark: SparkSession, root: str) -> DataFrame:
    current = current_sales(spark, root)
    return label_encode(current, "stock_level", by=["category"], out="stock_code")


def feature_target_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Current sales rows as keys, the eight model features and the units-sold label."""
    return feature_target_split(_encoded_current(spark, root))


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Encode, separate and split the current sales rows in one step."""
    table = feature_target_split(_encoded_current(spark, root), keys=["sku_id", "date", "category"])
    split = exact_split(table, keys=KEYS, by=["category"], test_size=0.25, seed=42)
    return split.select(
        "sku_id", "date", "category", "price", "competitor_price", "discount_pct", "is_weekend",
        "is_promo", "marketing_spend", "avg_rating", "stock_code", "label", "split",
    )


def train_valid_split(spark: SparkSession, root: str) -> DataFrame:
    """Each product-day in its latest version's category (ties: lowest category), split exactly."""
    sales = _sales(spark, root)
    units = sales.groupBy(*KEYS).agg(
        F.min(F.struct((-F.unix_micros("loaded_at")).alias("o"), F.col("category").alias("c"))).alias("_v")
    ).select(*KEYS, F.col("_v.c").alias("category"))
    return exact_split(units, keys=KEYS, by=["category"], test_size=0.25, seed=42)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation row counts per category of the written training set."""
    rows = build_training_set(_sales(spark, root), _params(spark, root)).rows
    return rows.groupBy("category", "split").agg(F.count(F.lit(1)).alias("n_rows")).unionByName(
        # A category whose rows all went to validation still reports a 'train' row of 0.
        rows.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.ceil(F.lit(0.25) * F.col("_n")) == F.col("_n"))
        .select("category", F.lit("train").alias("split"), F.lit(0).cast("bigint").alias("n_rows"))
    )


def select_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows of the categories named in a JSON list parameter."""
    from tidemark.operators.tuning import select_categories as select

    return select(_sales(spark, root), SELECTED_CATEGORIES_JSON)


def sales_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Validate, encode and split the sales feed; write the training set (partitioned by
    category), the quarantine and the stock-level mapping, replacing earlier output."""
    built = build_training_set(_sales(spark, root), _params(spark, root))
    base = work_path(spark, "sales_training_set")
    built.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    built.mapping.write.mode("overwrite").parquet(f"{base}/stock_level_mapping")
    built.rows.write.mode("overwrite").partitionBy("category").parquet(f"{base}/training_set")
    back = spark.read.parquet(f"{base}/training_set")
    return back.select(*built.rows.columns)


def estimate_category_params(spark: SparkSession, root: str) -> DataFrame:
    """Every category's demand parameters, estimated from the units sold, to replace values set by hand."""
    kept = validate_sales(_sales(spark, root), _params(spark, root)).where(F.col("reason").isNull())
    return estimation.estimate_category_params(kept, _params(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each category's model inputs and sales have shifted from a year earlier, by month: a reason to fit again."""
    rows = build_training_set(_sales(spark, root), _params(spark, root)).rows
    return drift.yearly_drift(rows, [*FEATURES, "label"])


def sales_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each product-day's recent sales as known when the day began, so that models can learn from past demand."""
    return sales_history.sales_history_features(_sales(spark, root).select("sku_id", "date", "units_sold", "loaded_at"))
