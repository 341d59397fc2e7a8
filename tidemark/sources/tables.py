"""Explicit schemas and readers for the input tables.

Every job reads with an explicit schema: no inference, so a drifted file fails at the scan
instead of silently changing types downstream. Tables live as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()
_MAP = T.MapType(T.StringType(), T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "category_params": _schema(
        ("category", _S), ("base_demand", _I), ("price_min", _D), ("price_max", _D),
        ("price_sensitivity", _D), ("promo_boost", _I), ("weekend_boost", _I),
    ),
    "tuning_configs": _schema(
        ("step_name", _S), ("category", _S), ("experiment_name", _S), ("n_trials", _S),
        ("test_size", _S),
    ),
    "experiments": _schema(
        ("experiment_id", _S), ("experiment_name", _S), ("lifecycle_stage", _S),
        ("created_at", _TS),
    ),
    "games": _schema(
        ("game_id", _L), ("title", _S), ("game_type", _S), ("provider", _S), ("rtp", _D),
        ("volatility", _S), ("min_stake", _D), ("launched_on", _DT),
    ),
    "daily_sales": _schema(
        ("sku_id", _L), ("category", _S), ("date", _DT), ("price", _D),
        ("competitor_price", _D), ("discount_pct", _I), ("is_weekend", _I), ("is_promo", _I),
        ("marketing_spend", _D), ("avg_rating", _D), ("stock_level", _S), ("units_sold", _L),
        ("loaded_at", _TS),
    ),
    "runs": _schema(
        ("run_id", _S), ("experiment_id", _S), ("run_name", _S), ("status", _S),
        ("start_time", _TS), ("end_time", _TS), ("params", _MAP),
    ),
    "artifacts": _schema(
        ("run_id", _S), ("path", _S), ("is_dir", _B), ("file_size", _L), ("modified_at", _TS),
    ),
    "trials": _schema(
        ("run_id", _S), ("source", _S), ("study_seq", _I), ("study_name", _S),
        ("trial_number", _I), ("state", _S), ("value", _D), ("params", _MAP),
        ("datetime_start", _TS), ("datetime_complete", _TS),
    ),
    "players": _schema(
        ("user_id", _L), ("segment", _S), ("country", _S), ("birth_year", _I),
        ("signup_at", _TS), ("marketing_opt_in", _B), ("updated_at", _TS),
    ),
    "interactions": _schema(
        ("interaction_id", _L), ("user_id", _L), ("game_id", _L), ("started_at", _TS),
        ("received_at", _TS), ("rounds", _I), ("stake", _D), ("payout", _D),
        ("duration_s", _I), ("device", _S),
    ),
}

# The trial table of a consolidated store: the trials columns plus the experiment name.
STORE_COLUMNS = [
    "experiment_name", "run_id", "source", "study_seq", "study_name", "trial_number",
    "state", "value", "params", "datetime_start", "datetime_complete",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def check_schema(df: DataFrame, name: str) -> None:
    """Raise when ``df`` lacks a declared column or carries it with another type."""
    expected = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: schema mismatch: " + "; ".join(problems))
