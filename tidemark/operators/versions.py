"""Latest-version selection for feeds with resends and late corrections.

Every feed here (sales rows, play sessions, profile records, trial rows) can repeat a key:
identical resends, corrections with a later load time, or copies of a trial. The reduction is
a hash aggregate ``max(struct(order, row...))`` per key rather than a ranking window:

* it plans as a partial (map-side) aggregate, so resends of a hot key collapse before the
  shuffle and one key holding a large share of rows never lands whole in one sort;
* the struct's field order makes the tie-break deterministic (greatest order value, then the
  remaining columns), so reruns return the same row.

Map columns cannot be compared, so they travel as key-sorted entry arrays and are rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.common import sorted_entries


def _encode(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.MapType):
        return sorted_entries(F.col(name)).alias(name)
    return F.col(name)


def _decode(df: DataFrame, name: str, path: str) -> Column:
    if isinstance(df.schema[name].dataType, T.MapType):
        return F.map_from_entries(F.col(path)).alias(name)
    return F.col(path).alias(name)


def row_hash(df: DataFrame, cols: Sequence[str]) -> Column:
    """A 52-bit hash of a row's values, NULL-aware, maps by their sorted entries."""
    parts: list[Column] = []
    for c in cols:
        parts.append(_encode(df, c))
        parts.append(F.col(c).isNull())
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 52) - 1))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (ties: greatest other columns).

    Without ``order`` it is a deterministic de-duplication by key. Output keeps the input's
    column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    fields = ([F.col(order)] if order else []) + [_encode(df, c) for c in rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_v"))
    out = [F.col(k) for k in keys]
    if order:
        out.append(F.col(f"_v.{order}").alias(order))
    out += [_decode(df, c, f"_v.{c}") for c in rest]
    return best.select(*out).select(*df.columns)


def latest_with_conflicts(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Like ``latest_by_key`` plus a boolean ``conflict``: differing rows tie on the greatest order.

    Identical repeats are not a conflict. The test compares the largest and smallest row hash
    among the rows at the greatest order value, still in one partial aggregate.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    h = row_hash(df, rest)
    best = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(order), *[_encode(df, c) for c in rest])).alias("_v"),
        F.max(F.struct(F.col(order).alias("o"), h.alias("h"))).alias("_hi"),
        F.max(F.struct(F.col(order).alias("o"), (-h).alias("h"))).alias("_lo"),
    )
    out = [F.col(k) for k in keys] + [F.col(f"_v.{order}").alias(order)]
    out += [_decode(df, c, f"_v.{c}") for c in rest]
    out.append((F.col("_hi.h") != -F.col("_lo.h")).alias("conflict"))
    return best.select(*out).select(*df.columns, "conflict")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats; works with map columns, unlike ``distinct()``."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    enc = df.select(*[_encode(df, c) for c in df.columns]).dropDuplicates()
    return enc.select(*[_decode(df, c, c) for c in df.columns])
