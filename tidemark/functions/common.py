"""Generic Column helpers: seeded uniforms, artifact path parts, strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_52 = (1 << 52) - 1


def seeded_hash52(seed: int, *cols: Column | str) -> Column:
    """A 52-bit non-negative integer hash of ``cols`` under ``seed``.

    Deterministic whatever the partitioning or input order; the basis of seeded splits and
    draws. Uses xxhash64 (JVM-side, vectorisable) with the seed folded into the input.
    """
    return F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit(_MASK_52))


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from ``seeded_hash52``."""
    return seeded_hash52(seed, *cols).cast("double") / F.lit(float(1 << 52))


def top_level_name(path: Column) -> Column:
    """The part of a '/'-separated path before its first '/', or the whole path."""
    return F.substring_index(path, "/", 1)


def strict_int(text: Column) -> Column:
    """Trimmed base-10 integer text as int; anything else (or overflow) gives NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Trimmed decimal number text as double; anything else gives NULL."""
    t = F.trim(text)
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double")
    )


def sorted_entries(m: Column) -> Column:
    """A map as its entries sorted by key: an orderable, comparable encoding of the map."""
    return F.array_sort(F.map_entries(m))
