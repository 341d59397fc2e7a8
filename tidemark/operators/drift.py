"""How far distributions have shifted from one period to another.

The distance is the largest gap between two cumulative shares (Kolmogorov and Smirnov). Equal values are counted
first; the counts are then sorted over the whole cluster, so that running totals need one task neither per
feature nor per group: each sorted part counts for itself, and the parts' totals, a few rows, are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def distribution_distance(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Largest gap between the cumulative shares of ``before`` and ``now`` over ``value``, per group ``by``.

    ``counts`` has one row per group and value. Returns ``by``, ``n_before``, ``n_now`` and ``drift`` for groups
    with values in both.
    """
    by = list(by)
    ordered = counts.repartitionByRange(*by, "value").withColumn("_part", F.spark_partition_id())
    ordered = materialize(ordered, counts.sparkSession, "distribution_distance", fresh=True)
    parts = ordered.groupBy(*by, "_part").agg(F.sum("before").alias("_b"), F.sum("now").alias("_n"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    parts = parts.select(
        *by, "_part", F.coalesce(F.sum("_b").over(earlier), zero).alias("_b"), F.coalesce(F.sum("_n").over(earlier), zero).alias("_n"),
        F.sum("_b").over(group).alias("n_before"), F.sum("_n").over(group).alias("n_now"),
    ).where("n_before > 0 and n_now > 0")
    upto = Window.partitionBy(*by, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c, carried, n: (F.sum(c).over(upto) + F.col(carried)) / F.col(n)
    gaps = ordered.join(parts, [*by, "_part"]).select(
        *by, "n_before", "n_now", F.abs(share("before", "_b", "n_before") - share("now", "_n", "n_now")).alias("gap")
    )
    return gaps.groupBy(*by, "n_before", "n_now").agg(F.max("gap").alias("drift"))


def yearly_drift(rows: DataFrame, columns: Sequence[str], by: str = "category", date: str = "date") -> DataFrame:
    """The shift of each column's values in a month from the same month a year earlier, per group ``by``.

    Null values don't count; a month is given by its first day.
    """
    pair = lambda c: F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
    values = rows.select(by, F.trunc(date, "month").alias("month"), F.inline(F.array(*[pair(c) for c in columns])))
    counts = values.where("value is not null").groupBy(by, "month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    # A month's values count for itself and for the same month of the next year.
    none = F.lit(0).cast("bigint")
    roles = F.array(
        F.struct(F.col("month").alias("month"), none.alias("before"), F.col("n").alias("now")),
        F.struct(F.add_months("month", 12).alias("month"), F.col("n").alias("before"), none.alias("now")),
    )
    compared = counts.select(by, "feature", "value", F.inline(roles)).groupBy(by, "month", "feature", "value").agg(
        F.sum("before").alias("before"), F.sum("now").alias("now")
    )
    return distribution_distance(compared, [by, "month", "feature"]).select(by, "month", "feature", "n_before", "n_now", "drift")
