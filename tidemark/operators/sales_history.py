"""Each product-day's recent sales as they were known when the day began.

A late record or correction changes what later days know, never what earlier ones knew. So each version of a
day's units is known over a span of days: from the first that begins after it was loaded to the one that
begins after its successor was. Sums over those spans need no pair of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import DAY_MICROS
from tidemark.session import materialize

KEY = ["sku_id", "day"]
#: Days whose units are averaged.
WINDOWS = (7, 28)


def known_spans(sales: DataFrame) -> DataFrame:
    """``sku_id``, ``sold`` (the day that ``units`` were sold), and the days ``[start, end)`` that know them so.

    Days are counted from 1970. ``end`` is null where nothing followed. Of rows loaded last, the greatest units count;
    units that became null are known by nobody from then on.
    """
    sold = F.unix_date("date")
    start = F.greatest(F.floor(F.unix_micros("loaded_at") / DAY_MICROS).cast("int"), sold) + 1
    versions = sales.groupBy("sku_id", sold.alias("sold"), start.alias("start")).agg(
        F.max(F.struct("loaded_at", "units_sold"))["units_sold"].alias("units")
    )
    following = F.lead("start").over(Window.partitionBy("sku_id", "sold").orderBy("start"))
    return versions.withColumn("end", following).where(F.col("units").isNotNull())


def recent_sums(spans: DataFrame, days: DataFrame) -> DataFrame:
    """Add to each of ``days`` the sum ``units_<n>`` and number ``days_<n>`` of the known days among the last n.

    Units enter a running sum where their span starts and leave it where it ends or they grow too old.
    """
    sums = [f"{what}_{n}" for n in WINDOWS for what in ("units", "days")]
    changes = []
    for n in WINDOWS:
        end = F.least("end", F.col("sold") + n + 1)
        for day, sign in ((F.col("start"), 1), (end, -1)):
            by = F.when(end > F.col("start"), F.lit(sign)).otherwise(0)
            amounts = {f"units_{n}": by * F.col("units"), f"days_{n}": by}
            changes.append(F.struct(day.alias("day"), *[amounts.get(c, F.lit(0)).cast("long").alias(c) for c in sums]))
    per_day = (
        spans.select("sku_id", F.explode(F.array(*changes)).alias("c")).select("sku_id", "c.*")
        .unionByName(days.select(*KEY, F.lit(True).alias("asked")), allowMissingColumns=True)
        .groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in sums], F.max("asked").alias("asked"))
    )
    # One row a day is left, so a product's window is no longer than the calendar.
    upto = Window.partitionBy("sku_id").orderBy("day")
    running = [F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in sums]
    return per_day.select(*KEY, "asked", *running).where("asked").drop("asked")


def last_known(spans: DataFrame, days: DataFrame, first: int, last: int) -> DataFrame:
    """``last_units`` of each of ``days`` between ``first`` and ``last``: the units of the latest day it knows.

    Spans are cut into blocks of 1, 2, 4 ... days, at most two of a size. A day lies in one block of each size, so it
    meets few rows however long its product's history is.
    """
    sizes = range(max(1, (last - first + 1).bit_length()))
    a, b = F.col("start") - first, F.least(F.col("end"), F.lit(last + 1)) - first
    block = lambda size, at: F.struct(F.lit(size).alias("size"), at.alias("at"))
    blocks = []
    for size in sizes:
        left, right = -F.shiftright(-a, size), F.shiftright(b, size)
        odd = lambda x: x.bitwiseAND(1) == 1
        blocks.append(F.when((left < right) & odd(left), block(size, left)))
        blocks.append(F.when((left + left.bitwiseAND(1) < right) & odd(right), block(size, right - 1)))
    known = (
        spans.select("sku_id", "sold", "units", F.explode(F.array_compact(F.array(*blocks))).alias("block"))
        .groupBy("sku_id", "block.size", "block.at").agg(F.max(F.struct("sold", "units")).alias("latest"))
    )
    asked = days.select(*KEY, F.explode(F.array(*[block(s, F.shiftright(F.col("day") - first, s)) for s in sizes])).alias("block"))
    met = asked.select(*KEY, "block.*").join(known, ["sku_id", "size", "at"])
    return met.groupBy(*KEY).agg(F.max("latest")["units"].alias("last_units"))


def sales_history_features(sales: DataFrame) -> DataFrame:
    """One row per product and day with the product's earlier sales known when the day began, at 00:00 UTC.

    ``last_units`` are those of the latest known day; ``mean_units_7`` and ``mean_units_28`` are means over the known
    days among the last 7 and 28, and ``days_28`` is their number. Without known days, means and ``last_units`` are null.
    """
    spark = sales.sparkSession
    first, last = sales.agg(F.min(F.unix_date("date")), F.max(F.unix_date("date"))).first()
    spans = materialize(known_spans(sales), spark, "sales_history", fresh=True)
    days = sales.select("sku_id", F.unix_date("date").alias("day")).distinct()
    found = recent_sums(spans, days).join(last_known(spans, days, first or 0, last or 0), KEY, "left")
    mean = lambda n: F.when(F.col(f"days_{n}") > 0, F.col(f"units_{n}") / F.col(f"days_{n}")).alias(f"mean_units_{n}")
    return found.select("sku_id", F.date_from_unix_date("day").alias("date"), "last_units", mean(7), mean(28), "days_28")
