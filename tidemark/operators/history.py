"""Features of a play session as they were known when it began.

A running count per player or game would put all sessions of a popular game into one task. Instead, each
key's history is cut into days: windows count within a day, and the totals of earlier days, a small table, are
added. A key's work is spread over its days, whatever its share of all sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import latest_by_key
from tidemark.session import materialize

DAY_MICROS = 86_400_000_000


def as_of(rows: DataFrame, events: DataFrame, keys: Sequence[str], sums: dict[str, str],
          latest: dict[str, str] | None = None) -> DataFrame:
    """Add to each row what the ``events`` of its ``keys`` had come to at its time ``t`` (microseconds).

    ``sums`` maps new columns to numeric columns summed over events strictly before ``t``; ``latest`` maps new
    columns to columns whose last non-null value at or before ``t`` is taken. ``rows`` must be among the events:
    both have the named columns, and rows that only bring events along can be dropped afterwards.
    """
    latest, keys = latest or {}, list(keys)
    day = F.floor(F.col("t") / DAY_MICROS)
    known = lambda c: F.when(F.col(c).isNotNull(), F.col("t"))
    days = events.groupBy(*keys, day.alias("_day")).agg(
        *[F.sum(c).alias(f"_{out}") for out, c in sums.items()],
        *[F.max_by(c, known(c)).alias(f"_{out}") for out, c in latest.items()],
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *keys, "_day", *[F.sum(f"_{out}").over(earlier).alias(f"_{out}") for out in sums],
        *[F.last(f"_{out}", ignorenulls=True).over(earlier).alias(f"_{out}") for out in latest],
    )
    same_day = Window.partitionBy(*keys, "_day").orderBy("t")
    before = same_day.rangeBetween(Window.unboundedPreceding, -1)
    upto = same_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    added: dict[str, Column] = {
        out: F.coalesce(F.sum(c).over(before), zero) + F.coalesce(F.col(f"_{out}"), zero) for out, c in sums.items()
    }
    for out, c in latest.items():
        added[out] = F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"_{out}"))
    joined = rows.withColumn("_day", day).join(carried, [*keys, "_day"], "left")
    return joined.withColumns(added).drop("_day", *[f"_{out}" for out in added])


def point_in_time_features(interactions: DataFrame, players: DataFrame) -> DataFrame:
    """One row per session with what was known of its player and game when it began.

    Sessions count in their latest version; of versions that tie, the one with the most rounds. Earlier
    sessions started strictly before, whenever they arrived, so sessions starting at the same moment don't see
    each other. ``segment`` is the one of the latest profile record by then, its last in code-point order if
    records tie. Players and games without a record of their own are kept.
    """
    spark = interactions.sparkSession
    feed = interactions.select("interaction_id", "rounds", "user_id", "game_id", "started_at", "received_at")
    sessions = latest_by_key(feed, ["interaction_id"], "received_at").drop("received_at")
    sessions = materialize(
        sessions.withColumns({"t": F.unix_micros("started_at"), "one": F.lit(1)}), spark, "point_in_time", fresh=True
    )
    # A player's games before a moment are those first played before it.
    firsts = sessions.groupBy("user_id", "game_id").agg(F.min("t").alias("t")).select("user_id", "t", F.lit(1).alias("first"))
    profiles = players.groupBy("user_id", F.unix_micros("updated_at").alias("t")).agg(F.max("segment").alias("segment"))
    profiles = profiles.select("user_id", "t", F.struct("segment").alias("profile"))
    events = sessions.unionByName(firsts, allowMissingColumns=True).unionByName(profiles, allowMissingColumns=True)
    rows = as_of(events, events, ["user_id"], {"player_sessions": "one", "player_games": "first"}, {"record": "profile"})
    rows = rows.where(F.col("interaction_id").isNotNull()).drop("first", "profile")
    rows = as_of(rows, sessions, ["user_id", "game_id"], {"pair_sessions": "one"})
    rows = as_of(rows, sessions, ["game_id"], {"game_sessions": "one"})
    return rows.select(
        "interaction_id", "user_id", "game_id", "started_at", F.col("record.segment").alias("segment"),
        "player_sessions", "player_games", "game_sessions", "pair_sessions", "rounds",
    )
