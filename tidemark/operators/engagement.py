"""Player and game activity from the play-session feed.

Sessions are reduced to their latest version first (``latest_by_key``); every aggregate below
is a hash aggregate with map-side partial aggregation, so the most played game or the most
active player is pre-aggregated in every task before the shuffle. Distinct-player counts use
Spark's two-level distinct aggregation (grouped by (key, player) first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import latest_by_key


def latest_sessions(interactions: DataFrame) -> DataFrame:
    return latest_by_key(interactions, ["interaction_id"], "received_at")


def latest_profiles(players: DataFrame) -> DataFrame:
    return latest_by_key(players, ["user_id"], "updated_at")


def orphan_sessions(sessions: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Sessions whose player is missing from the players table or whose game is missing from the
    games table, with a reason."""
    known_users = players.select("user_id").distinct().withColumn("_u", F.lit(True))
    known_games = games.select("game_id").distinct().withColumn("_g", F.lit(True))
    flagged = sessions.join(known_users, "user_id", "left").join(known_games, "game_id", "left")
    reason = (
        F.when(F.col("_u").isNull() & F.col("_g").isNull(), F.lit("unknown_both"))
        .when(F.col("_u").isNull(), F.lit("unknown_player"))
        .when(F.col("_g").isNull(), F.lit("unknown_game"))
    )
    return flagged.select("interaction_id", "user_id", "game_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def activity_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("players"),
        F.sum("rounds").cast("bigint").alias("rounds"),
        F.sum("stake").alias("stake"),
        F.sum("payout").alias("payout"),
    ]


def player_activity(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    agg = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("rounds").cast("bigint").alias("rounds"),
        F.sum("stake").alias("stake"),
        F.sum("payout").alias("payout"),
        F.countDistinct("game_id").alias("games"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
    )
    return agg.join(profiles.select("user_id", "segment"), "user_id", "left")


def game_activity(sessions: DataFrame, games: DataFrame) -> DataFrame:
    agg = sessions.groupBy("game_id").agg(*activity_aggregates())
    ratio = F.when(F.col("stake") != 0, F.col("payout") / F.col("stake"))
    return agg.withColumn("payout_ratio", ratio).join(
        games.select("game_id", "game_type", "rtp"), "game_id", "left"
    )


def utc_day(time: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def game_daily_activity(sessions: DataFrame) -> DataFrame:
    """Per game and UTC day of ``started_at``."""
    return sessions.groupBy("game_id", utc_day("started_at").alias("day")).agg(*activity_aggregates())


def approx_players_per_game_day(interactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct players per game and day from a fixed-size HLL sketch per group.

    The DataSketches HLL sketch keeps exact hash coupons while a group is small and switches
    to ``2^lg_config_k`` registers beyond that (relative standard error about
    ``1.04 / sqrt(2^lg_config_k)``, 0.8% at the default), so small groups stay exact and
    large ones keep bounded state. Sketches merge map-side, so a hot game costs no more.
    """
    return interactions.groupBy("game_id", utc_day("started_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("players_est")
    )


def popular_games(sessions: DataFrame, games: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` catalogue games by distinct players, then sessions, then lower game_id."""
    catalogue = games.select("game_id", "title")
    counted = sessions.join(catalogue.select("game_id"), "game_id", "left_semi").groupBy("game_id").agg(
        F.countDistinct("user_id").alias("players"), F.count(F.lit(1)).alias("sessions")
    )
    top = counted.orderBy(F.desc("players"), F.desc("sessions"), F.asc("game_id")).limit(k)
    ranked = top.withColumn(
        "rank",
        # A window over the k rows left after the limit, not over all games.
        F.row_number().over(Window.orderBy(F.desc("players"), F.desc("sessions"), F.asc("game_id"))).cast("int"),
    )
    return ranked.join(catalogue, "game_id", "left").select("rank", "game_id", "title", "players", "sessions")
