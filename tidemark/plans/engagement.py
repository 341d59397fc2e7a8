"""Player and game jobs over the play-session feed and the profile and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import engagement as eng
from tidemark.operators import history, similarity
from tidemark.sources import read_table

# Size of the popularity ranking.
POPULAR_K = 10


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return eng.latest_sessions(read_table(spark, root, "interactions"))


def latest_interactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: its latest version by received_at, resends and corrections applied."""
    return _sessions(spark, root)


def player_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each player's current profile: the record with the greatest updated_at."""
    return eng.latest_profiles(read_table(spark, root, "players"))


def orphan_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Current sessions whose player or game is unknown, with the reason."""
    return eng.orphan_sessions(
        _sessions(spark, root), read_table(spark, root, "players"), read_table(spark, root, "games")
    )


def player_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-player activity over current sessions (sessions, rounds, stakes, payouts, games,
    first and last play) with the profile's segment."""
    return eng.player_activity(_sessions(spark, root), player_profile_latest(spark, root))


def game_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-game activity over current sessions, with distinct players, the observed payout ratio
    and catalogue fields."""
    return eng.game_activity(_sessions(spark, root), read_table(spark, root, "games"))


def game_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per game and UTC day: sessions, distinct players, rounds, stakes and payouts."""
    return eng.game_daily_activity(_sessions(spark, root))


def approx_distinct_players_per_game(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per game and day from mergeable HLL sketches (bounded error, bounded state)."""
    return eng.approx_players_per_game_day(read_table(spark, root, "interactions"))


def popular_games(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogue games with the most distinct players: the popularity baseline for recommendations."""
    return eng.popular_games(_sessions(spark, root), read_table(spark, root, "games"), POPULAR_K)


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Every session with its player's and game's features as known when it began, so that models train without the future."""
    return history.point_in_time_features(read_table(spark, root, "interactions"), read_table(spark, root, "players"))


def similar_games(spark: SparkSession, root: str) -> DataFrame:
    """For each game the ten games whose players overlap most with its own, for 'players also played' lists."""
    sessions = eng.latest_sessions(read_table(spark, root, "interactions").select(
        "interaction_id", "user_id", "game_id", "received_at"
    ))
    return similarity.similar_games(sessions, read_table(spark, root, "games"))
