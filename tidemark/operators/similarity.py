"""Games that share players.

Shared players are counted from each player's list of games. A task adds up the pairs of many lists before
it returns them, so what is shuffled grows with the pairs of games, not with the sessions. Players with very many
games are cut into blocks, whose pairs are dealt over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

# Games of one player that are paired at once, and pairs that a task holds before adding them up.
BLOCK_GAMES = 512
HELD_PAIRS = 1 << 23


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of games of many lists, or of two lists each, with the number of times that each occurs."""
    held: list[tuple[np.ndarray, np.ndarray | None]] = []
    size = 0

    def summed() -> pa.RecordBatch:
        # Games are numbered once for each list they are in, not for each of their pairs.
        lists = [games for pair in held for games in pair if games is not None]
        ids, places = np.unique(np.concatenate([np.empty(0, np.int64), *lists]), return_inverse=True)
        parts, codes = iter(np.split(places, np.cumsum([len(games) for games in lists])[:-1])), []
        for _, others in held:
            x = np.sort(next(parts))
            if others is None:
                i, j = _upper(len(x))
                codes.append(x[i] * len(ids) + x[j])
            else:
                y = next(parts)
                codes.append((np.minimum(x[:, None], y) * len(ids) + np.maximum(x[:, None], y)).ravel())
        held.clear()
        codes = np.concatenate([np.empty(0, np.int64), *codes])
        if len(ids) ** 2 <= 4 * len(codes):
            n = np.bincount(codes, minlength=len(ids) ** 2)
            codes = np.flatnonzero(n)
            n = n[codes]
        else:
            codes.sort()
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            codes, n = codes[first], np.diff(first, append=len(codes))
        left, right = np.divmod(codes, max(1, len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right]), pa.array(n)], ["a", "b", "shared"])

    for batch in batches:
        for left, right in zip(batch.column(0), batch.column(1)):
            x, y = left.values.to_numpy(), right.values.to_numpy() if right.is_valid else None
            held.append((x, y))
            size += len(x) * (len(x) - 1) // 2 if y is None else len(x) * len(y)
            if size >= HELD_PAIRS:
                yield summed()
                size = 0
    yield summed()


@lru_cache(maxsize=32)
def _upper(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def shared_players(played: DataFrame, block_games: int = BLOCK_GAMES) -> DataFrame:
    """``shared`` players of each pair of games ``a`` < ``b`` that has any, from distinct ``user_id`` and ``game_id``."""
    none = F.lit(None).cast("array<bigint>")
    lists = played.groupBy("user_id").agg(F.collect_list("game_id").alias("games")).where(F.size("games") > 1)
    few = lists.where(F.size("games") <= block_games).select("games", none.alias("others"))
    starts = F.sequence(F.lit(1), F.size("games"), F.lit(block_games))
    blocks = lists.where(F.size("games") > block_games).select(
        F.transform(starts, lambda i: F.slice("games", i, F.lit(block_games))).alias("blocks")
    )
    left = blocks.select("blocks", F.posexplode("blocks").alias("i", "games"))
    later = F.filter("blocks", lambda _, j: j > F.col("i"))
    many = left.select("games", F.explode(F.concat(F.array(none), later)).alias("others")).hint("rebalance")
    pairs = few.unionByName(many).mapInArrow(_count_pairs, "a bigint, b bigint, shared bigint")
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def similar_games(sessions: DataFrame, games: DataFrame, k: int = 10, block_games: int = BLOCK_GAMES) -> DataFrame:
    """For each catalogue game, the ``k`` others whose players overlap most: shared ones over those of either.

    Ties go to the lower id. Games that share no player with another one give no row.
    """
    spark = sessions.sparkSession
    played = sessions.join(games.select("game_id").distinct(), "game_id", "left_semi").select("user_id", "game_id").distinct()
    played = materialize(played, spark, "similar_games", fresh=True)
    players = played.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        shared_players(played, block_games)
        .join(players.select(F.col("game_id").alias("a"), F.col("n").alias("_na")), "a")
        .join(players.select(F.col("game_id").alias("b"), F.col("n").alias("_nb")), "b")
        .withColumn("similarity", F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared")))
    )
    both = pairs.select(
        F.explode(F.array(F.struct(F.col("a").alias("game_id"), F.col("b").alias("similar_game_id")),
                          F.struct(F.col("b").alias("game_id"), F.col("a").alias("similar_game_id")))).alias("_pair"),
        F.col("shared").alias("shared_players"), "similarity",
    ).select("_pair.*", "shared_players", "similarity")
    best = Window.partitionBy("game_id").orderBy(F.desc("similarity"), "similar_game_id")
    return both.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select(
        "game_id", "rank", "similar_game_id", "shared_players", "similarity"
    )
