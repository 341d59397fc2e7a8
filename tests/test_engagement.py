"""Engagement jobs against their reference SQL, plus the approximate distinct count bound."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows
from tidemark.plans import engagement
from tidemark.plans.reference import reference_sql

SQL = reference_sql()

JOBS = {
    "latest_interactions": engagement.latest_interactions,
    "player_profile_latest": engagement.player_profile_latest,
    "orphan_interactions": engagement.orphan_interactions,
    "player_features": engagement.player_features,
    "game_features": engagement.game_features,
    "game_daily_activity": engagement.game_daily_activity,
    "popular_games": engagement.popular_games,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf, name):
    assert_same_rows(JOBS[name](spark, sf), sf, SQL[name])


def test_approx_distinct_within_bound(spark, sf):
    got = {
        (r.game_id, r.day): r.players_est
        for r in engagement.approx_distinct_players_per_game(spark, sf).collect()
    }
    _, exact = duck_rows(
        sf,
        "SELECT game_id, CAST(started_at AS DATE), count(DISTINCT user_id) FROM interactions GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for game, day, n in exact:
        assert abs(got[(game, day)] - n) <= 0.05 * n


def test_latest_on_odd_rows_keeps_one_row_per_session(spark, odd):
    df = engagement.latest_interactions(spark, odd)
    assert df.count() == df.select("interaction_id").distinct().count()
    _, want = duck_rows(
        odd, "SELECT interaction_id, max(received_at) FROM interactions GROUP BY interaction_id"
    )
    got = {r.interaction_id: r.received_at.replace(tzinfo=None) for r in df.collect()}
    assert got == {i: t.replace(tzinfo=None) for i, t in want}


def test_games_shared_by_many_players_are_added_up_at_once():
    import numpy as np
    import pyarrow as pa

    from tidemark.operators.similarity import _count_pairs

    # Twenty players with the same 500 games, and one whose games come in two blocks.
    kind, games = pa.list_(pa.int64()), np.arange(500) * 7
    lists = pa.RecordBatch.from_arrays([pa.array([games] * 20 + [[7, 0]], kind), pa.array([None] * 20 + [[14]], kind)], ["games", "others"])
    (found,) = _count_pairs([lists])
    shared = {(a, b): n for a, b, n in zip(*(c.to_pylist() for c in found.columns))}
    assert len(shared) == found.num_rows == 500 * 499 // 2 and all(a < b for a, b in shared)
    assert {pair for pair, n in shared.items() if n == 21} == {(0, 14), (7, 14)} and shared[0, 7] == 20
