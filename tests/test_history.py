"""Point-in-time features, similar games, drift and estimated parameters."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators import drift, estimation, history, sales_history, similarity
from tidemark.operators.studies import optimization_history
from tidemark.operators.preparation import validate_sales
from tidemark.plans import sales
from tidemark.plans.reference import reference_sql
from tidemark.sources import SCHEMAS, read_table

SQL = reference_sql()
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_history_with_ties_and_late_records(spark):
    # Sessions and profiles made up for the test: many start together, on few days.
    rng = random.Random(4)
    at = lambda: START + timedelta(hours=rng.randrange(60))
    sessions = [(i, rng.randrange(3), rng.randrange(4), at(), START, rng.choice([None, 5]), None, None, None, None) for i in range(150)]
    resent = [(i, u, g, t, r, 9, None, None, None, None) for i, u, g, t, r, *_ in sessions[:20]]
    records = [(u, rng.choice([None, "vip", "casual"]), None, None, START, None, at() - timedelta(hours=20)) for u in (0, 1) for _ in range(8)]
    got = history.point_in_time_features(
        spark.createDataFrame(sessions + resent, SCHEMAS["interactions"]), spark.createDataFrame(records, SCHEMAS["players"])
    ).withColumn("at", F.unix_micros("started_at")).collect()
    assert len(got) == 150
    for row in got:
        _, user, game, start, *_ = sessions[row.interaction_id]
        before = [s for s in sessions if s[3] < start]
        own = [s for s in before if s[1] == user]
        known = [r for r in records if r[0] == user and r[6] <= start]
        last = [r[1] for r in known if r[6] == max(k[6] for k in known)]
        assert (row.player_sessions, row.player_games) == (len(own), len({s[2] for s in own}))
        assert row.game_sessions == sum(s[2] == game for s in before)
        assert row.pair_sessions == sum(s[2] == game for s in own)
        assert row.segment == max((s for s in last if s), default=None)
        assert row.rounds == (9 if row.interaction_id < 20 else sessions[row.interaction_id][5])


def test_players_with_many_games_are_counted_in_blocks(spark):
    rng = random.Random(5)
    played = {(u, g) for u in range(12) for g in rng.sample(range(40), rng.choice([1, 2, 6, 25]))}
    pairs = similarity.shared_players(spark.createDataFrame(sorted(played), "user_id long, game_id long"), block_games=4).collect()
    players = {g: {u for u, h in played if h == g} for g in range(40)}
    want = {(a, b): len(players[a] & players[b]) for a in players for b in players if a < b and players[a] & players[b]}
    assert {(r.a, r.b): r.shared for r in pairs} == want and len(pairs) == len(want)


def test_distance_of_distributions(spark):
    counts = [("half", v, b, n) for v, b, n in ((1.0, 1, 0), (2.0, 1, 1), (3.0, 0, 1))]
    counts += [("apart", 1.0, 3, 0), ("apart", 2.0, 0, 4), ("same", 1.0, 1, 2), ("same", 5.0, 2, 4), ("new", 1.0, 0, 1)]
    df = spark.createDataFrame(counts, "name string, value double, before long, now long")
    assert {r.name: r.drift for r in drift.distribution_distance(df, ["name"]).collect()} == {"half": 0.5, "apart": 1.0, "same": 0.0}


def test_estimates_equal_a_direct_fit(spark, sf):
    got = {r.category: r for r in sales.estimate_category_params(spark, sf).collect()}
    kept = validate_sales(read_table(spark, sf, "daily_sales"), read_table(spark, sf, "category_params"))
    rows = kept.where("reason is null and discount_pct is not null and is_promo is not null").toPandas()
    prices = {r.category: r.price_min for r in read_table(spark, sf, "category_params").collect()}
    assert set(got) == set(rows["category"])
    for category, group in rows.groupby("category"):
        month, level = group["date"].map(lambda d: d.month), group["stock_level"].str.strip().str.lower()
        factor = month.map(lambda m: 1.3 if m >= 11 else 1.15 if m in (8, 9) else 1.0) * level.map({"low": 1.1, "high": 0.95}).fillna(1.0)
        price, lowest = group["price"] * (1 - group["discount_pct"] / 100), prices[category]
        terms = np.column_stack([
            np.ones(len(group)), price / lowest, (group["competitor_price"] - price) / lowest,
            group["date"].map(lambda d: float(d.weekday() >= 5)), group["is_promo"],
            np.clip(group["marketing_spend"] + 0.3 * group["is_promo"], 0, 1), group["avg_rating"] - 4,
        ]).astype(float)
        fit, _, rank, _ = np.linalg.lstsq(terms, (group["units_sold"] / factor).to_numpy(float), rcond=None)
        row = got[category]
        assert row.n == len(group)
        if rank == 7:
            assert [row[c] for c in estimation.ESTIMATES] == pytest.approx(fit.tolist(), rel=1e-6, abs=1e-6)
        else:
            assert [row[c] for c in estimation.ESTIMATES] == [None] * 7


def test_estimates_that_are_not_unique_are_null(spark):
    rng = random.Random(6)
    draw = lambda name, n, twin: [(name, x := rng.random(), 2 * x + 1 if twin else rng.random()) for _ in range(n)]
    rows = draw("good", 50, False) + draw("twin", 50, True) + draw("few", 2, False) + [("flat", rng.random(), 1e6) for _ in range(50)]
    df = spark.createDataFrame(rows, "name string, a double, b double")
    terms = {"a": F.col("a"), "b": F.col("b")}
    got = {r.name: r for r in estimation.least_squares(df, "name", 3 + 2 * F.col("a") - F.col("b"), terms, "base").collect()}
    assert [got["good"][c] for c in ("base", "a", "b")] == pytest.approx([3, 2, -1])
    for name, n in (("twin", 50), ("few", 2), ("flat", 50)):
        assert (got[name].n, got[name].base, got[name].a, got[name].b) == (n, None, None, None)


def test_sales_history_with_late_and_withdrawn_units(spark):
    # Sales made up for the test: loaded early, late, twice at once, and withdrawn again.
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        day = rng.randrange(70)
        loaded = START + timedelta(days=day + rng.choice([-3, 0, 1, 1, 2, 9, 40]), hours=rng.choice([0, 0, 7]))
        rows.append((rng.randrange(3), (START + timedelta(days=day)).date(), rng.choice([None, -2, 5, 8, 13]), loaded))
    df = spark.createDataFrame(rows + rows[:50], "sku_id long, date date, units_sold long, loaded_at timestamp")
    got = {(r.sku_id, r.date): r for r in sales_history.sales_history_features(df).collect()}
    assert set(got) == {r[:2] for r in rows}
    for (sku, date), row in got.items():
        begins, known = datetime(date.year, date.month, date.day, tzinfo=timezone.utc), {}
        for s, sold, units, loaded in rows:
            if s == sku and sold < date and loaded < begins:
                known[sold] = max(known.get(sold, (START - timedelta(99), -99)), (loaded, -99 if units is None else units))
        units = {sold: u for sold, (_, u) in known.items() if u != -99}
        recent = lambda n: [u for sold, u in units.items() if sold >= date - timedelta(days=n)]
        mean = lambda x: sum(x) / len(x) if x else None
        assert row.last_units == (units[max(units)] if units else None)
        assert (row.days_28, row.mean_units_7, row.mean_units_28) == (len(recent(28)), mean(recent(7)), mean(recent(28)))
    assert sales_history.sales_history_features(df.limit(0)).count() == 0


def test_history_of_a_long_study_is_the_same_in_blocks(spark):
    rng = random.Random(8)
    trials = [("r", "f", i, rng.choice(["COMPLETE", "FAIL"]), rng.choice([None, float("nan"), rng.randrange(60) / 2])) for i in range(90)]
    df = spark.createDataFrame(trials + trials[:9], "run_id string, source string, trial_number int, state string, value double")
    best = None
    for row, (*_, state, value) in zip(optimization_history(df, block_trials=7).orderBy("trial_number").collect(), trials, strict=True):
        value = value if state == "COMPLETE" and value == value else None
        better = value is not None and (best is None or value < best)
        best = value if better else best
        assert (row.value, row.best_value, row.improved) == (value, best, better)
