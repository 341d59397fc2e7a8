-- Each play session with its player's and game's history as of the moment it began.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions)
              QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC, rounds DESC NULLS LAST) = 1),
f AS (SELECT user_id, game_id, min(started_at) AS first FROM sess GROUP BY ALL),
e AS (SELECT user_id, started_at AS t, 0 AS game, 1 AS session FROM sess UNION ALL SELECT user_id, first, 1, 0 FROM f),
u AS (SELECT DISTINCT user_id, t, coalesce(sum(session) OVER w, 0) AS player_sessions, coalesce(sum(game) OVER w, 0) AS player_games FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
prof AS (SELECT user_id, updated_at, max(segment) AS segment FROM players GROUP BY ALL)
SELECT s.interaction_id, s.user_id, s.game_id, s.started_at, prof.segment,
       CAST(u.player_sessions AS BIGINT) AS player_sessions, CAST(u.player_games AS BIGINT) AS player_games,
       rank() OVER (PARTITION BY s.game_id ORDER BY s.started_at) - 1 AS game_sessions,
       rank() OVER (PARTITION BY s.user_id, s.game_id ORDER BY s.started_at) - 1 AS pair_sessions, s.rounds
FROM sess s JOIN u ON u.user_id = s.user_id AND u.t = s.started_at
ASOF LEFT JOIN prof ON prof.user_id = s.user_id AND prof.updated_at <= s.started_at
