-- The ten catalogue games with the most distinct players.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1),
a AS (SELECT game_id, count(DISTINCT user_id) AS players, count(*) AS sessions
      FROM sess WHERE game_id IN (SELECT game_id FROM games) GROUP BY game_id)
SELECT CAST(row_number() OVER (ORDER BY players DESC, sessions DESC, game_id) AS INT) AS rank,
       a.game_id, g.title, a.players, a.sessions
FROM a JOIN games g USING (game_id)
ORDER BY rank LIMIT 10
