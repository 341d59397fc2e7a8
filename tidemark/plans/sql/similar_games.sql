-- The ten catalogue games that share most players with each game: shared players over players of either.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1),
p AS (SELECT DISTINCT user_id, game_id FROM sess WHERE game_id IN (SELECT game_id FROM games)),
n AS (SELECT game_id, count(*) AS n FROM p GROUP BY game_id),
s AS (SELECT a.game_id, b.game_id AS other, count(*) AS shared FROM p a JOIN p b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY ALL),
j AS (SELECT s.game_id, other, shared, shared / (x.n + y.n - shared)::DOUBLE AS similarity
      FROM s JOIN n x ON x.game_id = s.game_id JOIN n y ON y.game_id = other)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY similarity DESC, other) AS INTEGER) AS rank,
       other AS similar_game_id, shared AS shared_players, similarity
FROM j QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY similarity DESC, other) <= 10
