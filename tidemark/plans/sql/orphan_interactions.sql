-- Sessions whose player or game is unknown.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1),
u AS (SELECT DISTINCT user_id FROM players), g AS (SELECT DISTINCT game_id FROM games)
SELECT s.interaction_id, s.user_id, s.game_id,
       CASE WHEN u.user_id IS NULL AND g.game_id IS NULL THEN 'unknown_both'
            WHEN u.user_id IS NULL THEN 'unknown_player' ELSE 'unknown_game' END AS reason
FROM sess s LEFT JOIN u ON s.user_id = u.user_id LEFT JOIN g ON s.game_id = g.game_id
WHERE u.user_id IS NULL OR g.game_id IS NULL
