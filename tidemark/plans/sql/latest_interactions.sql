-- Latest version of each play session.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1)
SELECT interaction_id, user_id, game_id, started_at, received_at, rounds, stake, payout, duration_s, device FROM sess
