-- Per-game activity, payout ratio and catalogue attributes.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1),
a AS (SELECT game_id, count(*) AS sessions, count(DISTINCT user_id) AS players, CAST(sum(rounds) AS BIGINT) AS rounds,
             sum(stake) AS stake, sum(payout) AS payout FROM sess GROUP BY game_id)
SELECT a.*, CASE WHEN stake <> 0 THEN payout / stake END AS payout_ratio, g.game_type, g.rtp
FROM a LEFT JOIN games g USING (game_id)
