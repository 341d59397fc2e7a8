-- Per-player activity and current segment.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1), prof AS (SELECT * FROM (SELECT DISTINCT * FROM players) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1),
a AS (SELECT user_id, count(*) AS sessions, CAST(sum(rounds) AS BIGINT) AS rounds, sum(stake) AS stake,
             sum(payout) AS payout, count(DISTINCT game_id) AS games, min(started_at) AS first_started,
             max(started_at) AS last_started FROM sess GROUP BY user_id)
SELECT a.*, prof.segment FROM a LEFT JOIN prof USING (user_id)
