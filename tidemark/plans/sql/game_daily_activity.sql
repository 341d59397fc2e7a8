-- Per game and UTC day: sessions, players, rounds, stakes and payouts.
WITH sess AS (SELECT * FROM (SELECT DISTINCT * FROM interactions) QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC) = 1)
SELECT game_id, CAST(started_at AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS players,
       CAST(sum(rounds) AS BIGINT) AS rounds, sum(stake) AS stake, sum(payout) AS payout
FROM sess GROUP BY ALL
