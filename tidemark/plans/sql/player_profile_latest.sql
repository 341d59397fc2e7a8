-- Latest profile record of each player.
WITH prof AS (SELECT * FROM (SELECT DISTINCT * FROM players) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1)
SELECT user_id, segment, country, birth_year, signup_at, marketing_opt_in, updated_at FROM prof
