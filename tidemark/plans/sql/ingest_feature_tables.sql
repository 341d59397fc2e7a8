-- Rows appended and rejected per feature group: a row needs its record id and event time.
SELECT 'user-features' AS feature_group,
       count(*) FILTER (WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) AS records,
       count(*) FILTER (WHERE user_id IS NULL OR updated_at IS NULL) AS rejected
FROM players
UNION ALL
SELECT 'game-features', count(*) FILTER (WHERE game_id IS NOT NULL AND launched_on IS NOT NULL),
       count(*) FILTER (WHERE game_id IS NULL OR launched_on IS NULL)
FROM games
UNION ALL
SELECT 'interaction-features', count(*) FILTER (WHERE interaction_id IS NOT NULL AND received_at IS NOT NULL),
       count(*) FILTER (WHERE interaction_id IS NULL OR received_at IS NULL)
FROM interactions
