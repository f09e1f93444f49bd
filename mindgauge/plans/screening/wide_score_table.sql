-- uses: select_indices
WITH inliers AS (FROM select_indices WHERE NOT is_outlier),
series AS (
  SELECT *, if(count(*) OVER (PARTITION BY game_name) = 1,
    game_name, game_name || '.' || index_name) AS label
  FROM (SELECT DISTINCT game_name, index_name FROM inliers))
SELECT user_id, list(test ORDER BY game_name, index_name) AS scores,
  list(label ORDER BY game_name, index_name) FILTER (test IS NOT NULL) AS filled_columns
FROM (
  SELECT user_id, unnest((SELECT list(series) FROM series), recursive := true)
  FROM (SELECT DISTINCT user_id FROM inliers))
LEFT JOIN inliers USING (user_id, game_name, index_name)
GROUP BY user_id
