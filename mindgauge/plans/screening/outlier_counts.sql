-- uses: select_indices
SELECT game_name, index_name, count(test) AS n, count(*) FILTER (is_outlier) AS n_outliers,
  (sum(n_outliers) OVER (PARTITION BY game_name))::BIGINT AS n_game_outliers
FROM select_indices
GROUP BY game_name, index_name
