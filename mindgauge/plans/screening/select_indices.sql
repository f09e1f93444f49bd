-- uses: pair_occasions, selected_rules
SELECT game_name, index_name, user_id, game_name_abbr, dimension,
  coalesce(list_position(
    ['attention', 'control', 'reasoning', 'updating', 'span', 'recall', 'speed', 'perception'],
    dimension), 9) AS dimension_rank,
  test, retest, direction * test AS score,
  test < q[1] - 1.5 * (q[2] - q[1]) - 1e-9 OR test > q[2] + 1.5 * (q[2] - q[1]) + 1e-9 AS is_outlier
FROM (
  SELECT *, quantile_cont(test, [0.25, 0.75]) OVER (PARTITION BY game_name, index_name) AS q
  FROM selected_rules LEFT JOIN pair_occasions USING (game_name, game_name_abbr, index_name))
