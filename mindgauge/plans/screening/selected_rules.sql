SELECT DISTINCT ON (game_name, index_name)
  game_name, game_name_abbr, index_name, dimension, skew_fix,
  CASE WHEN reversed = 'yes' THEN -1 WHEN reversed <> 'yes' THEN 1 END AS direction
FROM index_rules
WHERE study = 'retest' AND check_result IN ('target', 'target-alt2')
ORDER BY rule_no
