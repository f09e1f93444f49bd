-- uses: select_indices, selected_rules
WITH inliers AS (
  SELECT game_name, index_name, user_id, test, retest, skew_fix, direction,
    (test - avg(test) OVER series) / stddev_samp(test) OVER series AS z
  FROM select_indices JOIN selected_rules USING (game_name, index_name)
  WHERE NOT is_outlier
  WINDOW series AS (PARTITION BY game_name, index_name)),
shaped AS (
  SELECT *, min(test) OVER series < max(test) OVER series
      AND abs(avg(z * z * z) OVER series) > 0.5 AS need_trans,
    [{x: test, top: max(test) OVER series}, {x: retest, top: max(retest) OVER series}] AS sides
  FROM inliers
  WINDOW series AS (PARTITION BY game_name, index_name)),
variants AS (
  SELECT *, 'origin' AS index_type, [test, retest] AS pair FROM shaped
  UNION ALL
  SELECT *, 'trans', [
    CASE skew_fix
      WHEN 'log' THEN log10(CASE WHEN s.x > 0 THEN s.x END)
      WHEN 'sqrt' THEN sqrt(CASE WHEN s.x >= 0 THEN s.x END)
      WHEN 'log_complement' THEN -log10(CASE WHEN s.x < 1 THEN 1 - s.x END)
      WHEN 'reflect_sqrt' THEN -sqrt(s.top - s.x)
      WHEN 'reflect_log' THEN -log10(s.top - s.x + 1)
      ELSE s.x
    END FOR s IN sides]
  FROM shaped
  WHERE need_trans)
SELECT game_name, index_name, index_type, user_id, need_trans,
  need_trans = (index_type = 'trans') AS is_chosen,
  pair[1] AS test, pair[2] AS retest, direction * pair[1] AS score
FROM variants
