-- The 95% quantile of pure guessing, for each calibrated series.
WITH calibrations AS (
  SELECT DISTINCT ON (game_name, index_name) game_name, index_name, num_trials AS n, chance
  FROM index_rules
  WHERE study = 'retest' AND num_trials > 0 AND chance > 0 AND chance < 1
  ORDER BY rule_no),
distribution AS (
  SELECT *, sum(exp(
      lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(chance) + (n - k) * ln(1 - chance)
    )) OVER (PARTITION BY game_name, index_name ORDER BY k) AS cumulative
  FROM (SELECT *, unnest(range(n + 1)) AS k FROM calibrations))
SELECT game_name, index_name, min(k / if(starts_with(index_name, 'nc'), 1, n)) AS threshold
FROM distribution
WHERE cumulative >= 0.95 - 1e-12
GROUP BY ALL
