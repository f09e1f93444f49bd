-- uses: pool_variants, robust_pair_outliers
SELECT game_name, index_name, index_type, n AS n_obs,
  CASE WHEN is_defined THEN (ms_rows - ms_error)
    / (ms_rows + ms_error + 2 * (ms_columns - ms_error) / n) END AS icc,
  CASE WHEN is_defined THEN pearson END AS r
FROM (
  SELECT game_name, index_name, index_type, count(test) AS n, corr(test, retest) AS pearson,
    var_samp(test + retest) / 2 AS ms_rows, var_samp(test - retest) / 2 AS ms_error,
    n / 2 * pow(avg(test - retest), 2) AS ms_columns,
    n >= 3 AND least(stddev_samp(test), stddev_samp(retest)) >= 1e-9 AS is_defined
  FROM (SELECT DISTINCT game_name, index_name, index_type FROM pool_variants)
  LEFT JOIN (FROM robust_pair_outliers WHERE NOT is_outlier)
    USING (game_name, index_name, index_type)
  GROUP BY game_name, index_name, index_type)
