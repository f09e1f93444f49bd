-- uses: pool_variants
SELECT game_name, index_name, index_type, count(test) AS n, avg(test) AS mean,
  stddev_samp(test) AS sd, min(test) AS min_value, max(test) AS max_value,
  CASE WHEN min_value < max_value THEN avg(pow(deviation, 3)) / pow(sd, 3) END AS skew,
  CASE WHEN min_value < max_value THEN avg(pow(deviation, 4)) / pow(sd, 4) - 3 END AS kurtosis,
  CASE WHEN abs(skew) > 1 THEN 'highly' WHEN abs(skew) > 0.5 THEN 'moderately'
    ELSE 'acceptable' END AS skew_status
FROM (
  SELECT *, test - avg(test) OVER (PARTITION BY game_name, index_name, index_type) AS deviation
  FROM pool_variants)
GROUP BY game_name, index_name, index_type
