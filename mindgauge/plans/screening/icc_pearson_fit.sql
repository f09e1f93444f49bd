-- uses: retest_reliability
SELECT game_name, index_name, index_type, icc, r,
  CASE WHEN is_defined THEN regr_slope(r, icc) OVER () END AS slope,
  CASE WHEN is_defined THEN regr_intercept(r, icc) OVER () END AS intercept,
  CASE WHEN is_defined THEN corr(r, icc) OVER () END AS agreement,
  r - intercept - slope * icc AS residual
FROM (
  SELECT *, count(*) OVER () >= 3
    AND least(stddev_samp(icc) OVER (), stddev_samp(r) OVER ()) >= 1e-9 AS is_defined
  FROM retest_reliability
  WHERE icc IS NOT NULL AND r IS NOT NULL)
