-- uses: pool_variants
WITH scaled AS (
  SELECT game_name, index_name, index_type, user_id, test, retest,
    1.4826 * mad(test) OVER series AS s_test, 1.4826 * mad(retest) OVER series AS s_retest
  FROM pool_variants
  WHERE test IS NOT NULL AND retest IS NOT NULL
  WINDOW series AS (PARTITION BY game_name, index_name, index_type)),
rotated AS (
  SELECT *,
    CASE WHEN least(s_test, s_retest) >= 1e-9 THEN test / s_test + retest / s_retest END AS u,
    CASE WHEN least(s_test, s_retest) >= 1e-9 THEN test / s_test - retest / s_retest END AS v
  FROM scaled),
centred AS (
  SELECT *, u - median(u) OVER series AS du, 1.4826 * mad(u) OVER series AS s_u,
    v - median(v) OVER series AS dv, 1.4826 * mad(v) OVER series AS s_v
  FROM rotated
  WINDOW series AS (PARTITION BY game_name, index_name, index_type))
SELECT game_name, index_name, index_type, user_id, test, retest,
  CASE WHEN least(s_u, s_v) >= 1e-9 THEN pow(du / s_u, 2) + pow(dv / s_v, 2) END AS d2,
  coalesce(d2 > -2 * ln(0.001), false) AS is_outlier
FROM centred
