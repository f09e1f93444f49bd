-- uses: cohort_grid
SELECT cohort, variable_x, variable_y, count(x + y) AS n,
  CASE WHEN n > 1 AND least(regr_sxx(x, y), regr_syy(x, y)) / (n - 1) >= 1e-18
    THEN corr(x, y) END AS r,
  count(x_complete) AS n_complete,
  CASE WHEN n_complete > 1
    AND least(regr_sxx(x_complete, y), regr_syy(x_complete, y)) / (n_complete - 1) >= 1e-18
    THEN corr(x_complete, y) END AS r_complete
FROM (
  SELECT cohort, a.variable AS variable_x, b.variable AS variable_y, a.score AS x, b.score AS y,
    CASE WHEN a.is_complete THEN a.score END AS x_complete
  FROM cohort_grid a JOIN cohort_grid b USING (cohort, user_id))
GROUP BY cohort, variable_x, variable_y
