-- uses: cohort_grid
SELECT cohort, variable, count(*) AS n_users, count(*) - count(score) AS n_missing,
  n_missing / n_users AS share_missing, count(*) FILTER (is_complete) AS n_complete
FROM cohort_grid
GROUP BY cohort, variable
