-- One row per cohort, user and variable, with null for a missing score.
-- uses: screened_scores
WITH members AS (
  SELECT DISTINCT user_id, unnest(['whole', school_group]) AS cohort FROM screened_scores),
grid AS (
  SELECT *, unnest((SELECT list(DISTINCT variable) FROM screened_scores)) AS variable
  FROM members
  WHERE cohort IS NOT NULL)
SELECT cohort, user_id, variable, score,
  bool_and(score IS NOT NULL) OVER (PARTITION BY cohort, user_id) AS is_complete
FROM grid LEFT JOIN screened_scores USING (user_id, variable)
