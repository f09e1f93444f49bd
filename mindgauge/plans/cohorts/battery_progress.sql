SELECT user_id, count(*) AS n_enrolments,
  CASE WHEN bool_and(coalesce(isfinite(progress), false)) THEN sum(progress) END AS total_progress,
  coalesce(abs(total_progress - 500) <= 1e-6, false) AS is_completed
FROM enrolments JOIN projects USING (project_id)
WHERE regexp_full_match(project_name, 'Battery [A-E]')
GROUP BY user_id
