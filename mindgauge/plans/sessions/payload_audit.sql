-- uses: payloads, trial_values
SELECT session_id, game_id, payload_status,
  CASE WHEN payload_status = 'ok' THEN len(elements)::INTEGER END AS n_trials,
  CASE WHEN payload_status = 'ok' THEN coalesce(fields, []) END AS trial_fields
FROM payloads
LEFT JOIN (
  SELECT session_id, list_sort(list(DISTINCT field)) AS fields FROM trial_values GROUP BY ALL
) USING (session_id)
