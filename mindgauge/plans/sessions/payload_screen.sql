-- uses: payloads, trial_values
SELECT session_id, game_id, payload_rule,
  coalesce(bool_or(CASE payload_rule
    WHEN 'present' THEN field = lower(payload_field)
    WHEN 'digit' THEN field = lower(payload_field) AND regexp_matches(text, '[0-9]')
    WHEN 'equals' THEN field = lower(payload_field) AND text = payload_value
    ELSE true
  END), false) AS kept
FROM payloads JOIN games USING (game_id) LEFT JOIN trial_values USING (session_id)
WHERE payload_status = 'ok'
GROUP BY session_id, game_id, payload_rule
