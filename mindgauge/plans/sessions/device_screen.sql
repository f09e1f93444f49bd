-- uses: parse_trials, payload_audit
SELECT session_id, game_id,
  CASE
    WHEN NOT list_contains(trial_fields, 'device') THEN true
    WHEN count(used) = count(*) THEN bool_or(list_contains(string_split(used, '-'), 'mouse'))
  END AS used_mouse,
  NOT needs_keyboard OR used_mouse IS FALSE AS kept
FROM (
  SELECT session_id, needs_keyboard, CASE
      WHEN NOT right_is_key THEN device
      WHEN resp = 'right' THEN 'keyboard'
      WHEN resp <> 'right' THEN device
    END AS used
  FROM parse_trials JOIN games USING (game_id))
JOIN payload_audit USING (session_id)
GROUP BY session_id, game_id, trial_fields, needs_keyboard
