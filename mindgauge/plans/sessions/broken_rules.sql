-- The rules that each session breaks, in the order in which they are checked.
-- uses: major_versions, version_screen, device_screen, payload_screen
SELECT s.*, list_filter([
    CASE WHEN v.kept IS NULL THEN 'unknown_game' END,
    CASE WHEN d.kept IS NULL THEN 'unreadable' END,
    CASE WHEN NOT v.kept THEN if(applied_rule = 'version', 'version', 'date') END,
    CASE WHEN NOT d.kept THEN 'device' END,
    CASE WHEN NOT p.kept THEN 'payload' END
  ], lambda name: name IS NOT NULL) AS broken
FROM major_versions s
LEFT JOIN version_screen v USING (session_id)
LEFT JOIN device_screen d USING (session_id)
LEFT JOIN payload_screen p USING (session_id)
