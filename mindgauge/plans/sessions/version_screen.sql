-- uses: major_versions
SELECT session_id, game_id, ver_major,
  CASE WHEN date_rule IN ('exempt', 'blackout', 'cutover') THEN date_rule ELSE 'version' END
    AS applied_rule,
  coalesce(CASE applied_rule
    WHEN 'exempt' THEN true
    WHEN 'blackout' THEN game_time < rule_from::TIMESTAMP OR game_time > rule_to::TIMESTAMP
    WHEN 'cutover' THEN game_time > rule_from::TIMESTAMP
    ELSE ver_major = max(ver_major) OVER (PARTITION BY game_id)
  END, false) AS kept
FROM major_versions JOIN games USING (game_id)
