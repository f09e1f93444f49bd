-- uses: broken_rules
SELECT session_id, user_id, game_id, game_time, coalesce(broken[1], 'valid') AS verdict
FROM broken_rules
