SELECT DISTINCT session_id, user_id, game_id, game_time,
  try_cast(regexp_extract(game_version, '([0-9]+)\.[0-9]+\.[0-9]+', 1) AS BIGINT) AS ver_major
FROM game_sessions
