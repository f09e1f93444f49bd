-- uses: validate_sessions
SELECT game_id, verdict, game_name, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
  count(DISTINCT user_id) FILTER (NOT has_valid) AS n_users_lost,
  count(*) / sum(count(*)) OVER (PARTITION BY game_id) AS share
FROM (
  SELECT *, bool_or(verdict = 'valid') OVER (PARTITION BY game_id, user_id) AS has_valid
  FROM validate_sessions)
LEFT JOIN games USING (game_id)
GROUP BY game_id, verdict, game_name
