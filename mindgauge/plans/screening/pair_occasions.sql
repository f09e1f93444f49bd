SELECT user_id, game_name, game_name_abbr, index_name,
  CASE WHEN has_forms THEN form_a[-1] WHEN len(scores) = 1 THEN scores[1] ELSE scores[-2] END
    AS test,
  CASE WHEN has_forms THEN form_b[-1] WHEN len(scores) > 1 THEN scores[-1] END AS retest
FROM (
  SELECT user_id, index_name,
    if(form = '', game_name, regexp_replace(game_name, '[AB]$', '')) AS game_name,
    regexp_replace(game_name_abbr, '[AB]$', '') AS game_name_abbr,
    bool_or(form <> '') AS has_forms,
    list(score ORDER BY game_time, attempt_id) AS scores,
    list(score ORDER BY game_time, attempt_id) FILTER (form = 'A') AS form_a,
    list(score ORDER BY game_time, attempt_id) FILTER (form = 'B') AS form_b
  FROM (
    SELECT DISTINCT s.* REPLACE (CASE WHEN isfinite(score) THEN score END AS score),
      game_name_abbr, regexp_extract(game_name_abbr, '[AB]$') AS form
    FROM index_scores s JOIN games USING (game_id, game_name))
  GROUP BY 1, 2, 3, 4)
