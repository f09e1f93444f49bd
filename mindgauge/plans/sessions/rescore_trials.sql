-- uses: parse_trials, major_versions
SELECT session_id, trial_no, game_id, acc AS acc_recorded,
  coalesce(list_has_all(string_split(resp, ','), string_split(cresp, ',')), false)::INTEGER AS acc
FROM parse_trials JOIN major_versions USING (session_id, game_id) JOIN games USING (game_id)
WHERE game_time < rescore_before::TIMESTAMP
