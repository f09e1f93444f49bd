-- uses: assigned_games
SELECT DISTINCT study, game_id, game_name, game_name_abbr, scorer
FROM assigned_games JOIN games USING (game_id)
