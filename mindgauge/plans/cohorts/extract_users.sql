-- uses: study_members, assigned_games
SELECT user_id, study, * EXCLUDE (user_id, study)
FROM study_members SEMI JOIN assigned_games USING (user_id)
