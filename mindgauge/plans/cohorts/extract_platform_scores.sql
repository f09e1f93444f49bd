-- uses: study_members, study_projects
SELECT DISTINCT study, user_id, course_name, game_id, game_name, ability_id, game_time,
  game_score_raw, game_score_std
FROM platform_scores
JOIN study_members USING (user_id)
JOIN study_projects USING (study, project_id)
JOIN games USING (game_id)
