-- uses: study_members, study_projects
SELECT min(session_id) AS session_id, study, user_id, course_name, game_id, game_name,
  game_version, game_time, game_duration, game_data
FROM game_sessions
JOIN study_members USING (user_id)
JOIN study_projects USING (study, project_id)
JOIN games USING (game_id)
GROUP BY ALL
