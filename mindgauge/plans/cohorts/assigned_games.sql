-- The games of the courses that each study's members are enrolled in.
-- uses: study_members, study_projects
SELECT DISTINCT study, user_id, game_id
FROM enrolments
JOIN study_members USING (user_id)
JOIN study_projects USING (study, course_id)
JOIN course_games USING (course_id)
JOIN games USING (game_id)
