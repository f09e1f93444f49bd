-- uses: study_members, study_projects
SELECT enrolment_id, user_id, project_name, progress AS project_progress
FROM enrolments JOIN study_members USING (user_id) JOIN study_projects USING (study, project_id)
WHERE study = 'single'
