-- Projects that meet a study's condition on the course.
SELECT 'single' AS study, * FROM projects WHERE regexp_full_match(course_name, 'Battery [A-E]')
UNION ALL
SELECT 'retest', * FROM projects
