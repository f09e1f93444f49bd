-- uses: battery_progress
SELECT user_id, n_enrolments FROM battery_progress WHERE is_completed
