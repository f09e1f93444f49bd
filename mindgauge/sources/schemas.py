"""Schemas of the platform's tables. Timestamps are local times without a time zone."""

SCHEMAS = {
    "game_sessions": """
        session_id bigint, user_id bigint, game_id bigint, project_id bigint,
        game_version string, game_time timestamp_ntz, game_duration bigint, game_data string,
        uploaded_at timestamp_ntz""",
    "index_scores": """
        attempt_id bigint, user_id bigint, game_id bigint, game_name string,
        game_time timestamp_ntz, index_name string, score double""",
    "participants": """
        user_id bigint, user_name string, user_sex string, user_dob date, school string,
        province string, city string, district string, grade string, class_name string""",
    "enrolments": """
        enrolment_id bigint, user_id bigint, course_id bigint, project_id bigint,
        progress double""",
    "platform_scores": """
        score_id bigint, user_id bigint, game_id bigint, project_id bigint, ability_id bigint,
        ab_type string, ab_name_first string, ab_name_second string, game_time timestamp_ntz,
        game_score_raw double, game_score_std double""",
    "games": """
        game_id bigint, game_name string, game_name_abbr string, scorer string, setting string,
        acc_key string, rt_key string, needs_keyboard boolean, right_is_key boolean,
        date_rule string, rule_from date, rule_to date, payload_rule string,
        payload_field string, payload_value string, rescore_before date, consistency string""",
    "index_rules": """
        rule_no bigint, study string, game_name string, game_name_abbr string, index_name string,
        dimension string, reversed string, check_result string, skew_fix string, num_trials int,
        chance double""",
    "projects": "project_id bigint, project_name string, course_id bigint, course_name string",
    "course_games": "course_id bigint, unit_id bigint, game_id bigint",
    "study_terms": "study_id bigint, term_name string, occurrence int",
    "term_labels": "term_name string, meta_name string",
    "activation_maps": "voxel_num bigint, map_name string, activation double",
}

# Manually maintained tables, which are not expected to grow with the number of users or studies.
LOOKUP_TABLES = ("games", "index_rules", "projects", "course_games", "term_labels")
