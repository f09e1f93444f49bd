SELECT DISTINCT ability_id, ab_type, ab_name_first, ab_name_second FROM platform_scores
