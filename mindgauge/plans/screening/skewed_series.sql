-- uses: pool_variants, describe_indices
SELECT game_name, index_name, index_type, user_id, test, n, skew, skew_status
FROM pool_variants
JOIN describe_indices USING (game_name, index_name, index_type)
SEMI JOIN (FROM describe_indices WHERE index_type = 'origin' AND skew_status <> 'acceptable')
  USING (game_name, index_name)
