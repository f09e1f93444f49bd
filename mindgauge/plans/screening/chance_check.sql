-- uses: pair_occasions, chance_thresholds
SELECT user_id, game_name, game_name_abbr, index_name, test, threshold,
  test - threshold > 1e-9 AS is_motivated
FROM pair_occasions JOIN chance_thresholds USING (game_name, index_name)
WHERE test IS NOT NULL AND retest IS NOT NULL
