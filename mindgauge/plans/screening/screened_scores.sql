-- uses: pool_variants, reliability_screen
SELECT user_id, game_name || '.' || index_name AS variable, avg(score) AS score,
  CASE WHEN school IN ('Velmora', 'Velmora Lab') THEN 'main'
    WHEN school IS NOT NULL THEN 'other' END AS school_group
FROM pool_variants
JOIN reliability_screen USING (game_name, index_name)
LEFT JOIN participants USING (user_id)
WHERE is_chosen AND score IS NOT NULL AND NOT is_unreliable
GROUP BY ALL
