-- uses: retest_reliability, selected_rules
SELECT game_name, index_name, dimension,
  o.n_obs AS n_obs_origin, o.icc AS icc_origin, o.r AS r_origin,
  t.n_obs AS n_obs_trans, t.icc AS icc_trans, t.r AS r_trans,
  coalesce(if(t.n_obs IS NULL, o.icc, t.icc) < 0.5, false) AS is_unreliable
FROM (FROM retest_reliability WHERE index_type = 'origin') o
LEFT JOIN (FROM retest_reliability WHERE index_type = 'trans') t USING (game_name, index_name)
JOIN selected_rules USING (game_name, index_name)
