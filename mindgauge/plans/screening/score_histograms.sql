-- uses: pool_variants
WITH ranges AS (
  SELECT game_name, index_name, index_type, min(test) AS lo, max(test) AS hi
  FROM pool_variants
  WHERE test IS NOT NULL
  GROUP BY ALL),
counts AS (
  SELECT game_name, index_name, index_type, count(*) AS n,
    if(hi = lo, 1, least(30, 1 + floor(30 * (test - lo) / (hi - lo) + 1e-9)))::INTEGER AS bin_no
  FROM pool_variants JOIN ranges USING (game_name, index_name, index_type)
  WHERE test IS NOT NULL
  GROUP BY ALL)
SELECT game_name, index_name, index_type, bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_from,
  lo + bin_no * (hi - lo) / 30 AS bin_to, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 31))::INTEGER AS bin_no FROM ranges)
LEFT JOIN counts USING (game_name, index_name, index_type, bin_no)
