-- uses: chance_check
SELECT game_name, is_motivated, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY game_name) AS share
FROM chance_check
GROUP BY game_name, is_motivated
