-- uses: parse_trials
SELECT user_id, game_id, count(*) AS n_trials, avg(rt) AS mean_rt
FROM parse_trials JOIN games USING (game_id)
WHERE scorer = 'accuracy'
GROUP BY ALL
HAVING count(rt) = count(*) AND avg(rt) < 2000
