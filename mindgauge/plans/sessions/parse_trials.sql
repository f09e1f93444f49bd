-- uses: trial_objects, trial_values
SELECT session_id, trial_no, user_id, game_id,
  max(whole) FILTER (field = lower(coalesce(acc_key, 'acc'))) AS acc,
  max(number) FILTER (field = lower(coalesce(rt_key, 'rt'))) AS rt,
  max(text) FILTER (field = 'resp') AS resp,
  max(text) FILTER (field = 'cresp') AS cresp,
  max(text) FILTER (field = 'device') AS device,
  max(text) FILTER (field = 'type') AS type,
  max(text) FILTER (field = 'status') AS status,
  max(text) FILTER (field = 'item') AS item,
  max(text) FILTER (field = 'strand') AS strand,
  max(text) FILTER (field = 'task') AS task,
  max(text) FILTER (field = 'cue') AS cue,
  max(whole) FILTER (field = 'block') AS block,
  max(number) FILTER (field = 'level') AS level,
  max(whole) FILTER (field = 'n_left') AS n_left,
  max(whole) FILTER (field = 'n_right') AS n_right,
  max(whole) FILTER (field = 'minmove') AS minmove,
  max(whole) FILTER (field = 'moves') AS moves,
  max(number) FILTER (field = 'points') AS points,
  max(number) FILTER (field = 'escortscore') AS escortscore
FROM trial_objects
LEFT JOIN trial_values USING (session_id, trial_no)
LEFT JOIN games USING (game_id)
GROUP BY ALL
