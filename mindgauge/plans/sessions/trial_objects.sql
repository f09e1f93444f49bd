-- uses: payloads
SELECT session_id, user_id, game_id, game_time,
  generate_subscripts(elements, 1)::INTEGER AS trial_no, unnest(elements) AS trial
FROM payloads
WHERE payload_status = 'ok'
