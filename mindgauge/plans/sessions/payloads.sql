-- Distinct sessions with the elements of their payload.
SELECT *, CASE
    WHEN game_data IS NULL OR regexp_full_match(game_data, '[ \t\r\n]*') THEN 'missing'
    WHEN len(elements) = 0 THEN 'empty'
    WHEN list_bool_and([coalesce(json_type(e) = 'OBJECT', false) FOR e IN elements]) THEN 'ok'
    ELSE 'malformed'
  END AS payload_status
FROM (
  SELECT *, CASE WHEN json_type(try_cast(game_data AS JSON)) = 'ARRAY'
    THEN json_extract(try_cast(game_data AS JSON), '$[*]') END AS elements
  FROM (SELECT DISTINCT * FROM game_sessions))
