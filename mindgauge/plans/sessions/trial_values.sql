-- One row per trial and lower-cased key, with the key's last value as text and as a number.
-- uses: trial_objects
SELECT *,
  CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)')
    THEN try_cast(text AS INTEGER) END AS whole,
  CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM (
  SELECT session_id, trial_no, lower(name) AS field, arg_max_null(text, place) AS text
  FROM (
    SELECT session_id, trial_no, unnest(json_keys(trial)) AS name,
      generate_subscripts(json_keys(trial), 1) AS place,
      unnest(json_extract_string(trial, '$.*')) AS text
    FROM trial_objects)
  GROUP BY ALL)
