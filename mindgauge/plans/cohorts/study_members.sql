-- Participants who meet a study's conditions on school and grade.
SELECT * FROM (
  SELECT *, CASE
      WHEN school IN ('Velmora', 'Ostrelle') THEN 'single'
      WHEN school IN ('Velmora Lab', 'Quenlow Lab', 'Tarnwick Lab')
        AND regexp_matches(grade, '2.+ intake') THEN 'retest'
    END AS study
  FROM participants)
WHERE study IS NOT NULL
