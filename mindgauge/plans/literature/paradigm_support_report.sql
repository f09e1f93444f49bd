SELECT meta_name, count(*) AS n_studies
FROM (
  SELECT study_id, meta_name
  FROM study_terms JOIN (SELECT DISTINCT * FROM term_labels) USING (term_name)
  WHERE meta_name IS NOT NULL
  GROUP BY ALL
  HAVING sum(occurrence) > 1 AND count(occurrence) = count(*))
GROUP BY meta_name
HAVING n_studies > 16
