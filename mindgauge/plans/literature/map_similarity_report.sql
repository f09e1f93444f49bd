-- uses: distinct_activations
WITH maps AS (SELECT list(DISTINCT map_name) AS names FROM activation_maps),
active AS (
  FROM distinct_activations
  WINDOW voxel AS (PARTITION BY voxel_num)
  QUALIFY count(activation) OVER voxel = (SELECT len(names) FROM maps)
    AND sum(activation) OVER voxel > 0),
measured AS (
  SELECT x.map_name AS map_x, y.map_name AS map_y, count(*) AS n,
    CASE WHEN min(x.activation) < max(x.activation) AND min(y.activation) < max(y.activation)
      THEN corr(x.activation, y.activation) END AS r
  FROM active x JOIN active y USING (voxel_num)
  GROUP BY ALL)
SELECT map_x, map_y, coalesce(n, 0) AS n_voxels, r, round_even(r, 2) AS r_rounded,
  CASE WHEN r IS NOT NULL THEN
    (rank() OVER (ORDER BY r_rounded NULLS LAST) + (count(*) OVER (PARTITION BY r_rounded) - 1) / 2)
      / count(r) OVER ()
  END AS percrank
FROM (SELECT map_x, unnest(names) AS map_y FROM (SELECT unnest(names) AS map_x, names FROM maps))
LEFT JOIN measured USING (map_x, map_y)
