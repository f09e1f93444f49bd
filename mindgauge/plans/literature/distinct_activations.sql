SELECT DISTINCT map_name, voxel_num,
  CASE WHEN isfinite(activation) THEN activation END AS activation
FROM activation_maps
