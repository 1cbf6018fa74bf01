points AS (
  SELECT geometry_id, CAST(idx - 1 AS INTEGER) AS vertex_index,
         CAST(toks[1] AS DOUBLE) AS longitude, CAST(toks[2] AS DOUBLE) AS latitude
  FROM (
    SELECT geometry_id, idx, regexp_split_to_array(trim(v), '\s+') AS toks
    FROM (
      SELECT geometry_id, unnest(parts) AS v, generate_subscripts(parts, 1) AS idx
      FROM (
        SELECT geometry_id,
               string_split(regexp_replace(regexp_extract(trim(t), '^(?i)(MULTI)?LINESTRING\s*\((.*)\)$', 2), '[()]', '', 'g'), ',') AS parts
        FROM (
          SELECT geometry_id,
                 CASE WHEN starts_with(trim(wkt), '"') AND ends_with(trim(wkt), '"') AND length(trim(wkt)) >= 2
                      THEN substr(trim(wkt), 2, length(trim(wkt)) - 2) ELSE trim(wkt) END AS t
          FROM coast_shapes WHERE wkt IS NOT NULL
        )
      )
    )
  )
  WHERE len(toks) = 2
    AND regexp_full_match(toks[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(toks[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
