parsed AS (
  SELECT accommodation_code, requested_at, http_status, elevation, elevation IS NOT NULL AS has_elevation
  FROM (
    SELECT accommodation_code, requested_at, http_status,
           CASE WHEN starts_with(trim(body), '{') AND json_valid(body)
                     AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.srtm3') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR', 'HUGEINT')
                     AND regexp_full_match(trim(json_extract_string(body, '$.srtm3')),
                                           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(json_extract_string(body, '$.srtm3')) AS DOUBLE) END AS elevation
    FROM (SELECT DISTINCT * FROM elevation_replies)
  )
)
