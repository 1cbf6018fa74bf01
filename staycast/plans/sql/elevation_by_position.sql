SELECT a.accommodation_code, a.lat_cell, a.lon_cell, t.elevation
FROM (SELECT accommodation_code, CAST(round(latitude * 1200) AS BIGINT) AS lat_cell,
             CAST(round(longitude * 1200) AS BIGINT) AS lon_cell FROM accommodations) a
LEFT JOIN (SELECT DISTINCT lat_cell, lon_cell, elevation FROM elevation_tiles) t
  ON t.lat_cell = a.lat_cell AND t.lon_cell = a.lon_cell
