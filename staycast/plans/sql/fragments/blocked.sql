blocked AS (
  SELECT accommodation_code, source, CAST(s + CAST(i AS INTEGER) AS DATE) AS date,
         year(s + CAST(i AS INTEGER)) AS year, month(s + CAST(i AS INTEGER)) AS month,
         day(s + CAST(i AS INTEGER)) AS day
  FROM (
    SELECT accommodation_code, source, s, least(e, horizon) AS e
    FROM (
      SELECT accommodation_code, source,
             CASE WHEN regexp_full_match(start_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  THEN CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) END AS s,
             CASE WHEN regexp_full_match(end_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  THEN CAST(try_strptime(end_date, '%d-%m-%Y') AS DATE) END AS e,
             CAST(DATE '2020-01-20' + INTERVAL 1 YEAR AS DATE) AS horizon
      FROM blockings
    ) WHERE s IS NOT NULL AND e IS NOT NULL AND s < horizon
  ) x, LATERAL (SELECT unnest(range(0, CASE WHEN x.e >= x.s THEN x.e - x.s + 1 ELSE 0 END)) AS i)
)
