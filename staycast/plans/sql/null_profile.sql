SELECT column_name, null_count FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE accommodation_code IS NULL) AS accommodation_code,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE accommodation_type IS NULL) AS accommodation_type,
    count(*) FILTER (WHERE number_of_persons IS NULL) AS number_of_persons,
    count(*) FILTER (WHERE bedroom_count IS NULL) AS bedroom_count,
    count(*) FILTER (WHERE bathroom_count IS NULL) AS bathroom_count,
    count(*) FILTER (WHERE has_wifi IS NULL) AS has_wifi,
    count(*) FILTER (WHERE has_pool IS NULL) AS has_pool,
    count(*) FILTER (WHERE has_private_pool IS NULL) AS has_private_pool,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE price IS NULL) AS price,
    count(*) FILTER (WHERE total2018 IS NULL) AS total2018,
    count(*) FILTER (WHERE total2019 IS NULL) AS total2019,
    count(*) FILTER (WHERE weeks_in_2019 IS NULL) AS weeks_in_2019,
    count(*) FILTER (WHERE listed_since IS NULL) AS listed_since
  FROM accommodations) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) WHERE null_count > 0
