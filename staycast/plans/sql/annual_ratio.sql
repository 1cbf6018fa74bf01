SELECT model_key, year, count(*) AS accommodations, avg(r) AS mean_ratio, stddev_pop(r) AS std_ratio FROM (
  SELECT model_key, year, accommodation_code,
         CASE WHEN coalesce(sum(actual), 0.0) = 0 THEN -1.0 ELSE coalesce(sum(predicted), 0.0) / sum(actual) END AS r
  FROM forecasts WHERE target = 'revenue' AND week IS NOT NULL GROUP BY ALL)
GROUP BY ALL
