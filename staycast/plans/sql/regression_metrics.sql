SELECT model_key, target, count(*) AS rows, sqrt(avg(pow(predicted - actual, 2))) AS rmse,
       avg(abs(predicted - actual)) AS mae,
       avg(CASE WHEN actual <> 0 THEN (predicted - actual) / actual END) AS mean_relative_error,
       avg(CASE WHEN actual <> 0 THEN predicted / actual END) AS mean_ratio
FROM forecasts WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
