SELECT model_key, target, week, count(*) AS rows, coalesce(sum(actual), 0.0) AS actual_sum,
       coalesce(sum(predicted), 0.0) AS predicted_sum, avg(actual) AS actual_mean, avg(predicted) AS predicted_mean
FROM forecasts WHERE week IS NOT NULL GROUP BY ALL
