SELECT *, CASE WHEN actual_sum <> 0 THEN predicted_sum / actual_sum END AS ratio FROM (
  SELECT model_key, target, accommodation_code, count(*) AS weeks, coalesce(sum(actual), 0.0) AS actual_sum,
         coalesce(sum(predicted), 0.0) AS predicted_sum
  FROM forecasts WHERE week IS NOT NULL GROUP BY ALL)
