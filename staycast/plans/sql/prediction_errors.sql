SELECT forecast_id, model_key, target, predicted - actual AS error,
       CASE WHEN actual <> 0 THEN (predicted - actual) / actual END AS relative_error,
       CASE WHEN actual <> 0 THEN predicted / actual END AS ratio
FROM forecasts
