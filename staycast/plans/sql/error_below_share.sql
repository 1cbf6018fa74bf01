SELECT model_key, target, count(*) AS rows,
       count(*) FILTER (WHERE actual <> 0 AND (predicted - actual) / actual < 3000) AS below,
       count(*) FILTER (WHERE actual <> 0 AND (predicted - actual) / actual < 3000) / count(*) AS share
FROM forecasts WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
