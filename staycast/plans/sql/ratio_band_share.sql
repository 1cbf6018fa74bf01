SELECT model_key, target, count(*) AS rows,
       count(*) FILTER (WHERE actual <> 0 AND predicted / actual BETWEEN 0.5 AND 1.5) / count(*) AS share_50,
       count(*) FILTER (WHERE actual <> 0 AND predicted / actual BETWEEN 0.7 AND 1.3) / count(*) AS share_30
FROM forecasts WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
