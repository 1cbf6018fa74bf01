-- uses: current, confirmed, nights, caldays, facts, avail, panel
SELECT model_key, target, count(*) AS rows, count(*) FILTER (WHERE now IS NULL) AS missing_rows,
       count(*) FILTER (WHERE now IS NOT NULL AND (actual IS NULL OR abs(now - actual) > 0.005)) AS revised_rows,
       sqrt(avg(pow(predicted - actual, 2))) AS stored_rmse, sqrt(avg(pow(predicted - now, 2))) AS current_rmse
FROM (
  SELECT f.model_key, f.target, f.predicted, f.actual, CASE f.target WHEN 'revenue' THEN p.revenue ELSE p.occupancy END AS now
  FROM forecasts f LEFT JOIN panel p ON p.accommodation_code = f.accommodation_code AND p.year = f.year AND p.week = f.week
  WHERE f.target IN ('revenue', 'occupancy') AND f.week IS NOT NULL AND f.predicted IS NOT NULL
) GROUP BY ALL
