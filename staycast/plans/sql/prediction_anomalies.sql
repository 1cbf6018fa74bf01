SELECT f.forecast_id, f.accommodation_code, f.actual, f.predicted, f.predicted / f.actual AS ratio,
       a.accommodation_type, a.number_of_persons, a.weeks_in_2019
FROM forecasts f LEFT JOIN accommodations a USING (accommodation_code)
WHERE f.target = 'total2019' AND f.actual IS NOT NULL AND f.actual <> 0 AND f.predicted IS NOT NULL
  AND f.predicted / f.actual > 2
