SELECT model_key, target, count(*) AS rows, count(*) FILTER (WHERE predicted = 0) AS zero_predictions,
       count(*) FILTER (WHERE actual = 0) AS zero_actuals,
       CASE WHEN target = 'total2019' THEN count(*) FILTER (WHERE actual = 0 AND a.weeks_in_2019 > 0) END AS zero_actual_on_sale
FROM forecasts f LEFT JOIN accommodations a USING (accommodation_code) GROUP BY model_key, target
