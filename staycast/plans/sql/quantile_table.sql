SELECT column_name, probability, value FROM (
  SELECT 'total2019' AS column_name, unnest([0.0, 0.1, 0.25, 0.5, 0.75, 1.0]) AS probability,
         unnest(quantile_cont(total2019, [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])) AS value FROM accommodations
  UNION ALL
  SELECT 'price', unnest([0.0, 0.1, 0.25, 0.5, 0.75, 1.0]),
         unnest(quantile_cont(price, [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])) FROM accommodations
)
