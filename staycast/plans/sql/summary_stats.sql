SELECT column_name, n, min, mean, median, std, mean - std AS mean_minus_std, mean + std AS mean_plus_std FROM (
  SELECT 'price' AS column_name, count(price) AS n, min(price) AS min, avg(price) AS mean, quantile_cont(price, 0.5) AS median, stddev_samp(price) AS std FROM accommodations
  UNION ALL SELECT 'total2018', count(total2018), min(total2018), avg(total2018), quantile_cont(total2018, 0.5), stddev_samp(total2018) FROM accommodations
  UNION ALL SELECT 'total2019', count(total2019), min(total2019), avg(total2019), quantile_cont(total2019, 0.5), stddev_samp(total2019) FROM accommodations
  UNION ALL SELECT 'weeks_in_2019', count(weeks_in_2019), min(weeks_in_2019), avg(weeks_in_2019), quantile_cont(CAST(weeks_in_2019 AS DOUBLE), 0.5), stddev_samp(weeks_in_2019) FROM accommodations
  UNION ALL SELECT 'number_of_persons', count(number_of_persons), min(number_of_persons), avg(number_of_persons), quantile_cont(CAST(number_of_persons AS DOUBLE), 0.5), stddev_samp(number_of_persons) FROM accommodations
)
