SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(updated_at) > CAST(86400000000 AS BIGINT)) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(updated_at)) / 1e6 / 3600.0 AS max_delay_hours,
       count(*) FILTER (WHERE epoch_us(loaded_at) < epoch_us(updated_at)) AS negative_delay_rows
FROM bookings GROUP BY 1
