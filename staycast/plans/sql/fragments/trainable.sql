trainable AS (
  SELECT * FROM clean WHERE availability IS DISTINCT FROM 0.0 AND year < 2020
)
