avail AS (
  SELECT accommodation_code, year, week, max(availability) AS availability
  FROM availability
  WHERE strpos(accommodation_code, '-') > 0
    AND split_part(accommodation_code, '-', 1) IN ('DE', 'FR', 'AT', 'IT', 'NL', 'ES', 'HR', 'DK')
  GROUP BY accommodation_code, year, week
)
