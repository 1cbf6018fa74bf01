-- uses: parsed
SELECT a.accommodation_code, e.elevation, coalesce(e.replies, 0) AS replies, coalesce(e.usable_replies, 0) AS usable_replies
FROM accommodations a LEFT JOIN (
  SELECT accommodation_code, arg_max(elevation, (requested_at, elevation)) FILTER (WHERE has_elevation) AS elevation,
         count(*) AS replies, count(*) FILTER (WHERE has_elevation) AS usable_replies
  FROM parsed GROUP BY 1
) e USING (accommodation_code)
