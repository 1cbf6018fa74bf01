SELECT agency_house_id, count(*) AS months, count(gbv) AS gbv_months, coalesce(sum(gbv), 0.0) AS gbv_total
FROM partner_listings GROUP BY 1
