SELECT listing_id,
  CASE WHEN beds <> 0 THEN accommodates / beds END AS accom_per_bed,
  CASE WHEN beds <> 0 THEN bathrooms / beds END AS baths_per_bed,
  CASE WHEN accommodates <> 0 THEN guests_included / accommodates END AS extra_guest_ratio,
  CASE WHEN price <> 0 THEN (price_avg / price - 1) * 100 END AS price_surge_percent,
  CASE WHEN price <> 0 THEN price_std / price * 100 END AS price_std_percent,
  CASE WHEN price <> 0 THEN cleaning_fee / price * 100 END AS cleaning_fee_percent,
  CASE WHEN price <> 0 THEN extra_people / price * 100 END AS guest_fee_percent
FROM market_listings
