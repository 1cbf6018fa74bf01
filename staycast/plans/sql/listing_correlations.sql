WITH r AS (
  SELECT beds, bathrooms, accommodates, minimum_nights, price, extra_people,
    CASE WHEN accommodates <> 0 THEN guests_included / accommodates END AS extra_guest_ratio,
    CASE WHEN price <> 0 THEN (price_avg / price - 1) * 100 END AS price_surge_percent,
    CASE WHEN price <> 0 THEN price_std / price * 100 END AS price_std_percent,
    CASE WHEN price <> 0 THEN cleaning_fee / price * 100 END AS cleaning_fee_percent,
    CASE WHEN price <> 0 THEN extra_people / price * 100 END AS guest_fee_percent
  FROM market_listings
),
long AS (
  SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y, a.rid
  FROM (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM r) ON COLUMNS(* EXCLUDE (rid)) INTO NAME name VALUE v) a
  JOIN (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM r) ON COLUMNS(* EXCLUDE (rid)) INTO NAME name VALUE v) b
    ON a.rid = b.rid
),
names AS (SELECT unnest(['beds', 'bathrooms', 'accommodates', 'minimum_nights', 'price', 'extra_people',
  'extra_guest_ratio', 'price_surge_percent', 'price_std_percent', 'cleaning_fee_percent', 'guest_fee_percent']) AS n),
stats AS (
  SELECT col_a, col_b, count(*) AS n_pairs, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
SELECT a.n AS col_a, b.n AS col_b, coalesce(s.n_pairs, 0) AS n_pairs,
       CASE WHEN s.n_pairs >= 2 AND s.sx > 0 AND s.sy > 0 THEN greatest(-1.0, least(1.0, s.c / (s.sx * s.sy))) END AS corr
FROM names a CROSS JOIN names b LEFT JOIN stats s ON s.col_a = a.n AND s.col_b = b.n
