-- uses: current, confirmed, nights, caldays, avail, blocked
SELECT g.accommodation_code, g.gap_start, g.gap_end, g.gap_end - g.gap_start + 1 AS nights,
       (SELECT count(*) FROM range(0, g.gap_end - g.gap_start + 1) r(i)
        WHERE (g.accommodation_code, g.gap_start + CAST(r.i AS INTEGER)) IN
                (SELECT (a.accommodation_code, c.date) FROM avail a JOIN caldays c ON c.year = a.year AND c.week = a.week WHERE a.availability > 0)
          AND (g.accommodation_code, g.gap_start + CAST(r.i AS INTEGER)) NOT IN (SELECT (accommodation_code, date) FROM blocked)) AS sellable_nights
FROM (SELECT accommodation_code, CAST(before + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end
      FROM (SELECT accommodation_code, date, lag(date) OVER (PARTITION BY accommodation_code ORDER BY date) AS before
            FROM (SELECT DISTINCT accommodation_code, date FROM nights))
      WHERE date - before > 1) g
