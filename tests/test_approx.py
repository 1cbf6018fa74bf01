"""Approximate answers stay inside their stated error bounds."""

from compare import duck
from staycast.plans import report_jobs
from staycast.plans.oracle import render

CURRENT_AMOUNTS = render("""-- uses: current
SELECT split_part(accommodation_code, '-', 1) AS country, amount FROM current
WHERE booking_status = 'BOOKING' AND amount IS NOT NULL
""")

EXACT_UNITS = render("""-- uses: current, confirmed
SELECT country, CAST(date_trunc('month', arrival_date) AS DATE) AS month,
       count(DISTINCT accommodation_code) AS units, count(*) AS bookings
FROM confirmed WHERE arrival_date IS NOT NULL GROUP BY ALL
""")


def test_approx_quantiles_within_rank_error(spark, sf001):
    amounts = duck(sf001, CURRENT_AMOUNTS)
    got = report_jobs.approx_quantile_table(spark, sf001).collect()
    assert got
    for row in got:
        values = amounts[amounts.country == row.country].amount
        n = len(values)
        below = int((values < row.value).sum())
        at_or_below = int((values <= row.value).sum())
        assert (values == row.value).any()
        target = row.probability * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_distinct_units_within_five_percent(spark, sf001):
    exact = duck(sf001, EXACT_UNITS)
    got = {(r.country, str(r.month)): r for r in report_jobs.monthly_booked_units_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        r = got[(rec.country, str(rec.month)[:10])]
        assert r.bookings == rec.bookings
        assert abs(r.booked_units - rec.units) <= 0.05 * rec.units
