"""Exact quantiles by repeated distributed counting.

Spark's exact ``percentile`` merges every value of a column in one final task.
Here each order statistic is searched for: a bounded sketch
(``percentile_approx``) proposes values near the wanted rank, one pass counts how
many values lie below each, and the search goes on between the two that enclose
the rank. A round leaves about 6 in ``accuracy`` of the values, whatever their
distribution, so four rounds suffice for 10^12. Only proposals and counts reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, probs: list[float],
                    accuracy: int = 10000) -> list[float | None]:
    """Quantiles of the non-null values, interpolated linearly at position p x (n - 1)."""
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    if not n:
        return [None for _ in probs]
    places = [p * (n - 1) for p in probs]
    ranks = {k for at in places for k in (math.floor(at), math.ceil(at))}
    found = order_statistics(values, ranks, n, accuracy)
    low = [found[math.floor(at)] for at in places]
    high = [found[math.ceil(at)] for at in places]
    return [a + (at - math.floor(at)) * (b - a) if a != b else a for at, a, b in zip(places, low, high)]


def order_statistics(values: DataFrame, ranks: set[int], n: int, accuracy: int = 10000) -> dict[int, float]:
    """The values at the given ranks, from 0, of the ``n`` non-null values in column ``v``."""
    found: dict[int, float] = {}
    # rank -> (greatest value known to lie before it, least known to lie after it, values up to the first, up to the second)
    spans: dict[int, tuple[float | None, float | None, int, int]] = {k: (None, None, 0, n) for k in ranks}
    while spans:
        order = sorted(spans)
        proposed = values.agg(*[_proposals(k, *spans[k], accuracy).alias(f"k{k}") for k in order]).first()
        tried = sorted({x for k in order for x in proposed[f"k{k}"]})
        counts = values.agg(*[c for i, x in enumerate(tried) for c in (
            F.count_if(F.col("v") < F.lit(x)).alias(f"below{i}"), F.count_if(F.col("v") <= F.lit(x)).alias(f"upto{i}"))]).first()
        for k in order:
            before, after, start, end = spans.pop(k)
            for i, x in enumerate(tried):
                below, upto = counts[f"below{i}"], counts[f"upto{i}"]
                if below <= k < upto:
                    found[k] = x
                    break
                if upto <= k and upto > start:
                    before, start = x, upto
                elif k < below < end:
                    after, end = x, below
            else:
                spans[k] = (before, after, start, end)
    return found


def _proposals(rank: int, before: float | None, after: float | None, start: int, end: int, accuracy: int) -> Column:
    """Values at and around ``rank`` among those strictly between ``before`` and ``after``."""
    inside = F.lit(True)
    if before is not None:
        inside &= F.col("v") > F.lit(before)
    if after is not None:
        inside &= F.col("v") < F.lit(after)
    share = (rank - start + 0.5) / (end - start)
    near = [min(1.0, max(0.0, share + d)) for d in (-3.0 / accuracy, 0.0, 3.0 / accuracy)]
    return F.percentile_approx(F.when(inside, F.col("v")), F.array(*[F.lit(p) for p in near]), accuracy)
