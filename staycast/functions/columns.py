"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_of(code="accommodation_code") -> Column:
    """Country of an accommodation code: its text before the first '-'."""
    return F.substring_index(col_(code), "-", 1)


def code_in_countries(countries, code="accommodation_code") -> Column:
    """True when the code starts with one of the countries followed by '-'."""
    c = col_(code)
    return (F.instr(c, "-") > 0) & country_of(c).isin(list(countries))


def safe_div(num, den) -> Column:
    """num / den, null when either side is null or den is 0."""
    return F.try_divide(col_(num), F.when(col_(den) != 0, col_(den)))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; the arcsine argument is capped at 1."""
    la1, la2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dlat = la2 - la1
    dlon = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def radius_dlat(km: float) -> Column:
    """Half height in degrees of a box covering ``km`` around a point."""
    return F.degrees(F.lit(km / EARTH_RADIUS_KM))


def radius_dlon(km: float, lat="latitude") -> Column:
    """Half width in degrees of a box covering ``km`` around a point at ``lat``."""
    return F.degrees(F.asin(F.lit(km / EARTH_RADIUS_KM)) / F.cos(F.radians(col_(lat))))


def seeded_uniform(seed, *keys) -> Column:
    """A uniform draw in [0, 1) fixed by a seed and key columns.

    The first eight hex digits of md5("seed:key1:key2...") over 2^32. It does
    not depend on row order or partitioning, and the same text hashed by any
    engine with md5 gives the same draw.
    """
    parts = [F.lit(str(seed))] + [col_(k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def sum_or_zero(c) -> Column:
    """Sum ignoring nulls, 0 when all are null."""
    return F.coalesce(F.sum(col_(c)), F.lit(0.0))


def date_bit(place) -> Column:
    """A number with only the bit at ``place`` set, to collect dates of one week or month with ``bit_or``."""
    return F.call_function("shiftleft", F.lit(1), col_(place))
