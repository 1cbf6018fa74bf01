"""Annual revenue cohort and outlier clipping of the yearly target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.quantiles import exact_quantiles

COHORT_COLUMNS = ["accommodation_code", "country", "accommodation_type", "number_of_persons",
                  "bedroom_count", "bathroom_count", "has_wifi", "has_pool", "has_private_pool",
                  "weeks_in_2019", "total2019"]


def annual_cohort(accommodations: DataFrame, country: str = "DE") -> DataFrame:
    """Accommodations of one country on sale in 2019 with a known 2019 revenue."""
    return (accommodations
            .filter((F.col("country") == country) & (F.col("weeks_in_2019") > 0)
                    & F.col("total2019").isNotNull())
            .select(*COHORT_COLUMNS))


def outlier_bounds(df: DataFrame, col: str, low_q: float = 0.15, high_q: float = 0.85,
                   spread: float = 4.0) -> tuple[float | None, float | None]:
    """(q_low - k s, q_high + k s) with s = q_high - q_low, from exact quantiles.

    The quantiles are exact order statistics found without buffering the
    column in one task.
    """
    lo, hi = exact_quantiles(df, col, [low_q, high_q])
    if lo is None:
        return None, None
    s = hi - lo
    return lo - spread * s, hi + spread * s


def clip_outliers(df: DataFrame, col: str, bounds: tuple[float | None, float | None],
                  out: str | None = None) -> DataFrame:
    """Limit ``col`` to the bounds (nulls stay null) and flag values strictly outside."""
    lo, hi = bounds
    out = out or f"{col}_clipped"
    v = F.col(col)
    if lo is None:
        return df.withColumns({"lower_bound": F.lit(None).cast("double"),
                               "upper_bound": F.lit(None).cast("double"),
                               out: v, "is_outlier": F.lit(None).cast("boolean")})
    clipped = F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
    return df.withColumns({"lower_bound": F.lit(lo), "upper_bound": F.lit(hi), out: clipped,
                           "is_outlier": (v < lo) | (v > hi)})
