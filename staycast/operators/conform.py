"""Small table-shaping steps: naming, typing, filling, key filters and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature columns stored as whole numbers, with their integer type.
INTEGER_FEATURES = {
    "accommodation_type": "int", "number_of_persons": "int", "bedroom_count": "int",
    "bathroom_count": "int", "has_wifi": "int", "has_pool": "int", "has_private_pool": "int",
    "week": "int", "year": "int",
}

# 3 arc-seconds per elevation grid cell: 1200 cells per degree.
CELLS_PER_DEGREE = 1200


def conform_columns(df: DataFrame, rename: dict[str, str] | None = None,
                    keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Rename columns (e.g. upper-case exports to snake_case), then keep or drop a list."""
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*[c for c in drop if c in df.columns])
    return df


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case names with spaces and dashes turned into underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_").replace("-", "_") for c in df.columns])


def cast_features(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast feature columns to integer types, truncating fractions; unreadable values become null."""
    types = types or INTEGER_FEATURES
    casts = {c: F.col(c).try_cast("double").try_cast("bigint").try_cast(t)
             for c, t in types.items() if c in df.columns}
    return df.withColumns(casts)


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls per column (0 for measures, a sentinel for distances)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()
                           if c in df.columns})


def rows_for_keys(df: DataFrame, keys: DataFrame, key: str = "accommodation_code") -> DataFrame:
    """Rows whose key appears in ``keys`` (a semi join: no duplication, no key columns added)."""
    return df.join(keys.select(key), key, "left_semi")


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Stack per-country or per-fold results by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of a key column."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def lookup_elevation(points: DataFrame, tiles: DataFrame, lat: str = "latitude",
                     lon: str = "longitude") -> DataFrame:
    """Points with their grid cell and its elevation from ``tiles`` (lat_cell, lon_cell, elevation).

    A point belongs to the nearest cell, halves away from zero. It keeps a null
    elevation if a coordinate is missing or the grid lacks the cell or its
    height. Repeated rows of a cell count once, so every point stays one row.
    Only cells that hold points are aggregated: the grid is usually far larger.
    """
    cells = ["lat_cell", "lon_cell"]
    placed = points.withColumns({cell: F.round(F.col(c) * CELLS_PER_DEGREE).try_cast("bigint")
                                 for cell, c in zip(cells, (lat, lon))})
    heights = (tiles.join(placed.select(*cells).distinct(), cells, "left_semi")
               .groupBy(*cells).agg(F.max("elevation").alias("elevation")))
    return placed.join(heights, cells, "left")
