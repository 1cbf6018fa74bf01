"""Coast distance and elevation enrichment.

Coast geometry text becomes one row per vertex. Finding coast points near an
accommodation is a range join on a latitude/longitude box; it is planned as an
equi-join on grid cells (each box lists the cells it covers, each point sits
in one cell) followed by the exact box test, so Spark never falls back to a
nested-loop join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import EARTH_RADIUS_KM, country_of, haversine_km, radius_dlat, radius_dlon, safe_div

# European bounding box used to clip the world coastline (inclusive bounds).
EUROPE_LAT_MIN, EUROPE_LAT_MAX = 36.080757, 71.147963
EUROPE_LON_MIN, EUROPE_LON_MAX = -10.584508, 31.264335

# Grid cell size in degrees for the coast range join.
GRID_DEGREES = 0.5
# Cell size in degrees for finding the nearest coast point; a box of 30 km overlaps about a thousand, few of them on the coast.
NEAR_DEGREES = 0.02
# Longitudes that a coast point can have; boxes near the poles reach beyond them.
LON_MIN, LON_MAX = -180.0, 180.0

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LINES = r"^(?i)(MULTI)?LINESTRING\s*\((.*)\)$"


def coastline_points(shapes: DataFrame) -> DataFrame:
    """One row per vertex of each geometry, numbered in text order.

    One pair of double quotes around the text is dropped; MULTILINESTRING and
    LINESTRING are read, EMPTY and null give nothing. A vertex whose two tokens
    are not both decimal numbers is left out but keeps its number. White space of
    any kind counts as a blank.
    """
    text = F.trim(F.regexp_replace("wkt", r"\s+", " "))
    unquoted = F.when(text.startswith('"') & text.endswith('"') & (F.length(text) >= 2),
                      F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)
    body = F.regexp_extract(F.trim(unquoted), _LINES, 2)
    flat = F.regexp_replace(body, r"[()]", "")
    vertices = shapes.select(
        "geometry_id",
        F.posexplode(F.when(F.col("wkt").isNotNull(), F.split(flat, ","))).alias("vertex_index", "v"))
    tokens = vertices.select("geometry_id", "vertex_index",
                             F.split(F.trim(F.col("v")), r"\s+").alias("t"))
    ok = ((F.size("t") == 2) & F.get(F.col("t"), 0).rlike(_NUMBER)
          & F.get(F.col("t"), 1).rlike(_NUMBER))
    return tokens.filter(ok).select(
        "geometry_id", F.col("vertex_index").cast("int").alias("vertex_index"),
        F.get(F.col("t"), 0).cast("double").alias("longitude"),
        F.get(F.col("t"), 1).cast("double").alias("latitude"))


def clip_to_region(points: DataFrame, lat_min=EUROPE_LAT_MIN, lat_max=EUROPE_LAT_MAX,
                   lon_min=EUROPE_LON_MIN, lon_max=EUROPE_LON_MAX) -> DataFrame:
    """Points inside an inclusive latitude/longitude box (Europe by default)."""
    return points.filter(F.col("latitude").between(lat_min, lat_max)
                         & F.col("longitude").between(lon_min, lon_max))


def search_boxes(accommodations: DataFrame, km: float = 30.0) -> DataFrame:
    """Box around each located accommodation that covers ``km`` (no antimeridian wrap)."""
    located = accommodations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    dlat, dlon = radius_dlat(km), radius_dlon(km)
    return located.select(
        "accommodation_code", "latitude", "longitude",
        (F.col("latitude") - dlat).alias("lat_min"), (F.col("latitude") + dlat).alias("lat_max"),
        (F.col("longitude") - dlon).alias("lon_min"), (F.col("longitude") + dlon).alias("lon_max"))


def _cell(c) -> F.Column:
    return F.floor(F.col(c) / GRID_DEGREES).cast("int")


def coast_candidates(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Every coast point inside each box, with its great-circle distance.

    Each box lists the grid cells it overlaps (derived from the box, so wide
    high-latitude boxes list more cells); points are keyed by their own cell.
    The join is an equi-join on the cell followed by the exact inclusive box
    test, and each (box, point) pair is met in exactly one cell.
    """
    return _points_in_boxes(boxes, points).select(
        "accommodation_code", "geometry_id", "vertex_index",
        F.col("p_lon").alias("longitude"), F.col("p_lat").alias("latitude"),
        haversine_km("latitude", "longitude", "p_lat", "p_lon").alias("distance_km"))


def _points_in_boxes(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Boxes joined with the points inside them, whose coordinates become ``p_lon`` and ``p_lat``."""
    lon_lo = F.greatest(F.col("lon_min"), F.lit(LON_MIN))
    lon_hi = F.least(F.col("lon_max"), F.lit(LON_MAX))
    box_cells = (boxes.filter(lon_lo <= lon_hi)
                 .withColumn("lat_cell", F.explode(F.sequence(_cell("lat_min"), _cell("lat_max"))))
                 .withColumn("lon_cell", F.explode(F.sequence(
                     F.floor(lon_lo / GRID_DEGREES).cast("int"),
                     F.floor(lon_hi / GRID_DEGREES).cast("int")))))
    pts = (points.withColumns({"lat_cell": _cell("latitude"), "lon_cell": _cell("longitude")})
           .withColumnsRenamed({"longitude": "p_lon", "latitude": "p_lat"}))
    joined = box_cells.join(pts, ["lat_cell", "lon_cell"], "inner")
    inside = (F.col("p_lat").between(F.col("lat_min"), F.col("lat_max"))
              & F.col("p_lon").between(F.col("lon_min"), F.col("lon_max")))
    return joined.filter(inside)


def closest_candidates(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """The coast candidates among which each box's nearest one is: (accommodation_code, longitude, latitude, distance_km).

    Each box first meets only the small cells that hold points. A point is at most
    ``spread`` away from the middle of its cell. So a cell wholly inside the box
    bounds the distance of the nearest point, and cells that begin beyond that
    bound are left out before any point is compared.
    """
    half = NEAR_DEGREES / 2 * (1 + 1e-6)
    spread = 2 * EARTH_RADIUS_KM * math.radians(half)
    placed = points.select("longitude", "latitude", F.floor(F.col("latitude") / NEAR_DEGREES).alias("_row"),
                           F.floor(F.col("longitude") / NEAR_DEGREES).alias("_column"))
    cells = placed.select("_row", "_column").distinct().withColumns(
        {"latitude": (F.col("_row") + 0.5) * NEAR_DEGREES, "longitude": (F.col("_column") + 0.5) * NEAR_DEGREES})
    wide = boxes.withColumn("box", F.struct("lat_min", "lat_max", "lon_min", "lon_max")).withColumns(
        {side: F.col(side) + (half if side.endswith("max") else -half) for side in ("lat_min", "lat_max", "lon_min", "lon_max")})
    whole = (F.col("p_lat").between(F.col("box.lat_min") + half, F.col("box.lat_max") - half)
             & F.col("p_lon").between(F.col("box.lon_min") + half, F.col("box.lon_max") - half))
    middle = haversine_km("latitude", "longitude", "p_lat", "p_lon")
    # One row per box moves, not one per cell: the cells are cheap to meet again.
    bounds = _points_in_boxes(wide, cells).filter(whole).groupBy("accommodation_code").agg(F.min(middle + spread).alias("_bound"))
    near = (_points_in_boxes(wide.join(bounds, "accommodation_code", "left"), cells)
            .filter(F.col("_bound").isNull() | (middle - spread <= F.col("_bound")))
            .select("accommodation_code", "box", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_row", "_column"))
    inside = (F.col("latitude").between(F.col("box.lat_min"), F.col("box.lat_max"))
              & F.col("longitude").between(F.col("box.lon_min"), F.col("box.lon_max")))
    return near.join(placed, ["_row", "_column"]).filter(inside).select(
        "accommodation_code", "longitude", "latitude", haversine_km("_lat", "_lon", "latitude", "longitude").alias("distance_km"))


def nearest_coast(candidates: DataFrame, accommodations: DataFrame) -> DataFrame:
    """Per accommodation: near-coast flag, nearest candidate point and its distance.

    Ties on distance go to the smaller longitude, then the smaller latitude.
    Accommodations without a candidate get 0 and nulls.
    """
    best = (candidates.groupBy("accommodation_code")
            .agg(F.min(F.struct("distance_km", "longitude", "latitude")).alias("b")))
    return (accommodations.select("accommodation_code")
            .join(best, "accommodation_code", "left")
            .select("accommodation_code",
                    F.when(F.col("b").isNotNull(), 1).otherwise(0).alias("if_near_coast"),
                    F.col("b.distance_km").alias("distance_from_coast"),
                    F.col("b.longitude").alias("nearest_coastal_longitude"),
                    F.col("b.latitude").alias("nearest_coastal_latitude")))


def coastal_counts(nearest: DataFrame) -> DataFrame:
    """Accommodations and near-coast accommodations per country."""
    return (nearest.groupBy(country_of().alias("country"))
            .agg(F.count(F.lit(1)).alias("accommodations"),
                 F.count_if(F.col("if_near_coast") == 1).alias("near_coast"))
            .withColumn("near_coast_share", F.col("near_coast") / F.col("accommodations")))


def parse_elevation_replies(replies: DataFrame) -> DataFrame:
    """Elevation from each distinct stored reply, null when the reply has none.

    The body must be a JSON object whose top-level ``srtm3`` is a number or a
    string holding a decimal number.
    """
    distinct = replies.dropDuplicates()
    body = F.trim(F.col("body"))
    raw = F.when(body.startswith("{"),
                 F.try_variant_get(F.try_parse_json(F.col("body")), "$.srtm3", "string"))
    value = F.when(F.trim(raw).rlike(_NUMBER), F.trim(raw).cast("double"))
    return distinct.select(
        "accommodation_code", "requested_at", "http_status",
        value.alias("elevation"), value.isNotNull().alias("has_elevation"))


def elevation_by_code(parsed: DataFrame) -> DataFrame:
    """Per code: elevation of the latest usable reply (largest value on ties), reply counts."""
    usable = F.col("has_elevation")
    return (parsed.groupBy("accommodation_code")
            .agg(F.max(F.when(usable, F.struct("requested_at", "elevation"))).alias("b"),
                 F.count(F.lit(1)).alias("replies"),
                 F.count_if(usable).alias("usable_replies"))
            .select("accommodation_code", F.col("b.elevation").alias("elevation"),
                    "replies", "usable_replies"))


def elevation_enrichment(parsed: DataFrame, accommodations: DataFrame) -> DataFrame:
    """Every accommodation with its elevation; codes without a usable reply keep null."""
    per_code = elevation_by_code(parsed)
    return (accommodations.select("accommodation_code")
            .join(per_code, "accommodation_code", "left")
            .select("accommodation_code", "elevation",
                    F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
                    F.coalesce("usable_replies", F.lit(0)).cast("bigint").alias("usable_replies")))


def neighbour_pairs(places: DataFrame, km: float = 30.0, neighbours: DataFrame | None = None) -> DataFrame:
    """Pairs of different places at most ``km`` apart by great-circle distance: (accommodation_code, near_code, distance_km).

    Positions become points on a sphere in a grid of cubes with ``km`` long edges.
    Places that close lie in the same or in touching cubes, also across the poles
    and the antimeridian, so an equi-join on the cube meets every pair once.
    ``neighbours`` limits the second side, by default to all ``places``.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # A hair wider than km, so that rounding never parts two places that are exactly km away.
    axes = {f"_{axis}": F.floor(value * (EARTH_RADIUS_KM / (km * (1 + 1e-9)))) for axis, value in zip("xyz", on_axes, strict=True)}
    placed = places.select("accommodation_code", "latitude", "longitude").withColumns(axes)
    other = (neighbours if neighbours is not None else places).select("accommodation_code", "latitude", "longitude").withColumns(axes)
    for axis in axes:
        placed = placed.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    other = other.select(F.col("accommodation_code").alias("near_code"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *axes)
    distance = haversine_km("latitude", "longitude", "_lat", "_lon")
    return (placed.join(other, list(axes)).filter(F.col("accommodation_code") != F.col("near_code"))
            .withColumn("distance_km", distance).filter(F.col("distance_km") <= km).select("accommodation_code", "near_code", "distance_km"))


def local_benchmark(accommodations: DataFrame, km: float = 30.0) -> DataFrame:
    """Each accommodation's 2019 revenue per week on sale beside the median of its neighbours within ``km``.

    Positions that lack a coordinate or are 0/0 are unknown: they have no
    neighbours and are nobody's. Neighbours without weeks on sale are left out.
    """
    weekly = F.col("total2019") / F.when(F.col("weeks_in_2019") > 0, F.col("weeks_in_2019"))
    rated = accommodations.select("accommodation_code", "latitude", "longitude", weekly.alias("revenue_per_week"))
    located = rated.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    sold = located.filter(F.col("revenue_per_week").isNotNull())
    revenue = sold.select(F.col("accommodation_code").alias("near_code"), F.col("revenue_per_week").alias("_near"))
    medians = (neighbour_pairs(located, km, sold).join(revenue, "near_code").groupBy("accommodation_code")
               .agg(F.count(F.lit(1)).alias("neighbours"), F.median("_near").alias("neighbour_median")))
    return (rated.join(medians, "accommodation_code", "left")
            .select("accommodation_code", "revenue_per_week", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
                    "neighbour_median", safe_div("revenue_per_week", "neighbour_median").alias("ratio")))
