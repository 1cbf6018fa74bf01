"""Geographic enrichment jobs: coast points, nearest coast and elevation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import geo
from staycast.operators.conform import lookup_elevation
from staycast.session import new_output_dir
from staycast.sources import sinks
from staycast.sources.tables import Tables


def coastline_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coast geometry text as one row per vertex."""
    return geo.coastline_points(Tables(spark, base_dir).coast_shapes)


def coastline_in_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coast vertices inside the European bounding box."""
    return geo.clip_to_region(coastline_points(spark, base_dir))


def property_search_boxes(spark: SparkSession, base_dir: str, km: float = 30.0) -> DataFrame:
    """The box around each located accommodation covering ``km``."""
    return geo.search_boxes(Tables(spark, base_dir).accommodations, km)


def coast_candidates(spark: SparkSession, base_dir: str, km: float = 30.0) -> DataFrame:
    """Every coast vertex inside each accommodation's search box, with distance."""
    t = Tables(spark, base_dir)
    return geo.coast_candidates(geo.search_boxes(t.accommodations, km), geo.coastline_points(t.coast_shapes))


def nearest_coast_table(t: Tables, km: float = 30.0, points: DataFrame | None = None) -> DataFrame:
    pts = points if points is not None else geo.coastline_points(t.coast_shapes)
    return geo.nearest_coast(geo.closest_candidates(geo.search_boxes(t.accommodations, km), pts), t.accommodations)


def nearest_coast(spark: SparkSession, base_dir: str, km: float = 30.0) -> DataFrame:
    """Near-coast flag, nearest coast vertex and distance for every accommodation."""
    return nearest_coast_table(Tables(spark, base_dir), km)


def elevation_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terrain height at each accommodation's coordinates, from the elevation grid."""
    t = Tables(spark, base_dir)
    points = t.accommodations.select("accommodation_code", "latitude", "longitude")
    return lookup_elevation(points, t.elevation_tiles).select("accommodation_code", "lat_cell", "lon_cell", "elevation")


def local_revenue_benchmark(spark: SparkSession, base_dir: str, km: float = 30.0) -> DataFrame:
    """2019 revenue per week on sale of each accommodation beside that of its neighbours within ``km``."""
    return geo.local_benchmark(Tables(spark, base_dir).accommodations, km)


def coastal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accommodations near the coast per country."""
    return geo.coastal_counts(nearest_coast(spark, base_dir))


def coastal_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       km: float = 30.0) -> DataFrame:
    """Store parsed coast points and the accommodation master enriched with coast features."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "coastal")
    sinks.write_table(geo.coastline_points(t.coast_shapes), f"{out_dir}/coast_points")
    points = spark.read.parquet(f"{out_dir}/coast_points")
    near = nearest_coast_table(t, km, points)
    enriched = t.accommodations.join(near, "accommodation_code", "left")
    sinks.write_table(enriched, f"{out_dir}/accommodations")
    stored = spark.read.parquet(f"{out_dir}/accommodations")
    return stored.select("accommodation_code", "country", "latitude", "longitude", "if_near_coast",
                         "distance_from_coast", "nearest_coastal_longitude",
                         "nearest_coastal_latitude")


def elevation_replies_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elevation read from each distinct stored elevation-service reply."""
    return geo.parse_elevation_replies(Tables(spark, base_dir).elevation_replies)


def elevation_table(t: Tables) -> DataFrame:
    return geo.elevation_enrichment(geo.parse_elevation_replies(t.elevation_replies),
                                    t.accommodations)


def elevation_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach elevation to every accommodation; store unusable replies in quarantine."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "elevation")
    parsed = geo.parse_elevation_replies(t.elevation_replies)
    sinks.write_table(parsed.filter(~F.col("has_elevation")), f"{out_dir}/quarantine")
    enriched = geo.elevation_enrichment(parsed, t.accommodations)
    sinks.write_table(t.accommodations.join(enriched, "accommodation_code", "left"),
                      f"{out_dir}/accommodations")
    stored = spark.read.parquet(f"{out_dir}/accommodations")
    return stored.select("accommodation_code", "elevation", "replies", "usable_replies")


def geo_features(t: Tables, km: float = 30.0) -> DataFrame:
    """Per accommodation: elevation and coast features, for model inputs."""
    return (nearest_coast_table(t, km)
            .join(elevation_table(t).select("accommodation_code", "elevation"),
                  "accommodation_code", "left"))


def partner_house_locations(partner: DataFrame) -> DataFrame:
    """One location per agency house: coordinates of its latest month that has both.

    Ties on month go to the larger row id. Houses never located keep null coordinates.
    """
    located = F.col("gps_latitude").isNotNull() & F.col("gps_longitude").isNotNull()
    return (partner.groupBy("agency_house_id")
            .agg(F.max(F.when(located, F.struct("month", "id", "gps_latitude", "gps_longitude")))
                 .alias("loc"))
            .select("agency_house_id", F.col("loc.gps_latitude").alias("latitude"),
                    F.col("loc.gps_longitude").alias("longitude")))


def partner_listing_coast(spark: SparkSession, base_dir: str, km: float = 30.0) -> DataFrame:
    """Partner (agency) houses with near-coast flag, nearest coast point and distance."""
    t = Tables(spark, base_dir)
    houses = partner_house_locations(t.partner_listings).withColumnRenamed(
        "agency_house_id", "accommodation_code")
    points = geo.coastline_points(t.coast_shapes)
    near = geo.nearest_coast(geo.closest_candidates(geo.search_boxes(houses, km), points), houses)
    return (houses.join(near, "accommodation_code", "left")
            .withColumnRenamed("accommodation_code", "agency_house_id")
            .select("agency_house_id", "latitude", "longitude", "if_near_coast",
                    "distance_from_coast", "nearest_coastal_longitude", "nearest_coastal_latitude"))
