"""Explicit schemas of the input tables.

Every reader applies these instead of inferring types, so a malformed file
fails loudly and column types never drift between runs.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKINGS = _schema(
    ("booking_id", LongType()),
    ("accommodation_code", StringType()),
    ("booking_status", StringType()),
    ("arrival_date", DateType()),
    ("departure_date", DateType()),
    ("booking_date", DateType()),
    ("amount", DoubleType()),
    ("channel", StringType()),
    ("guests", IntegerType()),
    ("guest_country", StringType()),
    ("updated_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
    ("remarks", StringType()),
)

WEEK_CALENDAR = _schema(
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("week_start", DateType()),
)

AVAILABILITY = _schema(
    ("accommodation_code", StringType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("availability", DoubleType()),
)

ACCOMMODATIONS = _schema(
    ("accommodation_code", StringType()),
    ("country", StringType()),
    ("accommodation_type", IntegerType()),
    ("number_of_persons", IntegerType()),
    ("bedroom_count", IntegerType()),
    ("bathroom_count", IntegerType()),
    ("has_wifi", IntegerType()),
    ("has_pool", IntegerType()),
    ("has_private_pool", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("price", DoubleType()),
    ("total2018", DoubleType()),
    ("total2019", DoubleType()),
    ("weeks_in_2019", IntegerType()),
    ("listed_since", DateType()),
)

COAST_SHAPES = _schema(
    ("geometry_id", LongType()),
    ("wkt", StringType()),
)

ELEVATION_REPLIES = _schema(
    ("accommodation_code", StringType()),
    ("requested_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

BLOCKINGS = _schema(
    ("accommodation_code", StringType()),
    ("source", StringType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
)

PARTNER_LISTINGS = _schema(
    ("id", LongType()),
    ("house_pk", LongType()),
    ("agency_house_id", StringType()),
    ("month", DateType()),
    ("max_persons", IntegerType()),
    ("no_bedrooms", IntegerType()),
    ("no_bathrooms", IntegerType()),
    ("pool", IntegerType()),
    ("indoor_pool", IntegerType()),
    ("internet", IntegerType()),
    ("gps_latitude", DoubleType()),
    ("gps_longitude", DoubleType()),
    ("gbv", DoubleType()),
)

MARKET_LISTINGS = _schema(
    ("listing_id", LongType()),
    ("room_type", StringType()),
    ("accommodates", DoubleType()),
    ("beds", DoubleType()),
    ("bathrooms", DoubleType()),
    ("guests_included", DoubleType()),
    ("price", DoubleType()),
    ("price_avg", DoubleType()),
    ("price_std", DoubleType()),
    ("cleaning_fee", DoubleType()),
    ("extra_people", DoubleType()),
    ("minimum_nights", DoubleType()),
)

FIT_LOG = _schema(
    ("run_key", StringType()),
    ("split", StringType()),
    ("iter", IntegerType()),
    ("rmse", DoubleType()),
)

FORECASTS = _schema(
    ("forecast_id", LongType()),
    ("model_key", StringType()),
    ("accommodation_code", StringType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("target", StringType()),
    ("actual", DoubleType()),
    ("predicted", DoubleType()),
    ("scored_at", TimestampNTZType()),
)

ELEVATION_TILES = _schema(
    ("lat_cell", LongType()),
    ("lon_cell", LongType()),
    ("elevation", DoubleType()),
)

TABLES = {
    "bookings": BOOKINGS,
    "week_calendar": WEEK_CALENDAR,
    "availability": AVAILABILITY,
    "accommodations": ACCOMMODATIONS,
    "coast_shapes": COAST_SHAPES,
    "elevation_replies": ELEVATION_REPLIES,
    "blockings": BLOCKINGS,
    "partner_listings": PARTNER_LISTINGS,
    "market_listings": MARKET_LISTINGS,
    "fit_log": FIT_LOG,
    "forecasts": FORECASTS,
    "elevation_tiles": ELEVATION_TILES,
}

RUN_LOG = _schema(
    ("country", StringType()),
    ("target", StringType()),
    ("learning_rate", DoubleType()),
    ("l2", DoubleType()),
    ("rounds", IntegerType()),
    ("depth", IntegerType()),
    ("train_rmse", DoubleType()),
    ("test_rmse", DoubleType()),
    ("train_mean_ratio", DoubleType()),
    ("test_mean_ratio", DoubleType()),
)

