"""Declared schemas of every table.  No column type is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COORD = DecimalType(9, 6)
MEASURE = DecimalType(4, 1)

# Sites to poll: the registry of measuring points.
POLL_SITES = StructType(
    [
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

# Raw responses of the weather service, as landed.
PAYLOADS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("site_name", StringType()),
        StructField("country", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("status", StringType()),
        StructField("attempts", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Location dimension; name is unique as a byte string.
LOCATIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("latitude", COORD),
        StructField("longitude", COORD),
    ]
)

# Reading facts; (location_id, reading_time) is unique.
READINGS = StructType(
    [
        StructField("id", LongType()),
        StructField("location_id", LongType()),
        StructField("reading_time", TimestampType()),
        StructField("temperature_c", MEASURE),
        StructField("humidity_percent", IntegerType()),
        StructField("wind_speed_kmh", MEASURE),
        StructField("fetched_at", TimestampType()),
    ]
)

# The old flat table, with name and coordinates on every row.
LEGACY_READINGS = StructType(
    [
        StructField("id", LongType()),
        StructField("location_name", StringType()),
        StructField("latitude", COORD),
        StructField("longitude", COORD),
        StructField("reading_time", TimestampType()),
        StructField("temperature_c", MEASURE),
        StructField("humidity_percent", IntegerType()),
        StructField("wind_speed_kmh", MEASURE),
        StructField("fetched_at", TimestampType()),
    ]
)

# Stored sentence vectors of readings.
READING_VECTORS = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("embedding", ArrayType(FloatType())),
        StructField("embedded_at", TimestampType()),
    ]
)

# Vectors written by the embedding backfill.
EMBEDDED_READINGS = StructType(
    [
        StructField("id", LongType()),
        StructField("weather_description", StringType()),
        StructField("embedding", ArrayType(FloatType())),
    ]
)

# The flat analytical copy: decimals widened to doubles, humidity to 64 bits.
FLAT_COPY = StructType(
    [
        StructField("location_name", StringType()),
        StructField("country", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("reading_time", TimestampType()),
        StructField("temperature_c", DoubleType()),
        StructField("humidity_percent", LongType()),
        StructField("wind_speed_kmh", DoubleType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# A parsed, flattened weather response.
PARSED_RECORD = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("location_name", StringType()),
        StructField("country", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("reading_time", TimestampType()),
        StructField("temperature_c", DoubleType()),
        StructField("humidity_percent", DoubleType()),
        StructField("wind_speed_kmh", DoubleType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)

# One row per inserted reading, as reported by an ingest run.
INGEST_REPORT = StructType(
    [
        StructField("location_name", StringType()),
        StructField("country", StringType()),
        StructField("reading_time", TimestampType()),
        StructField("temperature_c", MEASURE),
        StructField("humidity_percent", IntegerType()),
        StructField("wind_speed_kmh", MEASURE),
        StructField("fetched_at", TimestampType()),
        StructField("payload_id", LongType()),
        StructField("new_location", BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "poll_sites": POLL_SITES,
    "payloads": PAYLOADS,
    "locations": LOCATIONS,
    "weather_readings": READINGS,
    "legacy_readings": LEGACY_READINGS,
    "reading_vectors": READING_VECTORS,
}
