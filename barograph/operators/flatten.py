"""Readings joined to their location: the flat rows that reports read.

Readings whose location_id matches no location drop out, and so do
locations without readings.  Location names and ids are both unique, so a
per-location result may be computed on ``location_id`` before the names are
attached.  Most reports do that: the big readings table is then aggregated
map-side first, and only one row per group meets the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT_COLUMNS = [
    "location_name",
    "country",
    "latitude",
    "longitude",
    "reading_time",
    "temperature_c",
    "humidity_percent",
    "wind_speed_kmh",
    "fetched_at",
]

# Flat rows of the store, for SQL checks of the reports below.
FLAT_ROWS_SQL = """
SELECT l.name AS location_name, l.country, l.latitude, l.longitude, r.reading_time,
       r.temperature_c, r.humidity_percent, r.wind_speed_kmh, r.fetched_at,
       r.id, r.location_id,
       CAST(timezone('UTC', r.reading_time) AS DATE) AS date
FROM weather_readings r JOIN locations l ON r.location_id = l.id
"""


def location_dimension(locations: DataFrame) -> DataFrame:
    """Locations keyed by ``location_id`` with ``location_name``."""
    return locations.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        "country",
        "latitude",
        "longitude",
    )


def attach_location(keyed: DataFrame, locations: DataFrame, *extra: str) -> DataFrame:
    """Join rows keyed by ``location_id`` to their location's name (and ``extra``).

    Inner join: ids unknown to the dimension drop out.  Spark broadcasts the
    dimension when its size estimate is under the broadcast threshold and
    sort-merges otherwise, splitting a hot key at run time (adaptive skew join).
    """
    dim = location_dimension(locations).select("location_id", "location_name", *extra)
    return keyed.join(dim, "location_id", "inner")


def flat_readings(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per reading that has a location, with the location's attributes."""
    return readings.join(location_dimension(locations), "location_id", "inner").select(
        *FLAT_COLUMNS
    )
