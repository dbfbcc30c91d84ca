"""Measuring points: whether a location's weather came from the coordinates stored for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.schemas import COORD

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), across)))


def moved_points(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Locations with at least one response from another point than the stored one.

    ``records`` are parsed responses; those with impossible coordinates don't
    count.  Points are compared at the stored six places.  Responses are counted
    per point first, so a busy site costs one row for each of its points.
    """
    points = (
        records.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .groupBy(
            "location_name",
            F.round("latitude", 6).cast(COORD).alias("lat"),
            F.round("longitude", 6).cast(COORD).alias("lon"),
        )
        .agg(F.count("*").alias("n"))
    )
    stored = locations.select("id", F.col("name").alias("location_name"), "latitude", "longitude")
    moved = (F.col("lat") != F.col("latitude")) | (F.col("lon") != F.col("longitude"))
    distance = great_circle_km(*[F.col(c).cast("double") for c in ("latitude", "longitude", "lat", "lon")])
    return (
        points.join(stored, "location_name")
        .groupBy("id", "location_name")
        .agg(
            F.sum("n").alias("responses"),
            F.sum(F.when(moved, F.col("n")).otherwise(0)).alias("moved_responses"),
            F.count("*").alias("points"),
            F.max(distance).alias("max_distance_km"),
        )
        .where("moved_responses > 0")
        .drop("id")
    )
