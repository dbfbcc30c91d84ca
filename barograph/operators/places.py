"""Locations stored under several spellings of one name, and their readings, brought together."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.session import ship_barograph


# Unicode's white space; the separators U+001C to U+001F aren't part of it.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """The name composed (NFC), in lower case, with single spaces and none at its ends."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ")


def with_plain_name(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``plain``, the same for all spellings of a name."""
    ship_barograph(rows.sparkSession)

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    return rows.withColumn("plain", plain(name))


def same_places(locations: DataFrame) -> DataFrame:
    """(id, name, kept_id) of each location: the lowest id among those with the same plain name."""
    named = with_plain_name(locations.select("id", "name"), "name")
    kept = named.groupBy("plain").agg(F.min("id").alias("kept_id"))
    return named.join(kept, "plain", "left").select("id", "name", F.coalesce("kept_id", "id").alias("kept_id"))


def move_readings(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Readings with the ``kept_id`` of their place and whether they stay (``stays``).

    Of a place's readings with one reading_time only the lowest id stays.
    Readings without a location have no kept_id and stay.
    """
    moved = readings.join(places.select(F.col("id").alias("location_id"), "kept_id"), "location_id", "left")
    same_time = Window.partitionBy("kept_id", "reading_time", F.when(F.col("kept_id").isNull(), F.col("id"))).orderBy("id")
    return moved.withColumn("stays", F.col("kept_id").isNull() | (F.row_number().over(same_time) == 1))


def merge_report(places: DataFrame, moved: DataFrame) -> DataFrame:
    """Each location with its kept_id and how many of its readings were kept and dropped."""
    counts = moved.groupBy(F.col("location_id").alias("id")).agg(
        F.count_if("stays").alias("readings_kept"), F.count_if(~F.col("stays")).alias("readings_dropped")
    )
    return places.join(counts, "id", "left").fillna(0, ["readings_kept", "readings_dropped"])
