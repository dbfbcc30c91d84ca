"""Temperature quantiles of any range of days, read from small daily sketches.

A KLL sketch holds about the same few values however many readings it has seen, and
sketches merge.  One is stored per location and UTC day, so a median over
months reads some hundred bytes per day instead of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barograph.functions.time import utc_date

# Values kept per sketch level; the error in rank is below 1 % at this size.
SKETCH_SIZE = 400
DAILY_SKETCHES = (
    StructType()
    .add("location_id", "long")
    .add("date", "date")
    .add("version", "integer")
    .add("largest_id", "long")
    .add("readings", "long")
    .add("sketch", "binary")
)


def daily_sketches(readings: DataFrame, version: Column) -> DataFrame:
    """One sketch of the temperatures of each location and UTC day that has any.

    ``version`` says which writing of the day's readings the sketch has seen.
    """
    temperature = F.col("temperature_c").cast("double")
    measured = readings.where(F.col("location_id").isNotNull() & temperature.isNotNull() & ~F.isnan(temperature))
    day = utc_date("reading_time").alias("date")
    rows = measured.select("id", F.col("location_id").cast("long"), day, version.cast("int").alias("version"), temperature.alias("t"))
    return rows.groupBy("location_id", "date", "version").agg(
        F.max("id").alias("largest_id"), F.count("t").alias("readings"), F.kll_sketch_agg_double("t", SKETCH_SIZE).alias("sketch")
    )


def quantiles_of(sketches: DataFrame, keys: list[str], **ranks: float) -> DataFrame:
    """Sketches merged per ``keys``: the number of readings, and a column for each named rank (0 to 1)."""
    merged = sketches.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()]
    return merged.select(*keys, "readings", *found)
