"""Monthly means against the same month a year earlier, over old and current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.time import utc_date
from barograph.operators.flatten import FLAT_ROWS_SQL, attach_location


def _monthly(readings: DataFrame, key: str) -> DataFrame:
    return (
        readings.groupBy(key, F.trunc(utc_date("reading_time"), "month").alias("month"))
        .agg(F.sum("temperature_c").alias("total"), F.count("temperature_c").alias("n"))
    )


def year_over_year(legacy: DataFrame, readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly mean temperature of each location beside that of twelve months before.

    History is the current readings plus the legacy rows.  Where both hold a
    location and reading_time, the current reading counts, even without a
    temperature.  Only current readings within the legacy table's time span can
    clash, so only those are compared; both tables are summed by month first.
    """
    span = legacy.agg(F.min("reading_time").alias("first"), F.max("reading_time").alias("last"))
    within = F.col("reading_time").between(span.select("first").scalar(), span.select("last").scalar())
    held = attach_location(readings.where(within).select("location_id", "reading_time"), locations)
    older = legacy.join(held.select("location_name", "reading_time"), ["location_name", "reading_time"], "left_anti")
    current = attach_location(_monthly(readings, "location_id"), locations)
    sums = current.drop("location_id").unionByName(_monthly(older, "location_name"))
    months = (
        sums.groupBy("location_name", "month")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("temperatures"))
        .where("temperatures > 0")
        .withColumn("avg_temp", F.col("total").cast("double") / F.col("temperatures"))
    )
    number = 12 * F.year("month") + F.month("month")
    year_before = Window.partitionBy("location_name").orderBy(number).rangeBetween(-12, -12)
    return (
        months.withColumn("avg_temp_year_before", F.first("avg_temp").over(year_before))
        .withColumn("temperatures_year_before", F.first("temperatures").over(year_before))
        .where("temperatures_year_before is not null")
        .select(
            "location_name",
            "month",
            "avg_temp",
            "avg_temp_year_before",
            (F.col("avg_temp") - F.col("avg_temp_year_before")).alias("temp_change"),
            "temperatures",
            "temperatures_year_before",
        )
    )


YEAR_OVER_YEAR_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
history AS (
  SELECT location_name, reading_time, temperature_c FROM flat
  UNION ALL
  SELECT location_name, reading_time, temperature_c FROM legacy_readings g
  WHERE NOT EXISTS (SELECT 1 FROM flat f WHERE f.location_name = g.location_name AND f.reading_time = g.reading_time)),
m AS (
  SELECT location_name, CAST(date_trunc('month', timezone('UTC', reading_time)) AS DATE) AS month,
         CAST(sum(temperature_c) AS DOUBLE) / count(temperature_c) AS avg_temp, count(temperature_c) AS temperatures
  FROM history GROUP BY 1, 2 HAVING count(temperature_c) > 0)
SELECT a.location_name, a.month, a.avg_temp, b.avg_temp AS avg_temp_year_before, a.avg_temp - b.avg_temp AS temp_change,
       a.temperatures, b.temperatures AS temperatures_year_before
FROM m a JOIN m b ON a.location_name = b.location_name AND a.month = b.month + INTERVAL 12 MONTH
"""
