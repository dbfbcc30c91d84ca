"""Temperature forecasts learned from the stored readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.operators.flatten import attach_location
from barograph.operators.forecast import FORECAST_MODEL, forecast_temperature, learn_waves
from barograph.session import is_written, join_path, new_run_dir, ship_barograph
from barograph.sources.tables import WeatherTables

DEFAULT_CUT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def saved_model(readings: DataFrame, path: str) -> DataFrame:
    """The forecast model saved at ``path``, learned from ``readings`` only if there is none."""
    spark = readings.sparkSession
    if not is_written(spark, path):
        ship_barograph(spark)
        learn_waves(readings).write.mode("append").parquet(path)
    return spark.read.schema(FORECAST_MODEL).parquet(path)


def forecast_temperatures_report(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT, model_dir: str | None = None) -> DataFrame:
    """A forecast for every reading from ``cut`` on, learned from the readings before it.

    With a ``model_dir`` that holds a model, nothing is learned.
    """
    t = WeatherTables(spark, data_dir)
    located = t.readings.join(t.locations.select(F.col("id").alias("location_id")), "location_id", "left_semi")
    model = saved_model(located.where(F.col("reading_time") < F.lit(cut)), join_path(model_dir or new_run_dir(spark, "forecast"), "waves"))
    later = t.readings.where(F.col("reading_time") >= F.lit(cut)).select("location_id", "reading_time", "temperature_c")
    return attach_location(forecast_temperature(later, model), t.locations).select("location_name", "reading_time", "temperature_c", "forecast_c")
