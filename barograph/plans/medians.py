"""Median temperatures from daily sketches that are kept and follow the store."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.operators.flatten import attach_location
from barograph.operators.sketches import DAILY_SKETCHES, daily_sketches, quantiles_of
from barograph.plans.ingest import weather_store
from barograph.session import finished_folders, join_path, new_run_dir, use_utc
from barograph.store import TableStore, in_months, month_of


def _saved(spark: SparkSession, sketches_dir: str) -> DataFrame:
    folders = finished_folders(spark, join_path(sketches_dir, "update-*"))
    return spark.read.schema(DAILY_SKETCHES).parquet(*folders) if folders else spark.createDataFrame([], DAILY_SKETCHES)


def _last_rewrite(rewrites: dict[str, int], time: str) -> Column:
    """Number of the last rewrite of the month of ``time``, 0 if there was none."""
    pairs = [F.lit(x) for pair in rewrites.items() for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), month_of(time)), F.lit(0)) if pairs else F.lit(0)


def follow_readings(store: TableStore, sketches_dir: str) -> DataFrame:
    """The store's daily temperature sketches, kept in ``sketches_dir``.

    Only readings with larger ids than those seen are read, and the whole of months that
    were written anew with corrections.  An update counts once it is complete, so
    one that stopped is made up for by the next.
    """
    rewrites = store.rewrites("weather_readings")
    saved = _saved(store.spark, sketches_dir)
    # One row per calendar month.
    months = saved.groupBy(month_of("date").alias("month")).agg(F.max("version").alias("version"), F.max("largest_id").alias("seen")).collect()
    versions = {m["month"]: m["version"] for m in months}
    readings = store.read("weather_readings")
    if months:
        corrected = [month for month, number in rewrites.items() if versions.get(month, 0) < number]
        readings = readings.where((F.col("id") > max(m["seen"] for m in months)) | in_months(corrected))
    update = join_path(sketches_dir, f"update-{uuid.uuid4().hex[:12]}")
    daily_sketches(readings, _last_rewrite(rewrites, "reading_time")).write.parquet(update)
    return _saved(store.spark, sketches_dir).where(F.col("version") == _last_rewrite(rewrites, "date"))


def monthly_medians(
    store: TableStore, sketches_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Median temperature per location and UTC month over the days from ``first`` to ``last``, all by default.

    The median is a stored value whose rank is off by less than 1 %.  Months without a
    temperature have no row.
    """
    sketches = follow_readings(store, sketches_dir)
    if first:
        sketches = sketches.where(F.col("date") >= F.lit(first))
    if last:
        sketches = sketches.where(F.col("date") <= F.lit(last))
    by_month = sketches.withColumn("month", F.trunc("date", "month").cast("date"))
    found = quantiles_of(by_month, ["location_id", "month"], median_temp=0.5)
    return attach_location(found, store.read("locations")).select("location_name", "month", "readings", "median_temp")


def monthly_medians_report(
    spark: SparkSession, data_dir: str, sketches_dir: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Monthly medians of the folder's readings; with a ``sketches_dir`` that holds sketches, only new readings are read."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "medians")
    store = weather_store(spark, data_dir, store_dir or join_path(run_dir, "store"))
    return monthly_medians(store, sketches_dir or join_path(run_dir, "sketches"))
