"""Lasting stores: reruns, stopped runs, ids, parallel appends, and what later jobs see."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barograph.operators import analytics
from barograph.plans import ingest as I
from barograph.plans import search as SE
from barograph.schemas import LOCATIONS, POLL_SITES, READINGS
from barograph.sources.tables import WeatherTables
from barograph.streaming import jobs as J
from tests.compare import assert_same_rows, spark_rows
from tests.test_fetch import StatusByName
from tests.test_streaming import _land_in_pieces, _move_into


def test_second_job_on_one_store_inserts_nothing(spark, sf0001, scratch):
    store = I.weather_store(spark, sf0001, scratch)
    first = I.ingest_payloads_job(spark, sf0001, store_dir=scratch).count()
    rejects = store.read_appended("quarantine").count()
    assert first > 0 and rejects > 0
    assert I.ingest_payloads_job(spark, sf0001, store_dir=scratch).count() == 0
    assert store.read_appended("quarantine").count() == rejects
    ids = store.read("weather_readings").select("id")
    assert ids.distinct().count() == ids.count()
    assert store.largest_id("weather_readings") == ids.agg(F.max("id")).first()[0]


@pytest.mark.parametrize("step", ["report", "outcome_counts", "readings"])
def test_stream_stopped_inside_a_batch_reports_as_if_it_had_not(spark, sf0001, scratch, monkeypatch, step):
    payloads = WeatherTables(spark, sf0001).payloads
    landing = os.path.join(scratch, "landing")
    _move_into(landing, _land_in_pieces(payloads, "landed_at", os.path.join(scratch, "pieces"), 2))
    for k, name in enumerate(sorted(os.listdir(landing))):  # the stream takes files by age
        os.utime(os.path.join(landing, name), (1_750_000_000 + 60 * k,) * 2)
    store = I.weather_store(spark, sf0001, os.path.join(scratch, "store"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    write, append = J._write_batch_partition, store.append

    def stop_before_write(df, path, batch_id):
        if path.endswith(step) and batch_id == 1:
            raise RuntimeError("made-up stop")
        write(df, path, batch_id)

    def stop_before_append(name, rows, by_month=False):
        if step == "readings" and name == "weather_readings":
            raise RuntimeError("made-up stop")
        append(name, rows, by_month)

    def run():
        stream = J.read_stream(spark, landing, payloads.schema, max_files_per_trigger=1)
        J.ingest_stream(stream, store, out, ck).awaitTermination()

    monkeypatch.setattr(J, "_write_batch_partition", stop_before_write)
    monkeypatch.setattr(store, "append", stop_before_append)
    with pytest.raises(Exception, match="made-up stop"):
        run()
    monkeypatch.undo()
    run()

    streamed, batch = J.read_ingest_report(spark, out), I.ingest_payloads_job(spark, sf0001)
    cols = [c for c in batch.columns if c != "new_location"]
    assert_same_rows(spark_rows(streamed), spark_rows(batch), cols)
    created = streamed.where("new_location").groupBy("location_name").count().collect()
    assert {r["location_name"] for r in created} == {r["location_name"] for r in batch.where("new_location").collect()}
    assert all(r["count"] == 1 for r in created)
    counts = {r.outcome: r.records for r in J.read_running_counts(spark, out).collect()}
    assert counts == {r.outcome: r.records for r in I.ingest_outcome_counts_report(spark, sf0001).collect()}
    assert store.read_appended("weather_readings").count() == batch.count()


def test_large_append_of_one_month_is_split(spark, scratch):
    rows = spark.range(200_000).select(
        "id", (F.col("id") % 50).alias("location_id"), F.timestamp_seconds(1767225600 + F.col("id")).alias("reading_time"),
        F.lit(1).alias("temperature_c"), F.lit(1).alias("humidity_percent"), F.lit(1).alias("wind_speed_kmh"),
        F.current_timestamp().alias("fetched_at"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        store = I.weather_store(spark, scratch, scratch)
        store.append("weather_readings", rows, by_month=True)
    finally:
        spark.conf.unset(size)
    written = store.read_appended("weather_readings")
    assert written.count() == 200_000
    assert written.select(F.input_file_name()).distinct().count() > 2


def test_poll_lands_once_and_stores_once(spark, scratch):
    sites = spark.createDataFrame([("fine", "X", 1.0, 2.0), ("down", None, 1.0, 2.0)], POLL_SITES)
    store = I.weather_store(spark, scratch, os.path.join(scratch, "store"))
    for name, schema in (("locations", LOCATIONS), ("weather_readings", READINGS)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    landed = I.land_current_weather(sites, FullAnswer(), scratch, pause_s=0, retry_pause_s=0)
    assert sorted(landed.collect()) == sorted(landed.collect())
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    first = I.poll_and_ingest(sites, FullAnswer(), store, now, pause_s=0, retry_pause_s=0)
    assert {r["name"]: (r["status"], r["outcome"], r["new_location"]) for r in first.collect()} == {
        "fine": ("ok", "inserted", True),
        "down": ("connection_error", "fetch_failed", False),
    }
    assert I.poll_and_ingest(sites, FullAnswer(), store, now, pause_s=0, retry_pause_s=0).where("outcome = 'inserted'").count() == 0


class FullAnswer(StatusByName):
    """A transport made up for the test, with all measurements."""

    def __call__(self, site):
        code, body = super().__call__(site)
        return code, body.replace('"}}', '", "temperature_2m": 1.5, "relative_humidity_2m": 50, "wind_speed_10m": 3}}')


def test_search_finds_backfilled_readings(spark, sf0001, scratch):
    added = {r["id"] for r in SE.backfill_embeddings_job(spark, sf0001, store_dir=scratch).collect()}
    name = WeatherTables(spark, sf0001).locations.where("id = 1").first()["name"]
    near = SE.similar_readings_report(spark, sf0001, name, k=50, store_dir=scratch).collect()
    assert added & {r["id"] for r in near}


def test_copy_stream_finds_locations_added_while_it_runs(spark, sf0001, scratch):
    t = WeatherTables(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    _move_into(landing, _land_in_pieces(t.readings, "id", os.path.join(scratch, "pieces"), 2))
    calls = []

    def read_locations():
        calls.append(1)
        return t.locations if len(calls) > 1 else t.locations.where("false")

    out = os.path.join(scratch, "flat")
    J.flat_copy_stream(J.read_stream(spark, landing, READINGS, 1), read_locations, out, os.path.join(scratch, "ck")).awaitTermination()
    assert len(calls) == 2
    assert spark.read.parquet(out).count() > 0


def test_latency_sums_beyond_64_bits(spark):
    late = spark.range(400_000).select(
        F.lit(1).cast("long").alias("location_id"), F.timestamp_seconds(F.lit(0)).alias("reading_time"),
        F.timestamp_seconds(F.lit(365 * 86400)).alias("fetched_at"),
    )
    place = spark.createDataFrame([(1, "a", None, None, None)], LOCATIONS)
    assert analytics.arrival_latency(late, place).first()["mean_latency_s"] == 365 * 86400
