"""Streams: split landings, stop and restart, and compare with the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barograph.plans import ingest as I
from barograph.plans.search import backfill_embeddings, vector_store
from barograph.schemas import FLAT_COPY, PAYLOADS, READINGS
from barograph.sources.tables import WeatherTables
from barograph.streaming import jobs as J
from tests.compare import assert_same_rows, spark_rows

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _land_in_pieces(df, order_col, folder, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, one landing folder each."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col, df.columns[0])))
    paths = []
    for p in range(1, pieces + 1):
        path = os.path.join(folder, f"piece-{p:03d}")
        ranked.where(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_into(landing, piece_paths):
    """Copy the part files of pieces into the landing folder (files appear as they land)."""
    os.makedirs(landing, exist_ok=True)
    for path in piece_paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                src = os.path.join(path, name)
                with open(src, "rb") as fi, open(os.path.join(landing, os.path.basename(path) + "-" + name), "wb") as fo:
                    fo.write(fi.read())


def test_ingest_stream_with_restart_equals_batch(spark, sf0001, scratch):
    t = WeatherTables(spark, sf0001)
    payloads = t.payloads
    # Land every record twice so that redelivery across files is exercised.
    pieces = _land_in_pieces(payloads.unionByName(payloads), "landed_at", os.path.join(scratch, "pieces"), 6)
    landing = os.path.join(scratch, "landing")
    _move_into(landing, pieces[:3])
    store = I.weather_store(spark, sf0001, os.path.join(scratch, "store"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream = J.read_stream(spark, landing, PAYLOADS, max_files_per_trigger=1)
    J.ingest_stream(stream, store, out, ck).awaitTermination()
    _move_into(landing, pieces[3:])
    stream = J.read_stream(spark, landing, PAYLOADS, max_files_per_trigger=1)
    J.ingest_stream(stream, store, out, ck).awaitTermination()

    streamed = spark_rows(J.read_ingest_report(spark, out))
    batch = spark_rows(I.ingest_payloads_job(spark, sf0001))
    cols = ["location_name", "country", "reading_time", "temperature_c", "humidity_percent", "wind_speed_kmh", "fetched_at"]
    assert_same_rows(streamed, batch, cols)
    keys = [(r["location_name"], r["reading_time"]) for r in streamed]
    assert len(keys) == len(set(keys))
    counts = {r.outcome: r.records for r in J.read_running_counts(spark, out).collect()}
    batch_counts = {r.outcome: r.records for r in I.ingest_outcome_counts_report(spark, sf0001).collect()}
    assert sum(counts.values()) == sum(batch_counts.values())
    assert counts["inserted"] == batch_counts["inserted"]
    ids = [r.id for r in store.read_appended("weather_readings").select("id").collect()]
    assert len(ids) == len(set(ids)) == len(batch)


def test_outcome_stream_counts_each_record_once(spark, sf0001, scratch):
    payloads = WeatherTables(spark, sf0001).payloads
    pieces = _land_in_pieces(payloads.unionByName(payloads), "landed_at", os.path.join(scratch, "pieces"), 4)
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    _move_into(landing, pieces[:2])
    J.outcome_counts_stream(J.read_stream(spark, landing, PAYLOADS, 1), out, ck).awaitTermination()
    _move_into(landing, pieces[2:])
    J.outcome_counts_stream(J.read_stream(spark, landing, PAYLOADS, 1), out, ck).awaitTermination()
    assert_same_rows(
        spark_rows(J.read_outcome_counts(spark, out)),
        spark_rows(I.fetch_outcomes_report(spark, sf0001)),
        ["status", "attempts", "records"],
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_first_arrivals_come_from_state_in_any_order(spark, sf0001, scratch, newest_first):
    payloads = WeatherTables(spark, sf0001).payloads
    pieces = _land_in_pieces(payloads.unionByName(payloads.limit(500)), "landed_at", os.path.join(scratch, "pieces"), 4)
    if newest_first:
        pieces.reverse()
    landing, out, ck = (os.path.join(scratch, name) for name in ("landing", "arrivals", "ck"))
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        for part in (pieces[:2], pieces[2:]):  # the second run restarts from the checkpoint
            _move_into(landing, part)
            J.first_arrival_stream(J.read_stream(spark, landing, PAYLOADS, 1), out, ck).awaitTermination()
    finally:
        spark.conf.unset(STATE_STORE)
    found = J.read_first_arrivals(spark, out)
    assert_same_rows(spark_rows(found), spark_rows(I.first_arrivals_report(spark, sf0001)), found.columns)


def test_flat_copy_stream_copies_late_readings_once(spark, sf0001, scratch):
    t = WeatherTables(spark, sf0001)
    # Land readings in arrival order, so late readings come after newer ones.
    pieces = _land_in_pieces(t.readings, "id", os.path.join(scratch, "pieces"), 4)
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "flat"), os.path.join(scratch, "ck")
    _move_into(landing, pieces[:2])
    J.flat_copy_stream(J.read_stream(spark, landing, READINGS, 1), lambda: t.locations, out, ck).awaitTermination()
    _move_into(landing, pieces[2:])
    J.flat_copy_stream(J.read_stream(spark, landing, READINGS, 1), lambda: t.locations, out, ck).awaitTermination()
    copied = spark_rows(spark.read.schema(FLAT_COPY).parquet(out))
    expected = t.readings.join(t.locations.withColumnRenamed("id", "location_id"), "location_id").count()
    assert len(copied) == expected
    assert len({(r["location_name"], r["reading_time"]) for r in copied}) == expected


def test_embedding_stream_embeds_each_reading_once(spark, sf0001, scratch):
    t = WeatherTables(spark, sf0001)
    pieces = _land_in_pieces(t.readings, "id", os.path.join(scratch, "pieces"), 3)
    landing = os.path.join(scratch, "landing")
    store = vector_store(spark, sf0001, os.path.join(scratch, "store"))
    ck, work = os.path.join(scratch, "ck"), os.path.join(scratch, "work")
    _move_into(landing, pieces[:1])
    J.embedding_stream(J.read_stream(spark, landing, READINGS, 1), store, work, ck).awaitTermination()
    _move_into(landing, pieces[1:])
    J.embedding_stream(J.read_stream(spark, landing, READINGS, 1), store, work, ck).awaitTermination()
    streamed = spark_rows(store.read_appended("reading_embeddings"))
    other = vector_store(spark, sf0001, os.path.join(scratch, "store2"))
    batch = spark_rows(backfill_embeddings(t.readings, other, os.path.join(scratch, "w2")))
    assert_same_rows(streamed, batch, ["id", "weather_description"])
    again = backfill_embeddings(t.readings, store, os.path.join(scratch, "w3"))
    assert again.count() == 0
