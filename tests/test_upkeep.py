"""Corrections, merged locations, moved points, re-embedding and saved search lists."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from barograph.operators.points import moved_points
from barograph.plans import search as SE
from barograph.plans.ingest import DEFAULT_NOW, ingest_payloads_job, moved_points_report
from barograph.schemas import PARSED_RECORD
from barograph.sources.tables import WeatherTables

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_pending_check_reads_no_vector(spark, sf0001, scratch):
    store = SE.vector_store(spark, sf0001, scratch)
    t = WeatherTables(spark, sf0001)
    SE.backfill_embeddings(t.readings, store, scratch)
    plan = SE.pending_in_store(t.readings, store)._jdf.queryExecution().executedPlan().toString()
    assert "embedded_ids" in plan and "embedding:array" not in plan


def test_points_of_moved_sites(spark):
    place = (7, "A", None, 0, 0)
    locations = spark.createDataFrame([place, (8, "B", None, 0, 0)], "id long, name string, country string, latitude int, longitude int")
    locations = locations.selectExpr("id", "name", "country", *[f"cast({c} as decimal(9,6)) {c}" for c in ("latitude", "longitude")])
    at = [("A", 0.0, 0.0), ("A", 0.0, 90.0), ("A", 0.0, 90.0000001), ("A", float("nan"), 0.0), ("A", 91.0, 0.0), ("B", 0.0, 0.0), ("C", 5.0, 5.0)]
    records = spark.createDataFrame([(n, name, None, lat, lon, *[None] * 6) for n, (name, lat, lon) in enumerate(at)], PARSED_RECORD)
    row = moved_points(records, locations).collect()
    assert [tuple(r)[:4] for r in row] == [("A", 3, 2, 2)]
    assert row[0]["max_distance_km"] == pytest.approx(6371 * 3.141592653589793 / 2)


def test_moved_points_on_odd_rows(spark, odd_dir):
    assert moved_points_report(spark, odd_dir).where("moved_responses > responses or max_distance_km <= 0").count() == 0


def test_reembedded_readings_put_equal_weather_first(spark, sf0001):
    rows = SE.reembed_and_search(spark, sf0001).collect()
    assert {r["rank"] for r in rows} == {1, 2, 3, 4, 5}
    assert all((r["distance"] == 0) == (r["anchor_description"] == r["weather_description"]) for r in rows)
    assert all(r["id"] != r["anchor_id"] for r in rows)


def test_lists_without_vectors(spark, sf0001, scratch):
    before = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    assert SE.extend_vector_lists(spark, sf0001, before, scratch).count() == 0
    assert SE.nearest_ivf_report(spark, sf0001, lists_dir=scratch).count() == 0
