"""Ingest: parsing, validation, conforming, first arrivals, outcomes and the writing job."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from barograph.operators import payloads as P
from barograph.operators import quality as Q
from barograph.plans import ingest as I
from barograph.schemas import PAYLOADS
from barograph.sources.fetch import fetch_one
from barograph.sources.poll_sites import LOAD_POLL_SITES_SQL, load_poll_sites
from barograph.sources.tables import WeatherTables
from tests.compare import assert_matches_sql

UTC = dt.timezone.utc
NOW = I.DEFAULT_NOW


def _utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=UTC)


def test_rerun_inserts_nothing_and_ids_are_fresh(spark, sf0001, scratch):
    store = I.weather_store(spark, sf0001, os.path.join(scratch, "store"))
    payloads = WeatherTables(spark, sf0001).payloads
    first = I.ingest(payloads, store, os.path.join(scratch, "w1"))
    n_first = first.report.count()
    assert n_first > 0
    stored = WeatherTables(spark, sf0001).readings
    appended = store.read_appended("weather_readings")
    max_stored = stored.agg(F.max("id")).first()[0]
    ids = [r.id for r in appended.select("id").collect()]
    assert len(ids) == len(set(ids)) == n_first
    assert min(ids) > max_stored
    assert appended.where(F.col("fetched_at").isNull()).count() == 0
    loc_ids = [r.id for r in store.read("locations").select("id").collect()]
    assert len(loc_ids) == len(set(loc_ids))

    second = I.ingest(payloads, store, os.path.join(scratch, "w2"))
    assert second.report.count() == 0
    assert second.new_locations.count() == 0
    counts = {r.outcome: r.records for r in second.outcome_counts.collect()}
    assert counts["inserted"] == 0


def _payload_rows(spark, bodies, status="ok"):
    t0 = dt.datetime(2026, 8, 5, tzinfo=UTC)
    rows = [
        (i + 1, name, "Thailand", t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i), status, 1, 200, body)
        for i, (name, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, PAYLOADS)


def _body(**changes):
    """A weather response made up for the test, with ``changes`` applied."""
    doc = {
        "latitude": 13.75,
        "longitude": 100.5,
        "current": {
            "time": "2026-08-04T14:15",
            "temperature_2m": 31.0,
            "relative_humidity_2m": 71,
            "wind_speed_10m": 9.2,
        },
    }
    for key, value in changes.items():
        target = doc if key in ("latitude", "longitude", "current") else doc["current"]
        if value is KeyError:
            target.pop(key)
        else:
            target[key] = value
    return json.dumps(doc)


def test_payload_shapes(spark):
    # Responses made up for the test, several deliberately broken.
    cases = [
        ("plain", _body(), None),
        ("extra key", _body(elevation=5), None),
        ("null temperature", _body(temperature_2m=None), None),
        ("no temperature", _body(temperature_2m=KeyError), "missing_field"),
        ("no time", _body(time=KeyError), "missing_field"),
        ("no latitude", _body(latitude=KeyError), "missing_field"),
        ("no current", _body(current=KeyError), "missing_field"),
        ("null current", _body(current=None), "malformed"),
        ("text temperature", _body(temperature_2m="29.2"), "malformed"),
        ("bad time", _body(time="2026-08-04 14:15"), "malformed"),
        ("fractional seconds", _body(time="2026-08-04T14:15:00.5"), "malformed"),
        ("truncated", _body()[:40], "malformed"),
        ("not an object", "[1, 2]", "malformed"),
        ("nan", _body().replace("31.0", "NaN"), None),
    ]
    df = _payload_rows(spark, [(name, body) for name, body, _ in cases])
    got = {r.site_name: r.shape for r in P.inspect_payloads(df).collect()}
    for name, _, want in cases:
        assert got[name] == want, name
    parsed = {r.location_name: r for r in P.parse_payloads(df).collect()}
    assert parsed["plain"].reading_time == dt.datetime(2026, 8, 4, 14, 15)
    assert parsed["plain"].latitude == 13.75 and parsed["plain"].humidity_percent == 71.0
    assert parsed["null temperature"].temperature_c is None
    assert parsed["nan"].temperature_c != parsed["nan"].temperature_c


def test_each_json_value_is_read_once(spark, sf0001):
    payloads = spark.read.parquet(f"{sf0001}/payloads.parquet")
    plan = P.inspect_payloads(payloads)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("schemaOfVariant(") == 1


def test_json_values_are_read_by_compiled_code(spark, sf0001):
    payloads = spark.read.parquet(f"{sf0001}/payloads.parquet")
    plan = P.inspect_payloads(payloads)._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan


def test_numbers_too_large_for_a_double_are_not_text(spark):
    # Bodies made up for the test.
    bodies = {"large": _body().replace("31.0", "-1e999"), "word": _body(temperature_2m="-Infinity"), "time": _body().replace('"2026-08-04T14:15"', "1e999")}
    got = {r.site_name: r for r in P.inspect_payloads(_payload_rows(spark, list(bodies.items()))).collect()}
    assert (got["large"].shape, got["large"].temperature_c) == (None, float("-inf"))
    assert (got["word"].shape, got["word"].temperature_c) == ("malformed", None)
    assert (got["time"].shape, got["time"].raw_time) == ("malformed", None)


def test_bodies_with_leading_white_space_and_quoted_nan(spark):
    # Bodies made up for the test.
    quoted = _body()[:-1] + ', "note": "a [NaN] b"}'
    bare = quoted.replace('"latitude": 13.75', '"latitude": NaN')
    assert bare != quoted
    df = _payload_rows(spark, [("line break", "\n\t " + _body()), ("quoted", quoted), ("both", bare)])
    parsed = {r.location_name: r.latitude for r in P.parse_payloads(df).collect()}
    assert parsed["line break"] == parsed["quoted"] == 13.75
    assert parsed["both"] != parsed["both"]


def test_time_forms(spark):
    # Time texts made up for the test, valid and broken.
    forms = {
        "2026-08-04T14:15": dt.datetime(2026, 8, 4, 14, 15),
        "2026-08-04T14:15:30": dt.datetime(2026, 8, 4, 14, 15, 30),
        "2026-08-04T14:15Z": dt.datetime(2026, 8, 4, 14, 15),
        "2026-08-04T14:15+07:00": dt.datetime(2026, 8, 4, 7, 15),
        "2026-08-04T14:15:00-03:30": dt.datetime(2026, 8, 4, 17, 45),
        "2026-08-04T14:15:00.5": None,
        "2026-08-04 14:15": None,
        "2026-08-04T14": None,
        "": None,
        "2026-02-30T10:00": None,
        "2026-08-04T24:00": None,
        "garbage": None,
    }
    bodies = [(s, _body(time=s)) for s in forms]
    got = {r.raw_time: r.reading_time for r in P.response_times(_payload_rows(spark, bodies)).collect()}
    assert got == forms


def _records(spark, rows):
    schema = "payload_id long, location_name string, temperature_c double, humidity_percent double, wind_speed_kmh double, reading_time timestamp"
    return spark.createDataFrame(rows, schema)


def test_validation_cases(spark):
    # Parsed records made up for the test, covering every rule boundary.
    now = dt.datetime(2026, 8, 4, 12, 0, tzinfo=UTC)
    later = now + dt.timedelta(seconds=1)
    nan = float("nan")
    rows = [
        (1, "Bangkok", 31.0, 71.0, 9.2, now),
        (2, "Bangkok", 999.0, 150.0, -5.0, now),
        (3, "A", -60.0, 0.0, 0.0, now),
        (4, "A", 60.0, 100.0, 500.0, now),
        (5, "A", 60.04, -1.0, 500.1, now),
        (6, "A", None, None, None, None),
        (7, "A", 20.0, 50.0, 5.0, later),
        (8, None, 20.0, 50.0, 5.0, now),
        (9, "", 20.0, 50.0, 5.0, now),
        (10, "   ", 20.0, 50.0, 5.0, now),
        (11, "\t", 20.0, 50.0, 5.0, now),
        (12, " ", 20.0, 50.0, 5.0, now),
        (13, "A", nan, nan, nan, now),
    ]
    got = {r.payload_id: (r.fields, r.reasons) for r in Q.validate_records(_records(spark, rows), now).collect()}
    assert got[1] == ([], [])
    assert got[2] == (["temperature", "humidity", "wind"], ["out_of_range", "out_of_range", "negative"])
    assert got[3] == got[4] == got[6] == ([], [])
    assert got[5] == (["temperature", "humidity", "wind"], ["out_of_range", "out_of_range", "too_high"])
    assert got[7] == (["time"], ["future"])
    for pid in (8, 9, 10, 11, 12):
        assert got[pid] == (["name"], ["blank"]), pid
    assert got[13] == (["temperature", "humidity", "wind"], ["out_of_range", "out_of_range", "too_high"])
    errors = Q.error_rows(_records(spark, rows), now).where("payload_id in (2, 8)").collect()
    by = {(r.payload_id, r.position): r for r in errors}
    assert by[(2, 1)].field == "temperature" and by[(2, 3)].reason == "negative"
    assert by[(8, 1)].value is None


def test_conform_types(spark):
    rows = [
        (1, "A", 27.95, 70.5, 0.15, None),
        (2, "A", -27.95, 70.4, 999.94, None),
        (3, "A", 999.95, 1.0, 1.0, None),
        (4, "A", float("nan"), 1.0, 1.0, None),
        (5, "x" * 101, 1.0, 1.0, 1.0, None),
        (6, "A", None, None, None, None),
        (7, "A", 1.0, 3.0e9, 1.0, None),
    ]
    got = {r.payload_id: r for r in Q.conform_types(_records(spark, rows)).collect()}
    assert str(got[1].temperature_c) == "28.0" and got[1].humidity_percent == 71
    assert str(got[1].wind_speed_kmh) == "0.2" and got[1].fits
    assert str(got[2].temperature_c) == "-28.0" and str(got[2].wind_speed_kmh) == "999.9"
    assert got[3].temperature_c is None and not got[3].fits
    assert got[4].temperature_c is None and not got[4].fits
    assert not got[5].fits
    assert got[6].fits and got[6].temperature_c is None
    assert got[7].humidity_percent is None and not got[7].fits


class Scripted:
    def __init__(self, script):
        self.script = list(script)

    def __call__(self, site):
        step = self.script.pop(0)
        if isinstance(step, type) and issubclass(step, Exception):
            raise step("scripted")
        return step


@pytest.mark.parametrize(
    "script,status,attempts",
    [
        ([(200, "{}")], "ok", 1),
        ([TimeoutError, (200, "{}")], "ok", 2),
        ([TimeoutError, TimeoutError], "timeout", 2),
        ([ConnectionError], "connection_error", 1),
        ([(503, "busy")], "http_error", 1),
        ([(200, "{not json")], "invalid_json", 1),
    ],
)
def test_fetch_outcome_per_script(script, status, attempts):
    site = {"name": "A", "country": None, "lat": 1.0, "lon": 2.0}
    row = fetch_one(site, Scripted(script), retry_pause_s=0)
    assert (row["status"], row["attempts"]) == (status, attempts)


def test_load_poll_sites_matches_sql(spark, sf001, duck_sf001):
    df = load_poll_sites(WeatherTables(spark, sf001).poll_sites)
    assert_matches_sql(df, duck_sf001, LOAD_POLL_SITES_SQL)


def test_fetch_outcomes_matches_sql(spark, sf001, duck_sf001):
    assert_matches_sql(I.fetch_outcomes_report(spark, sf001), duck_sf001, P.FETCH_OUTCOMES_SQL)
