"""The fetch on Spark: one landing row per polled site, with outcome and attempts."""

from __future__ import annotations

import json
import os

from barograph.schemas import PAYLOADS, POLL_SITES
from barograph.sources.fetch import fetch_current_weather
from barograph.sources.poll_sites import load_poll_sites
from barograph.sources.service import FORMAT, register_weather_service


class StatusByName:
    """A transport made up for the test: the site name says how the service behaves."""

    def __init__(self):
        self.calls = {}

    def __call__(self, site):
        name = site["name"]
        self.calls[name] = self.calls.get(name, 0) + 1
        if name.startswith("slow") and (name == "slow-always" or self.calls[name] == 1):
            raise TimeoutError("made-up timeout")
        if name == "down":
            raise ConnectionError("made-up connection error")
        if name == "busy":
            return 503, "busy"
        if name == "garbled":
            return 200, "{not json"
        if name == "codeless":
            return None, "{}"
        body = {"latitude": site["lat"], "longitude": site["lon"], "current": {"time": "2026-01-01T00:00"}}
        return 200, json.dumps(body)


def test_fetch_lands_one_row_per_site(spark):
    rows = [
        ("fine", "X", 1.0, 2.0),
        ("slow-once", "X", 1.0, 2.0),
        ("slow-always", "X", 1.0, 2.0),
        ("down", None, 1.0, 2.0),
        ("busy", "X", 1.0, 2.0),
        ("garbled", "X", 1.0, 2.0),
        ("codeless", "X", 1.0, 2.0),
        ("fine", "X", 1.0, 2.0),
        (" ", "X", 1.0, 2.0),
    ]
    sites = load_poll_sites(spark.createDataFrame(rows, POLL_SITES))
    landed = fetch_current_weather(sites, StatusByName(), parallel_requests=3, pause_s=0, retry_pause_s=0)
    got = {r["site_name"]: (r["status"], r["attempts"], r["http_status"]) for r in landed.collect()}
    assert got == {
        "fine": ("ok", 1, 200),
        "slow-once": ("ok", 2, 200),
        "slow-always": ("timeout", 2, None),
        "down": ("connection_error", 1, None),
        "busy": ("http_error", 1, 503),
        "garbled": ("invalid_json", 1, 200),
        "codeless": ("ok", 1, None),
    }
    ids = [r["payload_id"] for r in landed.select("payload_id").collect()]
    assert len(set(ids)) == len(ids)
    assert landed.where("landed_at is null or fetched_at is null").count() == 0


def test_service_is_read_as_a_table_and_as_a_stream(spark, scratch):
    names = ["fine", "slow-once", "slow-always", "down", "busy", "garbled"] + [f"fine-{k}" for k in range(20)]
    sites, landing = os.path.join(scratch, "sites"), os.path.join(scratch, "landing")
    spark.createDataFrame([(n, "X", float(k), 2.0) for k, n in enumerate(names)], "name string, country string, lat double, lon double").write.parquet(sites)
    register_weather_service(spark, StatusByName())
    options = {"sites": sites, "parallel_requests": "3", "pause_s": "0", "retry_pause_s": "0"}
    once = spark.read.format(FORMAT).options(**options).load().collect()
    assert sorted(r["site_name"] for r in once) == sorted(names)
    assert {r["site_name"]: (r["status"], r["attempts"]) for r in once}["slow-once"] == ("ok", 2)

    def follow(interval_s):
        stream = spark.readStream.format(FORMAT).options(**options, interval_s=str(interval_s)).load()
        writer = stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
        writer.trigger(availableNow=True).start(landing).awaitTermination()
        return [r["payload_id"] for r in spark.read.schema(PAYLOADS).parquet(landing).collect()]

    first = follow(10**9)
    assert len(set(first)) == len(first) == len(names)
    assert sorted(follow(10**9)) == sorted(first)  # a restart within the interval requests nothing
    later = follow(5 * 10**8)  # intervals of half the length: another has begun
    assert len(set(later)) == len(later) == 2 * len(names)
