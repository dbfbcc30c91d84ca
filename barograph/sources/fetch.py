"""Fetch current weather for every polled site and land the raw responses.

Requests run inside ``mapInPandas`` over ``parallel_requests`` partitions of
the site list.  Each partition works through its sites one at a time and
pauses ``pause_s`` after each, so the overall request rate is at most
``parallel_requests / pause_s``.  A timeout is retried once after
``retry_pause_s``; a connection error, an HTTP error or a body that is not
JSON skips the site at once.  Responses are returned as landing rows
(status, attempts, HTTP code, body) for the caller to write: parsing reads
the landed rows, so a recomputed parse never calls the service again.

The transport is a parameter: a callable that takes one site (a dict with
``name``, ``country``, ``lat``, ``lon`` and any extra columns) and returns
``(http_status, body_text)``, the status None if unknown, raising :class:`TimeoutError` or
:class:`ConnectionError`.  It must be picklable, since it runs on executors.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.schemas import PAYLOADS
from barograph.session import join_path, ship_barograph

# Current-conditions variables requested from the service, in UTC.
CURRENT_VARIABLES = "temperature_2m,relative_humidity_2m,wind_speed_10m"

Transport = Callable[[dict], tuple[int | None, str]]


class HttpTransport:
    """GET ``base_url`` with the site's coordinates and the current variables, in UTC."""

    def __init__(self, base_url: str, timeout_s: float = 15.0):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def __call__(self, site: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {
                "latitude": site["lat"],
                "longitude": site["lon"],
                "current": CURRENT_VARIABLES,
                "timezone": "UTC",
            }
        )
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout_s) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except TimeoutError:
            raise
        except urllib.error.URLError as err:
            if isinstance(err.reason, TimeoutError):
                raise TimeoutError(str(err)) from err
            raise ConnectionError(str(err)) from err


def fetch_one(
    site: dict,
    transport: Transport,
    retry_pause_s: float = 2.0,
    max_retries: int = 1,
    clock: Callable[[dict, int], dt.datetime] | None = None,
) -> dict:
    """One site's landing row: status, attempts, HTTP code and body.

    ``clock`` gives the time at which a site's request of that number ended.
    """

    def now() -> dt.datetime:
        return clock(site, attempts) if clock else dt.datetime.now(dt.timezone.utc)

    attempts = 0
    while True:
        attempts += 1
        try:
            code, body = transport(site)
        except TimeoutError:
            if attempts <= max_retries:
                time.sleep(retry_pause_s)
                continue
            return _landing(site, "timeout", attempts, None, None, now())
        except (ConnectionError, http.client.HTTPException):
            return _landing(site, "connection_error", attempts, None, None, now())
        if code is not None and code >= 400:
            return _landing(site, "http_error", attempts, code, body, now())
        try:
            json.loads(body)
        except (TypeError, ValueError):
            return _landing(site, "invalid_json", attempts, code, body, now())
        return _landing(site, "ok", attempts, code, body, now())


def _landing(site, status, attempts, code, body, fetched_at) -> dict:
    return {
        "payload_id": site.get("payload_id"),
        "site_name": site.get("name"),
        "country": site.get("country"),
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "status": status,
        "attempts": attempts,
        "http_status": code,
        "body": body,
    }


def number_requests(sites: DataFrame) -> DataFrame:
    """Sites with the ``payload_id`` of their landing row; numbers given before are kept.

    The numbers are hashes of the site and of a name made up for the run.
    """
    if "payload_id" in sites.columns:
        return sites
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("name", "country", "lat", "lon")]
    number = F.shiftrightunsigned(F.xxhash64(F.lit(uuid.uuid4().hex), *site), 1)
    return sites.withColumn("payload_id", number)


def land_current_weather(sites: DataFrame, transport: Transport, landing_dir: str, **limits) -> DataFrame:
    """Request every site once, write the responses as new files under ``landing_dir`` and return those.

    Reading the result again requests nothing.  ``limits`` are those of
    :func:`fetch_current_weather`.
    """
    path = join_path(landing_dir, f"responses-{uuid.uuid4().hex[:12]}")
    fetch_current_weather(sites, transport, **limits).write.parquet(path)
    return sites.sparkSession.read.schema(PAYLOADS).parquet(path)


def fetch_current_weather(
    sites: DataFrame,
    transport: Transport,
    parallel_requests: int = 8,
    pause_s: float = 1.0,
    retry_pause_s: float = 2.0,
    clock: Callable[[dict, int], dt.datetime] | None = None,
) -> DataFrame:
    """Landing rows of one request round over ``sites``, whose entries differ in name, country or place."""
    columns = PAYLOADS.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site in batch.to_dict("records"):
                rows.append(fetch_one(site, transport, retry_pause_s=retry_pause_s, clock=clock))
                if pause_s:
                    time.sleep(pause_s)
            out = pd.DataFrame(rows, columns=columns)
            out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
            out["landed_at"] = pd.to_datetime(out["landed_at"], utc=True)
            yield out

    ship_barograph(sites.sparkSession)
    return number_requests(sites).repartition(parallel_requests).mapInPandas(run, PAYLOADS)
