"""The weather service as a Spark data source, for batch reads and for streams.

    register_weather_service(spark, HttpTransport(url))
    spark.readStream.format("current_weather").option("sites", path).load()

``sites`` names Parquet files with the columns ``name``, ``country``, ``lat`` and ``lon``.
Rows are landed responses, as the ingest reads them.  A stream requests every
site once per ``interval_s`` seconds; the interval is the stream's offset, so it is in the
checkpoint before anything is requested.  A repeated task may ask again, but its
responses have the same ``payload_id``, by which the ingest counts them once.

Options: ``parallel_requests`` tasks (8) each pause ``pause_s`` seconds (1) after a site and
``retry_pause_s`` (2) after a timeout.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.dataset
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from barograph.schemas import PAYLOADS
from barograph.session import ship_barograph
from barograph.sources.fetch import Transport, fetch_one

FORMAT = "current_weather"


@dataclass
class SitesOfTask(InputPartition):
    """Every ``step``-th site from ``first`` on, requested for one ``poll``."""

    first: int
    step: int
    poll: str


def response_id(poll: str, site: dict) -> int:
    """The same positive number whenever a site is requested for the same poll."""
    key = repr([poll, *(site.get(c) for c in ("name", "country", "lat", "lon"))])
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest()) >> 1


class _Requests:
    """What batch reads and streams share: planning the tasks of a poll and making their requests."""

    def __init__(self, options: dict[str, str], transport: Transport):
        self.sites = options["sites"]
        self.tasks = int(options.get("parallel_requests", 8))
        self.pause_s = float(options.get("pause_s", 1))
        self.retry_pause_s = float(options.get("retry_pause_s", 2))
        self.interval_s = float(options.get("interval_s", 3600))
        self.transport = transport

    def plan(self, poll: str) -> list[SitesOfTask]:
        return [SitesOfTask(k, self.tasks, poll) for k in range(self.tasks)]

    def read(self, partition: SitesOfTask) -> Iterator[tuple]:
        number = 0
        for batch in pyarrow.dataset.dataset(self.sites).to_batches():
            for site in batch.to_pylist()[(partition.first - number) % partition.step :: partition.step]:
                row = fetch_one({"payload_id": response_id(partition.poll, site), **site}, self.transport, self.retry_pause_s)
                yield tuple(row[c] for c in PAYLOADS.names)
                time.sleep(self.pause_s)
            number += batch.num_rows


class _OnePoll(_Requests, DataSourceReader):
    def partitions(self) -> list[SitesOfTask]:
        return self.plan(uuid.uuid4().hex)


class _PollPerInterval(_Requests, DataSourceStreamReader):
    def _interval(self) -> int:
        return int(time.time() // self.interval_s)

    def initialOffset(self) -> dict:
        return {"interval": self._interval() - 1}

    def latestOffset(self) -> dict:
        return {"interval": self._interval()}

    def partitions(self, start: dict, end: dict) -> list[SitesOfTask]:
        """One poll, even if several intervals went by: the service only tells the current weather."""
        return self.plan(str(end["interval"])) if end["interval"] > start["interval"] else []


def register_weather_service(spark: SparkSession, transport: Transport, name: str = FORMAT) -> None:
    """Make the service readable as the format ``name``, with requests made by ``transport``."""
    ship_barograph(spark)

    class WeatherService(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return PAYLOADS

        def reader(self, schema) -> DataSourceReader:
            return _OnePoll(self.options, transport)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _PollPerInterval(self.options, transport)

    spark.dataSource.register(WeatherService)
