"""Ingest job: landed payloads into the location and reading tables, plus its reports.

The job writes in an order that keeps the store consistent if it stops at
any point:

1. classify every distinct payload once and write the result to the run's
   staging folder (the parse never runs twice, and lineage is cut);
2. decide new locations, inserted readings and their ids against the store
   as it was before the run, and stage those decisions too;
3. append new locations, then their readings, then the rejects.

A rerun over the same payloads finds every name and key stored and inserts
nothing.  A run that stopped can also be resumed with its own work folder:
it keeps the decisions staged so far, appends only what is missing, and reports
the same rows and counts as a run that never stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType, LongType

from barograph.functions.time import instant_from_micros
from barograph.operators import payloads as P
from barograph.operators import quality as Q
from barograph.operators.points import moved_points
from barograph.operators.ingest import IngestPlan, classify_payloads
from barograph.session import join_path, new_run_dir, next_attempt
from barograph.sources.fetch import Transport, land_current_weather, number_requests
from barograph.sources.tables import WeatherTables, table_path
from barograph.store import TableStore

# Default validation clock: readings after it count as "future".
DEFAULT_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

QUARANTINE = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("site_name", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("stage", StringType()),
        StructField("fields", ArrayType(StringType())),
    ]
)

REPORT_COLUMNS = [
    "location_name",
    "country",
    "reading_time",
    "temperature_c",
    "humidity_percent",
    "wind_speed_kmh",
    "fetched_at",
    "payload_id",
    "new_location",
]


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a stable, lineage-free copy.

    A copy that an earlier attempt finished is used as it is.
    """
    attempt, done = next_attempt(df.sparkSession, path)
    if not done:
        df.write.parquet(attempt)
    return df.sparkSession.read.schema(df.schema).parquet(attempt)


def weather_store(spark: SparkSession, data_dir: str, root: str) -> TableStore:
    """A store whose base tables are those of ``data_dir``; new rows go under ``root``."""
    base = {name: table_path(data_dir, name) for name in ("locations", "weather_readings")}
    return TableStore(spark, root, base=base, schemas={"quarantine": QUARANTINE})


@dataclass
class IngestResult:
    report: DataFrame
    outcome_counts: DataFrame
    rejects: DataFrame
    new_locations: DataFrame
    creation_report: DataFrame
    accepted: DataFrame
    outcomes: DataFrame


def _add_rejects(store: TableStore, rejects: DataFrame) -> None:
    """Append the rejects whose payload isn't in the quarantine yet."""
    known = store.read_appended("quarantine").select("payload_id")
    store.append("quarantine", rejects.join(known, "payload_id", "left_anti"))


def ingest(
    payloads: DataFrame,
    store: TableStore,
    work_dir: str,
    now: dt.datetime = DEFAULT_NOW,
) -> IngestResult:
    """Parse, validate and store one batch of landed payloads (see module notes).

    Call it again with the same ``work_dir`` and payloads to resume a run that
    stopped.  The payloads are parsed again then, because a stream must read each
    batch whole; the decisions stay.
    """
    _, resumed = next_attempt(store.spark, join_path(work_dir, "decisions"))
    records = join_path(work_dir, f"records-{uuid.uuid4().hex[:12]}")
    classify_payloads(payloads, now).write.parquet(records)
    classified = store.spark.read.parquet(records)
    bounds = (
        classified.where(F.col("stage").isNull())
        .agg(F.min(F.unix_micros("reading_time")), F.max(F.unix_micros("reading_time")))
        .first()
    )
    time_bounds = None
    if bounds[0] is not None:
        time_bounds = (instant_from_micros(bounds[0]), instant_from_micros(bounds[1]))
    plan = IngestPlan(classified, store.read("locations"), store.read("weather_readings"), time_bounds, store.largest_id("weather_readings"))
    # Pin each staged step into the plan, so later steps read it instead of recomputing it.
    plan.new_locations = stage(plan.new_locations, join_path(work_dir, "new_locations"))
    plan.decisions = stage(plan.decisions, join_path(work_dir, "decisions"))
    outcomes = stage(plan.outcome_counts.coalesce(1), join_path(work_dir, "outcomes"))
    inserted = stage(plan.inserted, join_path(work_dir, "inserted"))
    new_locations = plan.new_locations
    if resumed:
        new_locations = new_locations.join(store.read_appended("locations").select("id"), "id", "left_anti")
        stored = store.read_appended("weather_readings").select("id")
        missing = inserted.join(stored, "id", "left_anti")
    else:
        missing = inserted
    # Each append is skipped when empty; the checks read staged data only.
    if not new_locations.isEmpty():
        store.append("locations", new_locations)
    largest = inserted.agg(F.max("id")).first()[0]
    if largest is not None and not missing.isEmpty():
        store.reserve_ids("weather_readings", largest)
        store.append("weather_readings", missing, by_month=True)
    rejects = plan.rejects
    if not rejects.isEmpty():
        _add_rejects(store, rejects)
    return IngestResult(
        report=plan.report,
        outcome_counts=outcomes,
        rejects=rejects,
        new_locations=plan.new_locations,
        creation_report=plan.creation_report,
        accepted=plan.accepted,
        outcomes=plan.outcomes,
    )


def ingest_payloads_job(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, store_dir: str | None = None
) -> DataFrame:
    """Run the ingest over the folder's payloads against its stored tables.

    New rows go to ``store_dir``, where later runs find them, or to a fresh
    folder under the checkpoint root.  The folder's own tables are never
    modified.  Returns the inserted readings.
    """
    run_dir = new_run_dir(spark, "ingest")
    store = weather_store(spark, data_dir, store_dir or join_path(run_dir, "store"))
    result = ingest(WeatherTables(spark, data_dir).payloads, store, join_path(run_dir, "work"), now)
    return result.report


def poll_and_ingest(sites: DataFrame, transport: Transport, store: TableStore, now: dt.datetime, **limits) -> DataFrame:
    """One polling run: request every site, land the responses, ingest them into ``store`` and report each site.

    ``limits`` are the request limits of :func:`fetch_current_weather`.
    """
    run_dir = new_run_dir(store.spark, "poll")
    numbered = stage(number_requests(sites), join_path(run_dir, "sites"))
    landed = land_current_weather(numbered, transport, join_path(run_dir, "landing"), **limits)
    return poll_report(numbered, landed, ingest(landed, store, join_path(run_dir, "work"), now))


def poll_report(sites: DataFrame, landed: DataFrame, result: IngestResult) -> DataFrame:
    """What became of each site of a polling run (``sites`` has the payload_id of its landing row)."""
    requests = landed.select("payload_id", "attempts", "status")
    stored = result.report.select(
        "payload_id", "reading_time", "temperature_c", "humidity_percent", "wind_speed_kmh", "new_location"
    )
    return (
        sites.join(requests, "payload_id")
        .join(result.outcomes, "payload_id")
        .join(stored, "payload_id", "left")
        .select(
            "name", "country", "lat", "lon", "attempts", "status", "outcome", "reading_time",
            "temperature_c", "humidity_percent", "wind_speed_kmh",
            F.coalesce("new_location", F.lit(False)).alias("new_location"),
        )
    )


def quarantine_rejects_job(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Append every rejected payload, with its stage and failed fields, to a quarantine table."""
    run_dir = new_run_dir(spark, "quarantine")
    store = weather_store(spark, data_dir, join_path(run_dir, "store"))
    classified = classify_payloads(WeatherTables(spark, data_dir).payloads, now)
    _add_rejects(store, IngestPlan(classified, None, None).rejects)
    return store.read_appended("quarantine")


def _plan(spark: SparkSession, data_dir: str, now: dt.datetime) -> IngestPlan:
    t = WeatherTables(spark, data_dir)
    return IngestPlan(classify_payloads(t.payloads, now), t.locations, t.readings)


def fetch_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed records per (status, attempts)."""
    return P.fetch_outcomes(WeatherTables(spark, data_dir).payloads)


def parse_payloads_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed responses as flat records."""
    return P.parse_payloads(WeatherTables(spark, data_dir).payloads)


def moved_points_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose responses came from other points than the stored one."""
    return moved_points(parse_payloads_report(spark, data_dir), WeatherTables(spark, data_dir).locations)


def response_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ok response's time text and its UTC instant (null when unreadable)."""
    return P.response_times(WeatherTables(spark, data_dir).payloads)


def conform_types_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed values rounded to the stored types, with ``fits``."""
    return Q.conform_types(parse_payloads_report(spark, data_dir))


def validate_records_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Failing fields and reasons of every parsed record."""
    return Q.validate_records(parse_payloads_report(spark, data_dir), now)


def valid_records_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Parsed records that break no rule."""
    return Q.valid_records(parse_payloads_report(spark, data_dir), now)


def validation_errors_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One row per failed rule of every parsed record."""
    return Q.error_rows(parse_payloads_report(spark, data_dir), now)


def first_arrivals_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Winning payload and number of copies per accepted (name, time) key."""
    return _plan(spark, data_dir, now).winners.select(
        "location_name", "reading_time", "payload_id", "copies"
    )


def ingest_outcome_counts_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Records per ingest outcome, all seven outcomes listed."""
    return _plan(spark, data_dir, now).outcome_counts


def upsert_locations_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stored locations plus one new row per unknown accepted name."""
    return _plan(spark, data_dir, now).upserted_locations


def insert_new_readings_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each first-arrival key with action inserted or skipped."""
    return _plan(spark, data_dir, now).decisions.select(
        "location_name", "reading_time", "payload_id", "action"
    )


def assign_reading_ids_report(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """New ids and arrival times of the readings an ingest inserts."""
    return _plan(spark, data_dir, now).inserted.select("location_name", "reading_time", "id", "fetched_at")
