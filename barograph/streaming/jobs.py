"""Structured Streaming versions of the recurring jobs.

* :func:`ingest_stream` repeats the ingest over landed payloads.  Payloads
  are deduplicated by payload_id across micro-batches with stateful
  ``dropDuplicates`` and no watermark, because uniqueness has no time limit;
  each micro-batch then runs the batch ingest against the store, which
  holds the stored tables plus everything the stream wrote so far.  A
  retried micro-batch resumes from the decisions staged under its batch id,
  so readings, report and counts come out as if it had never stopped.
* :func:`outcome_counts_stream` keeps running counts of fetch outcomes.
* :func:`first_arrival_stream` keeps the first accepted record of each reading.
* :func:`flat_copy_stream` copies stored readings, joined to their
  locations as they are by then, to a folder of its own, each micro-batch once.
* :func:`outage_stream` keeps each site's outages up to date.
* :func:`embedding_stream` embeds complete readings as they arrive.

Each function starts a query and returns it; ``trigger`` defaults to
``availableNow``, which processes what has landed and stops, and may be any
keyword accepted by ``DataStreamWriter.trigger``.  Progress lives in
``checkpoint``, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barograph.operators.flatten import location_dimension
from barograph.operators.ingest import classify_payloads
from barograph.operators.keys import first_arrivals
from barograph.operators.outages import find_outages
from barograph.operators.sync import to_flat_copy
from barograph.plans.ingest import DEFAULT_NOW, REPORT_COLUMNS, ingest, weather_store
from barograph.plans.search import backfill_embeddings, vector_store
from barograph.schemas import FLAT_COPY, INGEST_REPORT, PAYLOADS, READINGS
from barograph.session import finished_folders, join_path, new_run_dir, partition_values, use_utc
from barograph.sources.tables import WeatherTables, table_path
from barograph.store import TableStore

FIRST_ARRIVALS = (
    StructType()
    .add("location_name", "string")
    .add("reading_time", "timestamp")
    .add("payload_id", "long")
    .add("copies", "long")
    .add("batch_id", "long")
)
OUTCOME_COUNTS = StructType().add("outcome", "string").add("records", "long")
FETCH_COUNTS = StructType().add("status", "string").add("attempts", "integer").add("records", "long")


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of Parquet files at ``path`` (a folder, or one file of a table)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a folder of their own; a retry adds another, which then counts instead."""
    folder = join_path(path, f"batch_id={batch_id}")
    attempt = max(map(int, partition_values(df.sparkSession, folder)), default=0) + 1
    df.write.parquet(join_path(folder, f"attempt={attempt}"))


def read_batches(spark: SparkSession, path: str, schema: StructType, last_only: bool = False) -> DataFrame:
    """What micro-batches wrote to ``path``, each as its last finished attempt left it, or only the last of them."""
    attempts: dict[int, tuple[int, str]] = {}
    for folder in finished_folders(spark, join_path(path, "batch_id=*", "attempt=*")):
        batch, attempt = (int(part.partition("=")[2]) for part in folder.split("/")[-2:])
        attempts[batch] = max(attempts.get(batch, (0, "")), (attempt, folder))
    if not attempts:
        return spark.createDataFrame([], schema)
    folders = [attempts[max(attempts)]] if last_only else attempts.values()
    read = spark.read.schema(schema).option("basePath", path)
    return read.parquet(*[folder for _, folder in folders]).select(schema.names)


def ingest_stream(
    payloads: DataFrame,
    store: TableStore,
    out_dir: str,
    checkpoint: str,
    now: dt.datetime = DEFAULT_NOW,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest a stream of landed payloads into ``store``.

    Per micro-batch the inserted readings go to ``out_dir/report`` and the
    outcome counts to ``out_dir/outcome_counts`` (one partition per batch;
    sum them for running totals).
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        result = ingest(batch, store, join_path(out_dir, "work", f"batch-{batch_id}"), now)
        _write_batch_partition(result.creation_report, join_path(out_dir, "report"), batch_id)
        _write_batch_partition(result.outcome_counts, join_path(out_dir, "outcome_counts"), batch_id)

    writer = (
        payloads.dropDuplicates(["payload_id"])
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every reading an ingest stream inserted, over all its micro-batches."""
    return read_batches(spark, join_path(out_dir, "report"), INGEST_REPORT).select(*REPORT_COLUMNS)


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running total per ingest outcome over all micro-batches so far."""
    counts = read_batches(spark, join_path(out_dir, "outcome_counts"), OUTCOME_COUNTS)
    return counts.groupBy("outcome").agg(F.sum("records").alias("records"))


def outcome_counts_stream(
    payloads: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of distinct payload_ids per (status, attempts), for :func:`read_outcome_counts`.

    A payload delivered again, in the same or a later micro-batch, is not
    counted again: deduplication state keeps every payload_id seen.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        _write_batch_partition(counts, out_path, batch_id)

    counts = (
        payloads.select("payload_id", "status", "attempts")
        .dropDuplicates(["payload_id"])
        .groupBy("status", "attempts")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_outcome_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts as the last micro-batch left them."""
    return read_batches(spark, out_path, FETCH_COUNTS, last_only=True)


def first_arrival_stream(
    payloads: DataFrame, out_path: str, checkpoint: str, now: dt.datetime = DEFAULT_NOW, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the first-landed accepted record of each location and reading time, for :func:`read_first_arrivals`.

    The first record of each key so far lies in the stream's state, so neither stored
    readings nor earlier micro-batches are read.  Records may come in any order:
    one that landed earlier takes the place of one that was seen earlier.
    """
    accepted = classify_payloads(payloads, now).where(F.col("stage").isNull())
    firsts = first_arrivals(accepted.select("location_name", "reading_time", "landed_at", "payload_id"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        _write_batch_partition(changed.drop("landed_at"), out_path, batch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_first_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """Winning payload and number of copies of each location and reading time, as the last micro-batch with that key left them."""
    last = F.max(F.struct("batch_id", "payload_id", "copies")).alias("last")
    changes = read_batches(spark, out_path, FIRST_ARRIVALS).groupBy("location_name", "reading_time").agg(last)
    return changes.select("location_name", "reading_time", "last.payload_id", "last.copies")


def flat_copy_stream(
    readings: DataFrame,
    read_locations: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Copy each streamed reading that has a location, flattened, to ``out_path`` exactly once.

    Unlike the mark-based sync, nothing depends on reading_time, so late
    readings are copied too.  ``read_locations`` is called for every
    micro-batch, so locations added while the stream runs are found.  A
    retried micro-batch counts in place of its first attempt (see :func:`read_batches`).
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        flat = batch.join(location_dimension(read_locations()), "location_id", "inner")
        _write_batch_partition(to_flat_copy(flat), out_path, batch_id)

    writer = readings.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def embedding_stream(
    readings: DataFrame,
    store: TableStore,
    work_dir: str,
    checkpoint: str,
    encoder=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Embed streamed readings that are complete and have no stored vector yet.

    Each micro-batch checks the store (the stored vectors plus those the
    stream appended), so a retried batch embeds no reading twice.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        work = join_path(work_dir, f"batch-{batch_id}-{os.urandom(4).hex()}")
        backfill_embeddings(batch, store, work, encoder)

    writer = readings.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


FETCHES = (
    StructType()
    .add("payload_id", "long")
    .add("site_name", "string")
    .add("fetched_at", "timestamp")
    .add("status", "string")
    .add("batch_id", "long")
)
OUTAGES = (
    StructType()
    .add("first_payload_id", "long")
    .add("site_name", "string")
    .add("started_at", "timestamp")
    .add("last_failed_at", "timestamp")
    .add("failures", "long")
    .add("timeouts", "long")
    .add("recovered_at", "timestamp")
    .add("batch_id", "long")
)


def outage_stream(payloads: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow landed payloads and keep every site's outages up to date under ``out_dir``.

    Each micro-batch stores its fetches, then works out anew the outages of the sites
    in it: a late fetch may split, lengthen or join outages reported before.  A retried
    micro-batch counts in place of its first attempt in both tables.
    """
    spark, fetches_path = payloads.sparkSession, join_path(out_dir, "fetches")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, fetches_path, batch_id)
        fetches = read_batches(spark, fetches_path, FETCHES)
        sites = fetches.where(F.col("batch_id") == batch_id).select(F.struct("site_name").alias("site")).distinct()
        touched = fetches.withColumn("site", F.struct("site_name")).join(sites, "site", "left_semi").drop("site", "batch_id")
        _write_batch_partition(find_outages(touched.dropDuplicates(["payload_id"])), join_path(out_dir, "outages"), batch_id)

    writer = payloads.select("payload_id", "site_name", "fetched_at", "status").writeStream.foreachBatch(run_batch)
    return _start(writer.option("checkpointLocation", checkpoint), trigger)


def read_outages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every site's outages as the last micro-batch with fetches of that site left them."""
    written = read_batches(spark, join_path(out_dir, "outages"), OUTAGES).withColumn("site", F.struct("site_name"))
    last = written.groupBy("site").agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, ["site", "batch_id"], "left_semi").drop("site", "batch_id")


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's landed payloads through the ingest; returns every inserted reading."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-ingest")
    store = weather_store(spark, data_dir, join_path(run, "store"))
    payloads = read_stream(spark, table_path(data_dir, "payloads"), PAYLOADS, max_files_per_trigger)
    out = join_path(run, "out")
    _run_to_end(ingest_stream(payloads, store, out, join_path(run, "checkpoint")))
    return read_ingest_report(spark, out)


def stream_outcome_counts_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running fetch-outcome counts over the folder's payloads read as a stream."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-outcomes")
    payloads = read_stream(spark, table_path(data_dir, "payloads"), PAYLOADS, max_files_per_trigger)
    out = join_path(run, "counts")
    _run_to_end(outcome_counts_stream(payloads, out, join_path(run, "checkpoint")))
    return read_outcome_counts(spark, out)


def stream_first_arrivals_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the folder's landed payloads as a stream; returns the first accepted record of each location and reading time."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-arrivals")
    payloads = read_stream(spark, table_path(data_dir, "payloads"), PAYLOADS, max_files_per_trigger)
    out = join_path(run, "out")
    _run_to_end(first_arrival_stream(payloads, out, join_path(run, "checkpoint")))
    return read_first_arrivals(spark, out)


def stream_sync_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the folder's readings, flattened, as a stream."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-sync")
    readings = read_stream(spark, table_path(data_dir, "weather_readings"), READINGS, max_files_per_trigger)
    out = join_path(run, "flat")
    _run_to_end(flat_copy_stream(readings, lambda: WeatherTables(spark, data_dir).locations, out, join_path(run, "checkpoint")))
    return read_batches(spark, out, FLAT_COPY)


def stream_embeddings_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Embed the folder's readings as a stream; returns the vectors the stream appended."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-embeddings")
    store = vector_store(spark, data_dir, join_path(run, "store"))
    readings = read_stream(spark, table_path(data_dir, "weather_readings"), READINGS, max_files_per_trigger)
    _run_to_end(embedding_stream(readings, store, join_path(run, "work"), join_path(run, "checkpoint")))
    return store.read_appended("reading_embeddings").select("id", "weather_description", "embedding")


def stream_outages_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the folder's landed payloads as a stream; returns each site's outages."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-outages")
    payloads = read_stream(spark, table_path(data_dir, "payloads"), PAYLOADS, max_files_per_trigger)
    out = join_path(run, "out")
    _run_to_end(outage_stream(payloads, out, join_path(run, "checkpoint")))
    return read_outages(spark, out)
