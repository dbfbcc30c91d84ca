"""Embedding backfill and similarity search entry points."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType, TimestampType

from barograph.functions.bands import weather_sentence
from barograph.operators import embeddings as E
from barograph.operators import ivf as IVF
from barograph.operators import similarity as S
from barograph.operators.bitmaps import ID_BITMAPS, id_bitmaps
from barograph.plans.ingest import stage
from barograph.plans.reports import DEFAULT_LOCATION, DEFAULT_SERIES_LOCATION
from barograph.session import checkpoint_root, is_written, join_path, new_run_dir
from barograph.sources.tables import WeatherTables, table_path
from barograph.store import TableStore

# Vectors embedded later than this join lists trained on the earlier ones.
DEFAULT_TRAINING_CUT = dt.datetime(2026, 7, 6, tzinfo=dt.timezone.utc)

# Vectors written by the backfill: one row per reading, with its sentence.
READING_EMBEDDINGS = StructType(
    [
        StructField("id", LongType()),
        StructField("weather_description", StringType()),
        StructField("embedding", ArrayType(FloatType())),
        StructField("embedded_at", TimestampType()),
    ]
)


# Vectors that no longer describe their reading, by the time they were written.
WITHDRAWN_VECTORS = StructType([StructField("reading_id", LongType()), StructField("embedded_at", TimestampType())])
VECTOR_TABLES = {"reading_embeddings": READING_EMBEDDINGS, "withdrawn_vectors": WITHDRAWN_VECTORS}


def vector_store(spark: SparkSession, data_dir: str, root: str) -> TableStore:
    """Stored vectors of ``data_dir`` plus a table of vectors appended under ``root``."""
    return TableStore(
        spark,
        root,
        base={"reading_vectors": table_path(data_dir, "reading_vectors")},
        schemas=VECTOR_TABLES,
    )


def stored_vectors(store: TableStore) -> DataFrame:
    """Every stored vector as (reading_id, embedding, embedded_at): the original table and the appended one, without withdrawn ones."""
    columns = ["reading_id", "embedding", "embedded_at"]
    appended = store.read("reading_embeddings").withColumnRenamed("id", "reading_id").select(columns)
    written = store.read("reading_vectors").select(columns).unionByName(appended)
    return written.join(store.read("withdrawn_vectors"), ["reading_id", "embedded_at"], "left_anti").select(columns)


def pending_in_store(readings: DataFrame, store: TableStore) -> DataFrame:
    """Complete readings without a live vector in the store.

    The original vector table never changes, so its ids are saved as bitmaps once;
    from then on no vector is read to find out what is pending.
    """
    path = join_path(store.root, "embedded_ids")
    if not is_written(store.spark, path):
        embedded = store.read("reading_vectors").where(F.col("embedding").isNotNull())
        id_bitmaps(embedded.select(F.col("reading_id").alias("id"))).write.mode("append").parquet(path)
    original = store.spark.read.schema(ID_BITMAPS).parquet(path).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    appended = store.read("reading_embeddings").select(F.col("id").alias("reading_id"), "embedded_at")
    return E.pending_by_ids(readings, original, appended, store.read("withdrawn_vectors"))


def backfill_embeddings(readings: DataFrame, store: TableStore, work_dir: str, encoder=None) -> DataFrame:
    """Embed every pending reading and append it to the store; returns the appended rows.

    All rows of one run carry the same ``embedded_at``, so the rows this run
    appended are read back by that stamp.  A second run finds nothing
    pending and writes nothing.  ``work_dir`` is kept for callers that stage
    per run; the append itself needs no staging.
    """
    stamp = dt.datetime.now(dt.timezone.utc)
    pending = pending_in_store(readings, store)
    rows = E.embed_readings(pending, encoder).withColumn("embedded_at", F.lit(stamp).cast("timestamp"))
    if not pending.isEmpty():
        store.append("reading_embeddings", rows)
    appended = store.read_appended("reading_embeddings")
    return appended.where(F.col("embedded_at") == F.lit(stamp).cast("timestamp")).select(
        "id", "weather_description", "embedding"
    )


def backfill_embeddings_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Backfill the folder's pending readings into a vector table under ``store_dir``, or a new one."""
    run_dir = new_run_dir(spark, "embeddings")
    store = vector_store(spark, data_dir, store_dir or join_path(run_dir, "store"))
    return backfill_embeddings(WeatherTables(spark, data_dir).readings, store, join_path(run_dir, "work"))


def pending_embeddings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that still need a vector."""
    t = WeatherTables(spark, data_dir)
    return E.pending_embeddings(t.readings, t.reading_vectors)


def distinct_descriptions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sentences of the pending readings with their counts."""
    return E.distinct_descriptions(pending_embeddings_report(spark, data_dir))


def embed_descriptions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct pending sentence with its vector from the default encoder."""
    return E.encode_sentences(distinct_descriptions_report(spark, data_dir))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usable_in_store(spark, data_dir, None)


def _usable_in_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    """Usable vectors of the folder, with those a backfill appended under ``store_dir``."""
    t = WeatherTables(spark, data_dir)
    vectors = stored_vectors(vector_store(spark, data_dir, store_dir)) if store_dir else t.reading_vectors
    return S.usable_vectors(vectors, t.readings, t.locations)


def latest_embedded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's latest reading with a usable vector."""
    return S.latest_embedded(_usable(spark, data_dir)).select("location_name", "id", "reading_time")


def anchor_distances_report(
    spark: SparkSession, data_dir: str, location_name: str = DEFAULT_SERIES_LOCATION
) -> DataFrame:
    """Distance from one location's anchor to every other usable reading."""
    return S.anchor_distances(_usable(spark, data_dir), location_name)


def nearest_exact_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k nearest readings of every location's anchor."""
    usable = _usable(spark, data_dir)
    return S.nearest_exact(usable, S.latest_embedded(usable), k=k).drop("anchor_id")


def similar_readings_report(
    spark: SparkSession,
    data_dir: str,
    location_name: str = DEFAULT_LOCATION,
    k: int = 5,
    store_dir: str | None = None,
) -> DataFrame:
    """Readings most like one location's latest embedded reading, with their sentences.

    With the ``store_dir`` of a backfill, its vectors are searched too.
    """
    t = WeatherTables(spark, data_dir)
    usable = _usable_in_store(spark, data_dir, store_dir)
    near = S.similar_readings(usable, location_name, k=k)
    sentences = t.readings.select("id", "reading_time", weather_sentence().alias("weather_description"))
    return near.join(sentences, "id").select(
        "rank", "id", "location_name", "reading_time", "weather_description", "distance"
    )


def sentence_vectors(stored: DataFrame) -> DataFrame:
    """(weather_description, embedding) of each distinct sentence, from the stored vector of its lowest reading id.

    There are at most 80 sentences, so their ids are broadcast and the vectors aren't shuffled.
    """
    lowest = stored.groupBy("weather_description").agg(F.min("id").alias("id"))
    found = stored.join(F.broadcast(lowest), ["weather_description", "id"])
    return found.select("weather_description", "embedding").dropDuplicates(["weather_description"])


def reembed_and_search(spark: SparkSession, data_dir: str, k: int = 5, encoder=None) -> DataFrame:
    """Give every complete reading a vector of one encoder, then find the ``k`` most like each location's latest.

    The vectors go to a new table, which is all that the search reads, so none of
    an earlier encoder stays in use.  Readings with one sentence have one vector,
    so they are told apart by sentence.
    """
    t = WeatherTables(spark, data_dir)
    run_dir = new_run_dir(spark, "reembed")
    store = TableStore(spark, run_dir, schemas={"reading_embeddings": READING_EMBEDDINGS})
    complete = S.attach_location(t.readings.dropna(subset=E.MEASUREMENTS), t.locations)
    rows = E.embed_readings(complete, encoder)
    store.append("reading_embeddings", rows.withColumn("embedded_at", F.current_timestamp()))
    stored = store.read("reading_embeddings")
    sentences = stage(sentence_vectors(stored), join_path(run_dir, "sentences"))
    usable = complete.select("id", "location_name", "reading_time").join(stored.select("id", "weather_description"), "id")
    latest = F.max_by(F.struct("id", "weather_description"), F.struct("reading_time", -F.col("id")))
    anchors = usable.groupBy("location_name").agg(latest.alias("a")).select("location_name", "a.*")
    anchors = stage(anchors, join_path(run_dir, "anchors"))
    near = S.nearest_exact(usable, anchors, k, "weather_description", sentences)
    names = anchors.select(F.col("location_name").alias("anchor_location"), F.col("weather_description").alias("anchor_description"))
    described = S.lowest_ids_per_vector(stored.select("id", "weather_description"), k + 1, "weather_description").drop("vec_key")
    return near.join(names, "anchor_location").join(described, "id").select(
        "anchor_location", "rank", "anchor_id", "anchor_description", "id", "location_name", "weather_description", "distance"
    )


def train_lists(spark: SparkSession, data_dir: str, root: str, cut: dt.datetime) -> IVF.SavedLists:
    """The lists under ``root``, trained on the folder's vectors written up to ``cut`` unless they are saved already."""
    t = WeatherTables(spark, data_dir)
    lists = IVF.SavedLists(spark, root)
    early = t.reading_vectors.where(F.col("embedded_at") <= F.lit(cut))
    if not lists.trained():
        lists.train(S.usable_vectors(early, t.readings, t.locations))
    return lists


def extend_vector_lists(
    spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_TRAINING_CUT, lists_dir: str | None = None
) -> DataFrame:
    """Lists trained and saved on the vectors written up to ``cut``, with the later ones added; describes each list.

    With a ``lists_dir`` that holds lists, nothing is trained and only new vectors are added.
    """
    lists = train_lists(spark, data_dir, lists_dir or new_run_dir(spark, "lists"), cut)
    lists.add(_usable(spark, data_dir))
    return lists.sizes()


def saved_lists_dir(spark: SparkSession, data_dir: str) -> str:
    """The lasting folder for the search lists of ``data_dir``."""
    return join_path(checkpoint_root(spark), "vector-lists", hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def nearest_ivf_report(
    spark: SparkSession, data_dir: str, k: int = 5, nprobe: int = IVF.DEFAULT_PROBES, lists_dir: str | None = None
) -> DataFrame:
    """Approximate k nearest readings of every location's anchor through saved inverted lists.

    The lists lie in ``lists_dir``, or in a lasting folder of their own.  They are trained
    only if none are saved there; else new vectors are added and missing ones withdrawn.
    """
    usable = _usable(spark, data_dir)
    lists = IVF.SavedLists(spark, lists_dir or saved_lists_dir(spark, data_dir))
    lists.follow(usable)
    return lists.nearest(S.latest_embedded(usable), k, nprobe).drop("anchor_id")


def build_vector_lists_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted list of every usable reading's vector."""
    return IVF.vector_list_assignments(_usable(spark, data_dir))
