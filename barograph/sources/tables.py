"""Read the weather tables from a folder of Parquet tables, under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from barograph.schemas import TABLE_SCHEMAS
from barograph.session import join_path, use_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with an explicit schema; nothing is inferred."""
    return spark.read.schema(schema).parquet(path)


def read_table_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the path does not exist.

    Only the not-found error is caught; any other failure propagates.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


class WeatherTables:
    """The weather tables of one folder, each read lazily with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = use_utc(spark)
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), TABLE_SCHEMAS[name])

    @property
    def poll_sites(self) -> DataFrame:
        return self.read("poll_sites")

    @property
    def payloads(self) -> DataFrame:
        return self.read("payloads")

    @property
    def locations(self) -> DataFrame:
        return self.read("locations")

    @property
    def readings(self) -> DataFrame:
        return self.read("weather_readings")

    @property
    def legacy_readings(self) -> DataFrame:
        return self.read("legacy_readings")

    @property
    def reading_vectors(self) -> DataFrame:
        return self.read("reading_vectors")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Rows spread round-robin over at least ``min_partitions`` tasks before CPU-heavy work.

    A table stored as a few large row groups is scanned by a few tasks; the
    work that follows (parsing JSON bodies, say) would then use only those
    cores.  Sources that already arrive in enough splits, as large tables
    do, are left as they are, so no shuffle is added at scale.  So are
    streams, whose splits aren't known beforehand.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
