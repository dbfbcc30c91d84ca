"""Reading text tables, mapping them through Python in small batches, and staging results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barograph.session import new_run_dir, ship_barograph
from barograph.sources.tables import table_path

BATCH_ROWS = 256


def read_text_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def first_of_each_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per doc_id, the one with the least text; rows without an id all stay.

    Only ids are shuffled, and the rows of repeated ones.
    """
    repeated = stage(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    more = docs.join(repeated, "doc_id", "left_semi").select(F.struct("*").alias("doc"), place.alias("place"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(more.filter("place = 1").select("doc.*").select(docs.columns))


def map_batches(
    df: DataFrame,
    make: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
    schema: pa.Schema,
) -> DataFrame:
    """Map ``df`` through Python in batches of at most ``BATCH_ROWS`` rows.

    ``make`` runs once per task and returns the function that turns the
    columns of one batch (lists by name) into the columns of the output.
    """
    ship_barograph(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                out = fn(batch.slice(start, BATCH_ROWS).to_pydict())
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    repeating the work, and several readers share one computation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
