"""Read stored tables from a relational store in parallel slices of a numeric column.

The bounds of the partition column are read with one aggregate query pushed
to the database; Spark then issues ``num_partitions`` range queries, one per
task, so no single connection carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barograph.schemas import LOCATIONS, READINGS


def read_store_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict | None = None,
    schema=None,
) -> DataFrame:
    """``table`` read in ``num_partitions`` slices of ``partition_column``, cast to ``schema``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_store(spark: SparkSession, url: str, num_partitions: int = 8, properties: dict | None = None):
    """(locations, weather_readings) of a relational store, both sliced by ``id``."""
    locations = read_store_table(spark, url, "locations", "id", num_partitions, properties, LOCATIONS)
    readings = read_store_table(spark, url, "weather_readings", "id", num_partitions, properties, READINGS)
    return locations, readings
