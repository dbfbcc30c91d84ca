"""Keys without a database: first-wins deduplication, get-or-create and new ids.

Parquet tables have no primary keys, sequences or ``ON CONFLICT``.  These
operators give the same results as set operations: pick one winner per key
with an aggregate, find new keys with an anti-join, and number new rows
deterministically so that a retried task writes the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.schemas import COORD

# New rows are numbered range by range of their keys' hashes: the leading bits of a hash name its range.
RANGE_BITS = 16


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per (location_name, reading_time): the earliest-landed record wins.

    Ties on landed_at go to the lowest payload_id.  ``copies`` counts the
    accepted records of the key.  Both are plain aggregates, combined
    map-side, so a key repeated many times costs no more than one row per
    partition in the shuffle.
    """
    rest = [c for c in accepted.columns if c not in ("location_name", "reading_time", "landed_at", "payload_id")]
    winner = F.min(F.struct("landed_at", "payload_id", *rest))
    return (
        accepted.groupBy("location_name", "reading_time")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("copies"))
        .select("location_name", "reading_time", "w.*", "copies")
    )


def first_record_per_name(accepted: DataFrame) -> DataFrame:
    """Country and coordinates of each name's earliest-landed accepted record.

    Coordinates are rounded half away from zero to the stored 6 places.
    """
    first = F.min(F.struct("landed_at", "payload_id", "country", "latitude", "longitude"))
    return (
        accepted.groupBy("location_name")
        .agg(first.alias("f"))
        .select(
            F.col("location_name").alias("name"),
            F.col("f.country").alias("country"),
            F.round("f.latitude", 6).try_cast(COORD).alias("latitude"),
            F.round("f.longitude", 6).try_cast(COORD).alias("longitude"),
        )
    )


def max_id(table: DataFrame, column: str = "id") -> Column:
    """Largest ``column`` of ``table`` (0 for an empty table), as a scalar subquery."""
    return F.coalesce(table.agg(F.max(column)).scalar(), F.lit(0)).cast("bigint")


def assign_ids(rows: DataFrame, key: list[str], above: Column, out: str = "id", range_bits: int = RANGE_BITS) -> DataFrame:
    """Number the rows from ``above + 1`` on, without gaps, in the order of their keys' hashes.

    The hashes are cut into 65,536 ranges.  A row's number is its place within its
    range plus the number of rows in the ranges before, a prefix sum over one row
    per range.  Ids depend only on the keys, so a retried task writes the same ones,
    and a large load is spread over as many tasks as there are ranges.  ``key`` must be
    unique over ``rows``.
    """
    placed = rows.withColumn("_range", F.shiftrightunsigned(F.xxhash64(*key), 64 - range_bits))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*key))
    numbered = placed.withColumn("_place", place).join(F.broadcast(starts), "_range")
    return numbered.withColumn(out, above + F.col("_start") + F.col("_place")).drop("_range", "_start", "_place")


def new_names(names: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of ``names`` whose ``name`` no stored location has (exact bytes)."""
    return names.join(locations.select("name"), "name", "left_anti")
