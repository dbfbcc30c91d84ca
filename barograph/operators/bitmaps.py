"""Sets of ids as bitmaps: 32,768 ids take one row of 4 KB."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BITMAPS = "bucket long, bits binary"


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """The set of ``id`` values as rows (bucket, bits)."""
    known = ids.where(F.col("id").isNotNull())
    return known.groupBy(F.bitmap_bucket_number("id").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))


def has_bit(bits: str, number: str) -> Column:
    """Whether the bitmap of the id's bucket holds it; false without a bitmap."""
    position = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(F.col(bits), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def mark_members(rows: DataFrame, bitmaps: DataFrame, out: str) -> DataFrame:
    """``rows`` with a boolean ``out``: whether the set holds their ``id``."""
    found = rows.withColumn("bucket", F.bitmap_bucket_number("id")).join(bitmaps, "bucket", "left")
    return found.withColumn(out, has_bit("bits", "id")).drop("bucket", "bits")
