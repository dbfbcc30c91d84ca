"""Per-series window operators that stay parallel when one series is huge.

A window partitioned by location alone sends every reading of a location to
one task, and one busy site can hold a large share of all readings.  These
operators split each series into segments (UTC days, say) that are ordered
like the series itself.  Row-level windows run per (series, segment), whose
size is bounded by how often a site reports rather than by table size.  Only
one small row per segment crosses segment borders: a window over segments,
whose length per series is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(col: str, descending: bool) -> Column:
    return F.col(col).desc() if descending else F.col(col).asc()


def previous_in_series(
    df: DataFrame,
    series: list[str],
    order: str,
    value: str,
    segment: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row in its series.

    Rows are ordered by ``order`` (unique and non-null within a series);
    ``segment`` must not decrease along that order.  The previous row may lie
    in an earlier segment, however far back.  Its value is taken even when it
    is null.  The first row of a series gets null.
    """
    in_segment = Window.partitionBy(*series, segment).orderBy(order)
    local = df.withColumn("_prev_local", F.lag(value).over(in_segment)).withColumn(
        "_first_local", F.lag(order).over(in_segment).isNull()
    )
    along_series = Window.partitionBy(*series).orderBy(segment)
    segment_ends = (
        df.groupBy(*series, segment)
        .agg(F.max_by(F.col(value), F.col(order)).alias("_segment_last"))
        .withColumn("_prev_segment_last", F.lag("_segment_last").over(along_series))
        .drop("_segment_last")
    )
    return (
        local.join(segment_ends, [*series, segment], "inner")
        .withColumn(
            out,
            F.when(F.col("_first_local"), F.col("_prev_segment_last")).otherwise(
                F.col("_prev_local")
            ),
        )
        .drop("_prev_local", "_first_local", "_prev_segment_last")
    )


def position_in_series(
    df: DataFrame,
    series: list[str],
    order: str,
    segment: str,
    out: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``out``: 1-based position of each row in its series along ``order``.

    Equal to ``row_number()`` over the whole series, computed as the row's
    number within its segment plus the row count of all segments before it.
    """
    in_segment = Window.partitionBy(*series, segment).orderBy(_ordered(order, descending))
    local = df.withColumn("_pos_local", F.row_number().over(in_segment))
    before = (
        Window.partitionBy(*series)
        .orderBy(_ordered(segment, descending))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*series, segment)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    return (
        local.join(offsets, [*series, segment], "inner")
        .withColumn(out, (F.col("_offset") + F.col("_pos_local")).cast("bigint"))
        .drop("_pos_local", "_offset")
    )
