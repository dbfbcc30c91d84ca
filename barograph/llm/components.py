"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.frames import stage


def _to_least(edges: DataFrame, key: str, other: str) -> DataFrame:
    """Edges (high, low) that tie every ``other`` end of ``key``, and ``key``, to the least of them all.

    The least end is aggregated before it meets the edges, so a node with very
    many edges is never gathered in one place.
    """
    least = edges.groupBy(key).agg(F.min(other).alias("least")).withColumn("least", F.least(key, "least"))
    tied = edges.join(least, key)
    return tied.select(F.col(other).alias("high"), F.col("least").alias("low")).union(
        least.select(F.col(key).alias("high"), F.col("least").alias("low"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach, as (id, component), from links (a, b) of whole numbers.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its least one, then its smaller neighbours and itself.  This
    takes about as many rounds as the logarithm of the number of nodes.  Ids
    without a link to another aren't listed.
    """

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.filter("high > low").distinct()

    edges = stage(tidy(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        larger = tidy(both.filter("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")))
        edges = stage(tidy(_to_least(larger, "high", "low")), "links")
