"""Outages of polled sites: runs of failed fetches without a successful one in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.time import utc_date


def find_outages(fetches: DataFrame) -> DataFrame:
    """One row per outage from fetches (payload_id, site_name, fetched_at, status), each listed once.

    A site's fetches are ordered by fetched_at, then payload_id.  An outage is known by
    the number of successful fetches before it.  These are counted within each day, plus
    those of the days before, so a site that is polled very often is spread over its days.
    A null site_name counts as a name.
    """
    site = F.coalesce(F.concat(F.lit("="), "site_name"), F.lit(""))
    rows = fetches.select("*", site.alias("site"), utc_date("fetched_at").alias("day"), (F.col("status") == "ok").alias("ok"))
    days = rows.groupBy("site", "day").agg(F.count_if("ok").alias("n_ok"), F.min("fetched_at").alias("first_fetch"))
    by_day = Window.partitionBy("site").orderBy("day")
    carried = days.select(
        "site", "day",
        F.coalesce(F.sum("n_ok").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ok_before"),
        F.lead("first_fetch").over(by_day).alias("next_day_fetch"),
    )
    in_day = Window.partitionBy("site", "day").orderBy("fetched_at", "payload_id")
    placed = rows.withColumn("ok_today", F.count_if("ok").over(in_day)).withColumn("next_fetch", F.lead("fetched_at").over(in_day))
    failed = placed.where("not ok").join(carried, ["site", "day"]).withColumn("after_ok", F.col("ok_before") + F.col("ok_today"))
    last = F.max(F.struct("fetched_at", "payload_id", F.coalesce("next_fetch", "next_day_fetch").alias("next_fetch")))
    runs = failed.groupBy("site", "site_name", "after_ok").agg(
        F.min(F.struct("fetched_at", "payload_id")).alias("first"), last.alias("last"), F.count("*").alias("failures"), F.count_if(F.col("status") == "timeout").alias("timeouts")
    )
    return runs.select(
        F.col("first.payload_id").alias("first_payload_id"), "site_name", F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failed_at"), "failures", "timeouts", F.col("last.next_fetch").alias("recovered_at"),
    )


OUTAGES_SQL = """
WITH f AS (SELECT DISTINCT payload_id, site_name, fetched_at, status FROM payloads),
o AS (SELECT *, count(*) FILTER (WHERE status = 'ok') OVER w AS run, lead(fetched_at) OVER w AS next_fetch
      FROM f WINDOW w AS (PARTITION BY site_name ORDER BY fetched_at, payload_id))
SELECT arg_min(payload_id, (fetched_at, payload_id)) AS first_payload_id, site_name, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failures, count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       nullif(max(coalesce(next_fetch, TIMESTAMPTZ '9999-01-01 00:00:00+00')), TIMESTAMPTZ '9999-01-01 00:00:00+00') AS recovered_at
FROM o WHERE status <> 'ok' GROUP BY site_name, run
"""
