"""Time-series reports over stored readings: means, counts, changes, spread.

Each report groups readings by ``location_id`` (and day or week) first, so
Spark combines the big table map-side, then attaches names from the
location dimension.  Means are exact means of the stored decimals given as
doubles (see ``functions.measures.exact_mean``).  Calendar days and weeks are
UTC.  Results are keyed and unordered unless ordering is the point of the
report; sort them for display.

The ``*_SQL`` constants state the same reports in DuckDB SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.measures import exact_mean, exact_mean_of_sums, rounded_mean
from barograph.functions.time import utc_date, week_start_sunday
from barograph.operators.flatten import FLAT_ROWS_SQL, attach_location
from barograph.operators.series import previous_in_series


def _with_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", utc_date("reading_time"))


def daily_average(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean temperature per location and UTC day that holds readings."""
    daily = (
        _with_date(readings)
        .groupBy("location_id", "date")
        .agg(exact_mean("temperature_c").alias("avg_temp"))
    )
    return attach_location(daily, locations).select("location_name", "date", "avg_temp")


DAILY_AVERAGE_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, date,
       CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp
FROM flat GROUP BY location_name, date
"""


def weekly_average(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean temperature and humidity per location and Sunday-started week."""
    weekly = (
        readings.withColumn("week_start", week_start_sunday(utc_date("reading_time")))
        .groupBy("location_id", "week_start")
        .agg(
            exact_mean("temperature_c").alias("avg_temp"),
            exact_mean("humidity_percent").alias("avg_humidity"),
        )
    )
    return attach_location(weekly, locations).select(
        "location_name", "week_start", "avg_temp", "avg_humidity"
    )


WEEKLY_AVERAGE_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp,
       CAST(sum(humidity_percent) AS DOUBLE) / nullif(count(humidity_percent), 0) AS avg_humidity
FROM flat GROUP BY 1, 2
"""


def daily_counts(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows per location and UTC day, null measurements included."""
    daily = (
        _with_date(readings)
        .groupBy("location_id", "date")
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )
    return attach_location(daily, locations).select("location_name", "date", "reading_count")


DAILY_COUNTS_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, date, count(*) AS reading_count FROM flat GROUP BY 1, 2
"""


def country_summary(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country: cities with readings and the mean over all their readings.

    The mean is over readings, not over city means: per-location sums and
    counts are added up.  A null country is a group of its own.
    """
    per_location = readings.groupBy("location_id").agg(
        F.sum("temperature_c").alias("temp_sum"),
        F.count("temperature_c").alias("temp_count"),
    )
    return (
        attach_location(per_location, locations, "country")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("num_cities"),
            exact_mean_of_sums("temp_sum", "temp_count").alias("avg_temp_across_country"),
        )
    )


COUNTRY_SUMMARY_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT country, count(DISTINCT location_name) AS num_cities,
       CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp_across_country
FROM flat GROUP BY country
"""


def volatility(readings: DataFrame, locations: DataFrame, min_rows: int = 5) -> DataFrame:
    """Sample deviation and mean of temperature, both to 2 places, per location.

    Only locations with at least ``min_rows`` rows (null temperatures
    counted) appear.  The deviation is null with fewer than two values.
    """
    per_location = (
        readings.groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.round(F.stddev_samp("temperature_c"), 2).alias("temp_std_dev"),
            rounded_mean("temperature_c", 2).alias("avg_temp"),
        )
        .where(F.col("rows") >= min_rows)
    )
    return attach_location(per_location, locations, "country").select(
        "location_name", "country", "temp_std_dev", "avg_temp"
    )


VOLATILITY_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
g AS (
  SELECT location_name, country, count(*) AS n_rows, count(temperature_c) AS n,
         round(stddev_samp(temperature_c), 2) AS temp_std_dev,
         CAST(sum(temperature_c) * 10 AS BIGINT) AS t
  FROM flat GROUP BY location_name, country)
SELECT location_name, country, temp_std_dev,
       CASE WHEN n > 0 THEN CAST(sign(t) * ((abs(t) * 20 + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_temp
FROM g WHERE n_rows >= 5
"""


def approx_median(readings: DataFrame, locations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median temperature per location (a stored value, rank error below 1/accuracy)."""
    per_location = readings.groupBy("location_id").agg(
        F.percentile_approx("temperature_c", 0.5, accuracy).cast("double").alias("median_temp")
    )
    return attach_location(per_location, locations).select("location_name", "median_temp")


APPROX_MEDIAN_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, CAST(quantile_disc(temperature_c, 0.5) AS DOUBLE) AS median_temp
FROM flat GROUP BY location_name
"""


def temperature_quantiles(
    readings: DataFrame, locations: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Exact minimum and maximum and approximate median temperature per location."""
    per_location = readings.groupBy("location_id").agg(
        F.min("temperature_c").cast("double").alias("min_temp"),
        F.percentile_approx("temperature_c", 0.5, accuracy).cast("double").alias("median_temp"),
        F.max("temperature_c").cast("double").alias("max_temp"),
    )
    return attach_location(per_location, locations).select(
        "location_name", "min_temp", "median_temp", "max_temp"
    )


TEMPERATURE_QUANTILES_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, CAST(min(temperature_c) AS DOUBLE) AS min_temp,
       CAST(quantile_disc(temperature_c, 0.5) AS DOUBLE) AS median_temp,
       CAST(max(temperature_c) AS DOUBLE) AS max_temp
FROM flat GROUP BY location_name
"""


def bi_measures(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean temperature per location beside the mean over all locations.

    The overall mean is a scalar subquery over the same per-location sums, so
    it is computed once and ignores any later filter on locations.
    """
    per_location = attach_location(
        readings.groupBy("location_id").agg(
            F.sum("temperature_c").alias("temp_sum"),
            F.count("temperature_c").alias("temp_count"),
            F.count(F.lit(1)).alias("reading_count"),
        ),
        locations,
    )
    overall = per_location.agg(exact_mean_of_sums("temp_sum", "temp_count")).scalar()
    return per_location.select(
        "location_name",
        F.try_divide(F.col("temp_sum").cast("double"), F.col("temp_count")).alias("avg_temperature"),
        overall.alias("avg_temperature_all"),
        "reading_count",
    ).select(
        "location_name",
        "avg_temperature",
        "avg_temperature_all",
        (F.col("avg_temperature") - F.col("avg_temperature_all")).alias("temp_vs_global_avg"),
        "reading_count",
    )


BI_MEASURES_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
allm AS (SELECT CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS m FROM flat),
per AS (
  SELECT location_name,
         CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temperature,
         count(*) AS reading_count
  FROM flat GROUP BY location_name)
SELECT location_name, avg_temperature, allm.m AS avg_temperature_all,
       avg_temperature - allm.m AS temp_vs_global_avg, reading_count
FROM per, allm
"""


def _change_from_previous_day(daily: DataFrame, series: str) -> DataFrame:
    """Add the change of ``avg_temp`` from the series' previous day with rows.

    The window runs over daily rows, one per day, so a series is at most as
    long as the number of days it spans.
    """
    w = Window.partitionBy(series).orderBy("date")
    return daily.withColumn(
        "temp_change_from_yesterday", F.col("avg_temp") - F.lag("avg_temp").over(w)
    )


def daily_change(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily mean temperature and its change from the previous day that has rows.

    Empty days are not filled: "yesterday" is the last earlier day with
    readings, however far back.
    """
    daily = (
        _with_date(readings)
        .groupBy("location_id", "date")
        .agg(exact_mean("temperature_c").alias("avg_temp"))
    )
    return _change_from_previous_day(
        attach_location(daily, locations, "country"), "location_id"
    ).select("location_name", "country", "date", "avg_temp", "temp_change_from_yesterday")


DAILY_CHANGE_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
daily AS (
  SELECT location_name, country, date,
         CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp
  FROM flat GROUP BY location_name, country, date)
SELECT location_name, country, date, avg_temp,
       avg_temp - lag(avg_temp) OVER (PARTITION BY location_name ORDER BY date) AS temp_change_from_yesterday
FROM daily
"""


def daily_change_flat(legacy_readings: DataFrame) -> DataFrame:
    """:func:`daily_change` on the old flat table: names as exact strings, no join."""
    daily = (
        _with_date(legacy_readings)
        .groupBy("location_name", "date")
        .agg(exact_mean("temperature_c").alias("avg_temp"))
    )
    return _change_from_previous_day(daily, "location_name").select(
        "location_name", "date", "avg_temp", "temp_change_from_yesterday"
    )


DAILY_CHANGE_FLAT_SQL = """
WITH daily AS (
  SELECT location_name, CAST(timezone('UTC', reading_time) AS DATE) AS date,
         CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp
  FROM legacy_readings GROUP BY 1, 2)
SELECT location_name, date, avg_temp,
       avg_temp - lag(avg_temp) OVER (PARTITION BY location_name ORDER BY date) AS temp_change_from_yesterday
FROM daily
"""


def reading_change(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Temperature change of each reading from the location's previous reading.

    The previous reading is the one just before by ``reading_time``, even if
    its temperature is null; the difference is then null.  Computed per
    (location, day) with a carry-over between days, so one busy location is
    spread over many tasks.
    """
    with_prev = previous_in_series(
        _with_date(readings).select("location_id", "reading_time", "temperature_c", "date"),
        series=["location_id"],
        order="reading_time",
        value="temperature_c",
        segment="date",
        out="previous_temperature",
    )
    return attach_location(with_prev, locations).select(
        "location_name",
        "reading_time",
        "temperature_c",
        (F.col("temperature_c") - F.col("previous_temperature")).alias(
            "temp_diff_from_previous_reading"
        ),
    )


READING_CHANGE_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, reading_time, temperature_c,
       temperature_c - lag(temperature_c) OVER (PARTITION BY location_name ORDER BY reading_time)
         AS temp_diff_from_previous_reading
FROM flat
"""


def largest_changes(readings: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest absolute reading-to-reading changes, ranked from 1.

    Null differences never rank.  Ties go to location_name, then
    reading_time, ascending.  Spark keeps a top-k per partition before the
    final merge, so no full sort happens.
    """
    diff = F.col("temp_diff_from_previous_reading")
    ranking = [F.abs(diff).desc(), F.col("location_name").asc(), F.col("reading_time").asc()]
    top = (
        reading_change(readings, locations)
        .where(diff.isNotNull())
        .orderBy(*ranking)
        .limit(k)
    )
    # The window numbers the k rows left after the limit, so one task is enough.
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).alias("rank"),
        "location_name",
        "reading_time",
        "temperature_c",
        "temp_diff_from_previous_reading",
    )


LARGEST_CHANGES_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
ch AS (
  SELECT location_name, reading_time, temperature_c,
         temperature_c - lag(temperature_c) OVER (PARTITION BY location_name ORDER BY reading_time)
           AS temp_diff_from_previous_reading
  FROM flat)
SELECT CAST(row_number() OVER (ORDER BY abs(temp_diff_from_previous_reading) DESC, location_name, reading_time) AS INTEGER) AS rank,
       location_name, reading_time, temperature_c, temp_diff_from_previous_reading
FROM ch WHERE temp_diff_from_previous_reading IS NOT NULL
ORDER BY rank LIMIT 10
"""


def arrival_latency(readings: DataFrame, locations: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per location: how long readings took from event time to arrival.

    Latency is ``fetched_at - reading_time`` in seconds; rows without an
    arrival time are skipped.  ``late_readings`` counts latencies above
    ``late_after_s``; ``early_readings`` counts arrivals before the event,
    a sign of a time-zone error.
    """
    micros = F.unix_micros("fetched_at") - F.unix_micros("reading_time")
    per_location = (
        readings.where(F.col("fetched_at").isNotNull())
        .withColumn("latency_us", micros)
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.sum(F.col("latency_us").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / 1_000_000.0).alias(
                "mean_latency_s"
            ),
            (F.max("latency_us") / 1_000_000.0).alias("max_latency_s"),
            F.count_if(F.col("latency_us") > int(late_after_s * 1_000_000)).alias("late_readings"),
            F.count_if(F.col("latency_us") < 0).alias("early_readings"),
        )
    )
    return attach_location(per_location, locations).select(
        "location_name", "readings", "mean_latency_s", "max_latency_s", "late_readings", "early_readings"
    )


ARRIVAL_LATENCY_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
lat AS (SELECT location_name, epoch_us(fetched_at) - epoch_us(reading_time) AS us
        FROM flat WHERE fetched_at IS NOT NULL)
SELECT location_name, count(*) AS readings,
       CAST(sum(us) AS DOUBLE) / count(*) / 1000000.0 AS mean_latency_s,
       max(us) / 1000000.0 AS max_latency_s,
       count(*) FILTER (WHERE us > 3600000000) AS late_readings,
       count(*) FILTER (WHERE us < 0) AS early_readings
FROM lat GROUP BY location_name
"""


def missed_runs(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location and UTC day, the clock hours that hold no reading.

    Every day from a location's first reading day to its last gets a row,
    empty days included (24 missed hours).  Readings are first reduced to
    one row per (location, day, hour), so the calendar is built from small
    per-location spans.
    """
    hourly = (
        _with_date(readings)
        .withColumn("hour", F.hour("reading_time"))
        .groupBy("location_id", "date", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = hourly.groupBy("location_id", "date").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).cast("int").alias("hours_seen")
    )
    calendar = (
        daily.groupBy("location_id")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
        .select("location_id", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    )
    filled = calendar.join(daily, ["location_id", "date"], "left").select(
        "location_id",
        "date",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("hours_seen", F.lit(0)).alias("hours_seen"),
    )
    return attach_location(filled, locations).select(
        "location_name",
        "date",
        "readings",
        "hours_seen",
        (F.lit(24) - F.col("hours_seen")).alias("missed_hours"),
    )


MISSED_RUNS_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
daily AS (
  SELECT location_name, date, count(*) AS readings,
         CAST(count(DISTINCT hour(timezone('UTC', reading_time))) AS INTEGER) AS hours_seen
  FROM flat GROUP BY 1, 2),
span AS (SELECT location_name, min(date) AS d0, max(date) AS d1 FROM daily GROUP BY 1),
cal AS (SELECT location_name, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT c.location_name, c.date, coalesce(d.readings, 0) AS readings,
       coalesce(d.hours_seen, 0) AS hours_seen, 24 - coalesce(d.hours_seen, 0) AS missed_hours
FROM cal c LEFT JOIN daily d ON c.location_name = d.location_name AND c.date = d.date
"""


def daily_extremes(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location and UTC day: lowest and highest temperature and when each was first read.

    Days whose temperatures are all null give nulls.  ``min`` and ``max``
    of (temperature, time) structs are plain aggregates, combined map-side.
    """
    with_t = _with_date(readings).withColumn("neg_us", -F.unix_micros("reading_time"))
    valued = F.col("temperature_c").isNotNull()
    daily = with_t.groupBy("location_id", "date").agg(
        F.min(F.when(valued, F.struct("temperature_c", "reading_time"))).alias("lo"),
        F.max(F.when(valued, F.struct("temperature_c", "neg_us"))).alias("hi"),
    )
    return attach_location(daily, locations).select(
        "location_name",
        "date",
        F.col("lo.temperature_c").cast("double").alias("min_temp"),
        F.col("lo.reading_time").alias("min_time"),
        F.col("hi.temperature_c").cast("double").alias("max_temp"),
        F.timestamp_micros(-F.col("hi.neg_us")).alias("max_time"),
    )


DAILY_EXTREMES_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
v AS (SELECT * FROM flat WHERE temperature_c IS NOT NULL),
lo AS (SELECT location_name, date, temperature_c AS t, reading_time AS rt,
              row_number() OVER (PARTITION BY location_name, date ORDER BY temperature_c, reading_time) AS rn FROM v),
hi AS (SELECT location_name, date, temperature_c AS t, reading_time AS rt,
              row_number() OVER (PARTITION BY location_name, date ORDER BY temperature_c DESC, reading_time) AS rn FROM v),
days AS (SELECT DISTINCT location_name, date FROM flat)
SELECT d.location_name, d.date, CAST(lo.t AS DOUBLE) AS min_temp, lo.rt AS min_time,
       CAST(hi.t AS DOUBLE) AS max_temp, hi.rt AS max_time
FROM days d
LEFT JOIN lo ON lo.location_name = d.location_name AND lo.date = d.date AND lo.rn = 1
LEFT JOIN hi ON hi.location_name = d.location_name AND hi.date = d.date AND hi.rn = 1
"""


def reading_gaps(readings: DataFrame, locations: DataFrame, long_gap_s: float = 3600.0) -> DataFrame:
    """Per location: the longest time between consecutive readings and how many gaps exceed ``long_gap_s``.

    Outages that daily counts hide (a day with readings only in its first
    hour, say) show up here.  The previous reading comes from the same
    per-day split window as :func:`reading_change`.
    """
    with_prev = previous_in_series(
        _with_date(readings).select("location_id", "reading_time", "date"),
        series=["location_id"],
        order="reading_time",
        value="reading_time",
        segment="date",
        out="previous_time",
    )
    gap = F.unix_micros("reading_time") - F.unix_micros("previous_time")
    per_location = (
        with_prev.withColumn("gap_us", gap)
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.max("gap_us") / 1_000_000.0).alias("longest_gap_s"),
            F.count_if(F.col("gap_us") > int(long_gap_s * 1_000_000)).alias("long_gaps"),
            F.max("reading_time").alias("last_reading_time"),
        )
    )
    return attach_location(per_location, locations).select(
        "location_name", "readings", "longest_gap_s", "long_gaps", "last_reading_time"
    )


READING_GAPS_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
g AS (SELECT location_name, reading_time,
             epoch_us(reading_time) - epoch_us(lag(reading_time) OVER (PARTITION BY location_name ORDER BY reading_time)) AS us
      FROM flat)
SELECT location_name, count(*) AS readings, max(us) / 1000000.0 AS longest_gap_s,
       count(*) FILTER (WHERE us > 3600000000) AS long_gaps, max(reading_time) AS last_reading_time
FROM g GROUP BY location_name
"""


def hourly_profile(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean temperature and humidity per location and UTC hour of day (the daily cycle)."""
    hourly = (
        readings.withColumn("hour", F.hour("reading_time"))
        .groupBy("location_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            exact_mean("temperature_c").alias("avg_temp"),
            exact_mean("humidity_percent").alias("avg_humidity"),
        )
    )
    return attach_location(hourly, locations).select(
        "location_name", "hour", "readings", "avg_temp", "avg_humidity"
    )


HOURLY_PROFILE_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT location_name, CAST(hour(timezone('UTC', reading_time)) AS INTEGER) AS hour, count(*) AS readings,
       CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp,
       CAST(sum(humidity_percent) AS DOUBLE) / nullif(count(humidity_percent), 0) AS avg_humidity
FROM flat GROUP BY 1, 2
"""


def stale_sites(
    sites: DataFrame, readings: DataFrame, locations: DataFrame, as_of, max_age
) -> DataFrame:
    """Polled sites whose latest stored reading is older than ``max_age`` at ``as_of``, or missing.

    Sites match locations by exact name.  ``last_reading_time`` is null for a
    site never stored or without readings.  Latest times are aggregated per
    location before the join, so the readings table is reduced map-side.
    """
    latest = attach_location(
        readings.groupBy("location_id").agg(F.max("reading_time").alias("last_reading_time")),
        locations,
    ).select(F.col("location_name").alias("name"), "last_reading_time")
    cutoff = F.lit(as_of - max_age)
    return (
        sites.select("name", "country").distinct()
        .join(latest, "name", "left")
        .where(F.col("last_reading_time").isNull() | (F.col("last_reading_time") < cutoff))
        .select("name", "country", "last_reading_time")
    )


STALE_SITES_SQL = """
WITH latest AS (
  SELECT l.name, max(r.reading_time) AS last_reading_time
  FROM weather_readings r JOIN locations l ON r.location_id = l.id GROUP BY l.name),
sites AS (SELECT DISTINCT name, country FROM poll_sites
          WHERE name IS NOT NULL AND NOT regexp_full_match(name, '[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*'))
SELECT s.name, s.country, latest.last_reading_time
FROM sites s LEFT JOIN latest ON latest.name = s.name
WHERE latest.last_reading_time IS NULL OR latest.last_reading_time < TIMESTAMPTZ '2026-06-24 00:00:00+00'
"""
