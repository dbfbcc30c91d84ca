"""Report entry points: each reads the tables of a folder and returns a lazy DataFrame.

Every function takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs under their declared schemas and returns the report without
running it.  The defaults of the keyword parameters are the values the
dashboard opens with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barograph.operators import analytics, audits, dashboard, yearly
from barograph.operators.flatten import flat_readings
from barograph.sources.poll_sites import load_poll_sites
from barograph.sources.tables import WeatherTables

DEFAULT_LOCATION = "Varnholt Airfield"
DEFAULT_COUNTRY = "Brisalt"
DEFAULT_SERIES_LOCATION = "Quen Sarai Harbour"
DEFAULT_ZONE = "Asia/Bangkok"


def _store(spark: SparkSession, data_dir: str):
    t = WeatherTables(spark, data_dir)
    return t.readings, t.locations


def flat_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their location's name, country and coordinates."""
    return flat_readings(*_store(spark, data_dir))


def daily_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per location and UTC day."""
    return analytics.daily_average(*_store(spark, data_dir))


def weekly_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and humidity per location and Sunday-started week."""
    return analytics.weekly_average(*_store(spark, data_dir))


def daily_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per location and UTC day."""
    return analytics.daily_counts(*_store(spark, data_dir))


def country_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with readings and mean temperature per country."""
    return analytics.country_summary(*_store(spark, data_dir))


def volatility_report(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Temperature deviation and mean of locations with at least ``min_rows`` rows."""
    return analytics.volatility(*_store(spark, data_dir), min_rows=min_rows)


def approx_median_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median temperature per location."""
    return analytics.approx_median(*_store(spark, data_dir))


def temperature_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, approximate median and maximum temperature per location."""
    return analytics.temperature_quantiles(*_store(spark, data_dir))


def bi_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location mean against the mean over all locations."""
    return analytics.bi_measures(*_store(spark, data_dir))


def daily_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature and its change from the previous day with readings."""
    return analytics.daily_change(*_store(spark, data_dir))


def daily_change_flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and change on the legacy flat table."""
    return analytics.daily_change_flat(WeatherTables(spark, data_dir).legacy_readings)


def reading_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every reading from the location's previous reading."""
    return analytics.reading_change(*_store(spark, data_dir))


def largest_changes_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest reading-to-reading temperature changes."""
    return analytics.largest_changes(*_store(spark, data_dir), k=k)


def arrival_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-arrival latency per location."""
    return analytics.arrival_latency(*_store(spark, data_dir))


def missed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours without readings per location and day, empty days included."""
    return analytics.missed_runs(*_store(spark, data_dir))


def local_time_report(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Reading times shown in a local zone."""
    return dashboard.local_time_view(*_store(spark, data_dir), zone=zone)


def reading_history_report(
    spark: SparkSession, data_dir: str, location_name: str = DEFAULT_LOCATION
) -> DataFrame:
    """One location's readings, newest first, with their position."""
    return dashboard.reading_history(*_store(spark, data_dir), location_name=location_name)


def filter_readings_report(
    spark: SparkSession,
    data_dir: str,
    location_name: str = DEFAULT_LOCATION,
    country: str | None = DEFAULT_COUNTRY,
) -> DataFrame:
    """Flat rows of one location within a country (``None``: any country)."""
    return dashboard.filter_readings(
        *_store(spark, data_dir), location_name=location_name, country=country
    )


def metric_series_report(
    spark: SparkSession, data_dir: str, location_name: str = DEFAULT_SERIES_LOCATION
) -> DataFrame:
    """Long-form measurement series of one location."""
    return dashboard.metric_series(*_store(spark, data_dir), location_name=location_name)


def filter_options_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and city choices among locations with readings."""
    return dashboard.filter_options(*_store(spark, data_dir))


def location_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest values and reading count per location."""
    return dashboard.location_snapshot(*_store(spark, data_dir))


def format_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each location's latest values."""
    return dashboard.format_measures(dashboard.location_snapshot(*_store(spark, data_dir)))


def condition_bands_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bands of every stored reading."""
    return dashboard.condition_bands(WeatherTables(spark, data_dir).readings)


def describe_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather sentence of every stored reading."""
    return dashboard.describe_readings(WeatherTables(spark, data_dir).readings)


def orphan_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose location does not exist."""
    return audits.orphan_readings(*_store(spark, data_dir))


def _audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = WeatherTables(spark, data_dir)
    return {
        "locations": t.locations,
        "weather_readings": t.readings,
        "legacy_readings": t.legacy_readings,
    }


def null_key_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the required columns of the three stored tables."""
    return audits.null_key_audit(_audited_tables(spark, data_dir))


def duplicate_key_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of every unique key of the three stored tables."""
    return audits.duplicate_key_audit(_audited_tables(spark, data_dir))


def vector_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors that similarity search cannot use."""
    t = WeatherTables(spark, data_dir)
    return audits.vector_audit(t.reading_vectors, t.readings)


def daily_extremes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per location and day, with their times."""
    return analytics.daily_extremes(*_store(spark, data_dir))


def reading_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest gaps between consecutive readings per location."""
    return analytics.reading_gaps(*_store(spark, data_dir))


# Freshness check defaults: a site is stale when its latest reading is more
# than a week older than the end of the reading window.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_MAX_AGE = dt.timedelta(days=7)


def hourly_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and humidity per location and UTC hour of day."""
    return analytics.hourly_profile(*_store(spark, data_dir))


def stale_sites_report(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_age: dt.timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """Polled sites that stopped reporting: no reading within ``max_age`` before ``as_of``."""
    t = WeatherTables(spark, data_dir)
    return analytics.stale_sites(load_poll_sites(t.poll_sites), t.readings, t.locations, as_of, max_age)


def year_over_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperature beside that of the same month a year earlier."""
    t = WeatherTables(spark, data_dir)
    return yearly.year_over_year(t.legacy_readings, t.readings, t.locations)
