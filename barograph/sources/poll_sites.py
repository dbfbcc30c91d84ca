"""The registry of sites to poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.quality import BLANK_NAME
from barograph.sources.tables import WeatherTables


def load_poll_sites(sites: DataFrame) -> DataFrame:
    """Distinct sites with a non-blank name, and how often each was listed.

    Blank means null, empty or only Unicode white space (tabs and no-break
    spaces included).  Names are kept exactly; entries equal in all four
    columns (nulls equal to nulls) collapse into one with ``listed`` copies.
    """
    named = sites.where(F.col("name").isNotNull() & ~F.col("name").rlike(BLANK_NAME))
    return named.groupBy("name", "country", "lat", "lon").agg(F.count(F.lit(1)).alias("listed"))


def load_poll_sites_report(spark, data_dir: str) -> DataFrame:
    """The folder's poll list, read under its declared schema and cleaned."""
    return load_poll_sites(WeatherTables(spark, data_dir).poll_sites)


LOAD_POLL_SITES_SQL = """
SELECT name, country, lat, lon, count(*) AS listed FROM poll_sites
WHERE name IS NOT NULL AND NOT regexp_full_match(name, '[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*')
GROUP BY name, country, lat, lon
"""
