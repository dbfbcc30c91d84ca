"""Parse landed weather-service responses into flat records, without Python UDFs.

A body is parsed once into a VARIANT.  For each field the parser tells apart
a missing key, a JSON null, a number, text and an object, because the
outcomes differ: a missing key is ``missing_field``; a null measurement is
kept; text where a number belongs, an unreadable time or a body that is not
a JSON object is ``malformed``.

The service may send a bare ``NaN`` token, which is not JSON.  Before
parsing a body that fails as it is, such tokens in value position are
rewritten to a marker string, which the parser then reads back as the number
NaN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.time import parse_utc_time
from barograph.sources.tables import spread

# Marker that stands for a bare NaN token after the rewrite.
BARE_NAN = "<bare NaN>"
# A bare NaN in value position: after ':', '[' or ',' and before ',', '}' or ']',
# outside quoted text, so that only whole strings follow it.
_BARE_NAN_TOKEN = (
    r"([:\[,]\s*)NaN(?=\s*[,}\]]"
    r'(?:[^"\\]++|"(?:[^"\\]++|\\.)*+")*+$)'
)
_JSON_SPACE = " \t\n\r"

# Response keys of the three measurements, by stored column name.
MEASUREMENT_KEYS = {
    "temperature_c": "temperature_2m",
    "humidity_percent": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
}


def parse_body(body: str | Column) -> Column:
    """The body as a VARIANT, with bare NaN tokens read as a marker; null if not JSON."""
    b = F.col(body) if isinstance(body, str) else body
    rewritten = F.when(b.contains("NaN"), F.regexp_replace(b, _BARE_NAN_TOKEN, f'$1"{BARE_NAN}"'))
    return F.coalesce(F.try_parse_json(b), F.try_parse_json(rewritten))


def field(v: Column, path: str) -> Column:
    """Sub-value at ``path`` as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def json_number(v: Column, text: Column) -> Column:
    """The number in a VARIANT value (NaN for a bare NaN), read from its JSON ``text``; null for anything else.

    Casting the text is much cheaper than casting the VARIANT, which is interpreted for each value.
    A number too large for a double has the same text as the word Infinity; unlike the word, it is also a boolean.
    """
    is_infinite = text.isin('"Infinity"', '"-Infinity"') & F.try_variant_get(v, "$", "boolean").isNotNull()
    return (
        F.when(text == F.lit(f'"{BARE_NAN}"'), F.lit(float("nan")))
        .when(is_infinite, F.btrim(text, F.lit('"')).try_cast("double"))
        .otherwise(text.try_cast("double"))
    )


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id; copies of a record are identical, so any one will do."""
    return payloads.dropDuplicates(["payload_id"])


# Sub-values pulled out of a body in one step each: a missing key gives SQL
# null, a JSON null gives a variant null.
_TOP_FIELDS = "struct<latitude variant, longitude variant, current variant>"
_CURRENT_FIELDS = (
    "struct<time variant, " + ", ".join(f"{key} variant" for key in MEASUREMENT_KEYS.values()) + ">"
)
_LANDED = ["payload_id", "site_name", "country", "fetched_at", "landed_at", "status", "attempts"]


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Every landed record with its parsed fields and its shape outcome.

    Adds ``shape``: null for a well-formed response, else ``fetch_failed``,
    ``missing_field`` or ``malformed`` (the first that applies), plus
    ``raw_time``, ``reading_time``, the coordinates and the measurements as
    doubles.  The body itself is dropped.  Each sub-value is extracted once
    (the top level, then ``current``, each as a struct of variants), and
    its kind and value are read from its JSON text.
    """
    v = parse_body("body")
    df = spread(payloads).select(
        *_LANDED,
        (F.ltrim(F.col("body"), F.lit(_JSON_SPACE)).startswith("{") & v.isNotNull()).alias("_is_object"),
        F.try_variant_get(v, "$", _TOP_FIELDS).alias("_top"),
    )
    df = df.select(
        "*", F.try_variant_get(F.col("_top.current"), "$", _CURRENT_FIELDS).alias("_cur")
    )
    current = F.col("_top.current")
    scalars = {
        "lat": F.col("_top.latitude"),
        "lon": F.col("_top.longitude"),
        "time": F.col("_cur.time"),
        **{col: F.col(f"_cur.{key}") for col, key in MEASUREMENT_KEYS.items()},
    }
    # A missing key has no text, a JSON null the text null.
    df = df.select(
        "*",
        F.when(current.isNull(), F.lit("missing"))
        .when(F.is_variant_null(current), F.lit("null"))
        .when(F.col("_cur").isNotNull(), F.lit("object"))
        .otherwise(F.lit("other"))
        .alias("_current_kind"),
        *[F.to_json(v).alias(f"_{name}_text") for name, v in scalars.items()],
    )
    df = df.select("*", *[json_number(v, F.col(f"_{name}_text")).alias(f"_{name}") for name, v in scalars.items() if name != "time"])
    is_text = (F.schema_of_variant(scalars["time"]) == "STRING") & (F.col("_time_text") != F.lit(f'"{BARE_NAN}"'))
    df = df.withColumn(
        "raw_time",
        F.when(is_text, F.try_variant_get(F.col("_cur.time"), "$", "string")),
    ).withColumn("reading_time", parse_utc_time("raw_time"))

    missing = (
        (F.col("_current_kind") == "missing")
        | F.col("_lat_text").isNull()
        | F.col("_lon_text").isNull()
        | (
            (F.col("_current_kind") == "object")
            & reduce(lambda a, b: a | b, [F.col(f"_{c}_text").isNull() for c in ("time", *MEASUREMENT_KEYS)])
        )
    )
    bad_measure = reduce(lambda a, b: a | b, [F.col(f"_{c}").isNull() & (F.col(f"_{c}_text") != "null") for c in MEASUREMENT_KEYS])
    malformed = (
        (F.col("_current_kind") != "object")
        | F.col("_lat").isNull()
        | F.col("_lon").isNull()
        | bad_measure
        | F.col("reading_time").isNull()
    )
    shape = (
        F.when(F.col("status") != "ok", F.lit("fetch_failed"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(malformed, F.lit("malformed"))
    )
    return df.select(
        *_LANDED,
        shape.alias("shape"),
        "raw_time",
        "reading_time",
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        *[F.col(f"_{c}").alias(c) for c in MEASUREMENT_KEYS],
    )


def parsed_records(inspected: DataFrame) -> DataFrame:
    """Well-formed records, flattened: name and country from the site, coordinates from the body."""
    return inspected.where(F.col("shape").isNull()).select(
        "payload_id",
        F.col("site_name").alias("location_name"),
        "country",
        "latitude",
        "longitude",
        "reading_time",
        "temperature_c",
        "humidity_percent",
        "wind_speed_kmh",
        "fetched_at",
        "landed_at",
    )


def inspect_distinct(payloads: DataFrame) -> DataFrame:
    """:func:`inspect_payloads`, then one row per payload_id.

    The parse runs before the deduplication on purpose.  The aggregate that
    deduplicates stops later filters on the outcome from being rewritten
    into the parse expressions (which would evaluate the JSON parse once for
    every use), and the shuffle carries parsed columns instead of bodies.
    """
    return distinct_payloads(inspect_payloads(payloads))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One flat record per distinct, well-formed payload."""
    return parsed_records(inspect_distinct(payloads))


def response_times(payloads: DataFrame) -> DataFrame:
    """Raw current.time text and its UTC instant, for ok records with a string time."""
    inspected = inspect_distinct(payloads)
    return inspected.where(
        (F.col("status") == "ok") & F.col("raw_time").isNotNull()
    ).select("payload_id", "raw_time", "reading_time")


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Distinct records per (status, attempts) pair, as landed."""
    return (
        distinct_payloads(payloads.select("payload_id", "status", "attempts"))
        .groupBy("status", "attempts")
        .agg(F.count(F.lit(1)).alias("records"))
    )


FETCH_OUTCOMES_SQL = """
SELECT status, attempts, count(DISTINCT payload_id) AS records FROM payloads GROUP BY status, attempts
"""
