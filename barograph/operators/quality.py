"""Plausibility rules and storage types for parsed records.

Validation sees the values as sent (doubles); storage then rounds them to
the stored types.  So 60.04 °C is rejected although it would round to 60.0,
and 27.95 °C is stored as 28.0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.schemas import MEASURE

# Plausible ranges of the three measurements, inclusive.
TEMPERATURE_RANGE = (-60.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)
WIND_RANGE = (0.0, 500.0)
MAX_NAME_LENGTH = 100

# Blank: empty or only white space, Unicode spaces and separators included.
BLANK_NAME = r"(?U)^[\s\x{1c}-\x{1f}]*$"

def _error(field: str, reason: str | Column, value: Column) -> Column:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return F.struct(F.lit(field).alias("field"), r.alias("reason"), value.cast("string").alias("value"))


def _outside(c: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return c.isNotNull() & ~c.between(F.lit(lo), F.lit(hi))


def validation_errors(now: dt.datetime | Column) -> Column:
    """Failed rules of a parsed record, in rule order, as (field, reason, value).

    Rules: temperature and humidity within their ranges (``out_of_range``);
    wind not below 0 (``negative``) nor above 500 (``too_high``); time not
    after ``now`` (``future``); name not blank (``blank``).  A null value
    passes its rule.  NaN is above every number, so it fails every range
    rule, and wind NaN is ``too_high``.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    t = F.col("temperature_c")
    h = F.col("humidity_percent")
    w = F.col("wind_speed_kmh")
    name = F.col("location_name")
    checks = [
        F.when(_outside(t, TEMPERATURE_RANGE), _error("temperature", "out_of_range", t)),
        F.when(_outside(h, HUMIDITY_RANGE), _error("humidity", "out_of_range", h)),
        F.when(w < F.lit(WIND_RANGE[0]), _error("wind", "negative", w)).when(
            w > F.lit(WIND_RANGE[1]), _error("wind", "too_high", w)
        ),
        F.when(F.col("reading_time") > now_col, _error("time", "future", F.col("reading_time"))),
        F.when(name.isNull() | name.rlike(BLANK_NAME), _error("name", "blank", name)),
    ]
    return F.array_compact(F.array(*checks))


def validate_records(records: DataFrame, now: dt.datetime) -> DataFrame:
    """Failing fields and reasons per record, in rule order."""
    e = validation_errors(now)
    return records.select(
        "payload_id",
        F.transform(e, lambda x: x["field"]).alias("fields"),
        F.transform(e, lambda x: x["reason"]).alias("reasons"),
    )


def valid_records(records: DataFrame, now: dt.datetime) -> DataFrame:
    """Records that break no rule, columns unchanged."""
    return records.where(F.size(validation_errors(now)) == 0)


def error_rows(records: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per failed rule: payload_id, position (1 = first), field, reason, value."""
    return records.select("payload_id", F.posexplode(validation_errors(now))).select(
        "payload_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.field").alias("field"),
        F.col("col.reason").alias("reason"),
        F.col("col.value").alias("value"),
    )


def _stored_decimal(c: Column) -> Column:
    """Round half away from zero to one place; null when NaN or 1000 or more in size."""
    return F.when(~F.isnan(c), F.round(c, 1).try_cast(MEASURE))


def _stored_int(c: Column) -> Column:
    """Round half away from zero to an integer; null when NaN or outside 32 bits."""
    return F.when(~F.isnan(c), F.round(c, 0).try_cast("int"))


def conformed_columns() -> list[Column]:
    """Stored-type values and ``fits`` of a parsed record.

    ``fits`` is false when a non-null value cannot be stored (NaN, a rounded
    magnitude of 1000 or more, humidity outside 32 bits) or the name is
    longer than 100 characters (code points).
    """
    t, h, w = F.col("temperature_c"), F.col("humidity_percent"), F.col("wind_speed_kmh")
    st, sh, sw = _stored_decimal(t), _stored_int(h), _stored_decimal(w)
    fits = (
        (t.isNull() | st.isNotNull())
        & (h.isNull() | sh.isNotNull())
        & (w.isNull() | sw.isNotNull())
        & F.coalesce(F.length("location_name") <= MAX_NAME_LENGTH, F.lit(True))
    )
    return [
        st.alias("stored_temperature_c"),
        sh.alias("stored_humidity_percent"),
        sw.alias("stored_wind_speed_kmh"),
        fits.alias("fits"),
    ]


def conform_types(records: DataFrame) -> DataFrame:
    """Values rounded to the stored types, with ``fits`` per record."""
    return records.select("payload_id", *conformed_columns()).select(
        "payload_id",
        F.col("stored_temperature_c").alias("temperature_c"),
        F.col("stored_humidity_percent").alias("humidity_percent"),
        F.col("stored_wind_speed_kmh").alias("wind_speed_kmh"),
        "fits",
    )
