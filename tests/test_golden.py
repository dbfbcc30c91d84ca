"""Hand-checked values on a small table built here, with nulls, gaps and a null country."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from barograph.operators import analytics as A
from barograph.schemas import LOCATIONS, READINGS

T = dt.datetime
# 2026-08-01 is a Saturday.
LOCATION_ROWS = [
    (1, "Bangkok", "Thailand", Decimal("13.750000"), Decimal("100.500000")),
    (2, "Chiang Mai", "Thailand", Decimal("18.790000"), Decimal("98.980000")),
    (3, "Tokyo", "Japan", Decimal("35.680000"), Decimal("139.690000")),
    (4, "Old Town", None, Decimal("1.000000"), Decimal("2.000000")),
    (5, "Paris", "France", Decimal("48.850000"), Decimal("2.350000")),
]
READING_ROWS = [
    (1, 1, T(2026, 8, 1, 0), "28.0", 80, "5.0"),
    (2, 1, T(2026, 8, 1, 23), "30.0", 60, "4.9"),
    (3, 1, T(2026, 8, 2, 0), "35.0", 59, "20.0"),
    (4, 1, T(2026, 8, 4, 0), None, 70, "10.0"),
    (5, 1, T(2026, 8, 4, 1), "31.0", 71, "9.2"),
    (6, 2, T(2026, 8, 1, 0), "20.0", 40, "40.0"),
    (7, 3, T(2026, 8, 1, 0), "10.0", 39, "0.0"),
    (8, 3, T(2026, 8, 2, 0), "9.9", None, "19.9"),
    (9, 4, T(2026, 8, 1, 0), "-5.0", 100, "500.0"),
    (10, 99, T(2026, 8, 1, 0), "1.0", 1, "1.0"),
]


def _dec(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def golden(spark):
    locations = spark.createDataFrame(LOCATION_ROWS, LOCATIONS)
    readings = spark.createDataFrame(
        [(i, loc, t.replace(tzinfo=dt.timezone.utc), _dec(tc), h, _dec(w), t.replace(tzinfo=dt.timezone.utc))
         for i, loc, t, tc, h, w in READING_ROWS],
        READINGS,
    )
    return readings, locations


def _by(rows, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in rows}


def test_daily_change_crosses_the_gap(golden):
    rows = _by(A.daily_change(*golden).where("location_name = 'Bangkok'").collect(), "date")
    d = dt.date
    assert rows[d(2026, 8, 1)]["avg_temp"] == 29.0
    assert rows[d(2026, 8, 1)]["temp_change_from_yesterday"] is None
    assert rows[d(2026, 8, 2)]["temp_change_from_yesterday"] == pytest.approx(6.0)
    assert rows[d(2026, 8, 4)]["temp_change_from_yesterday"] == pytest.approx(-4.0)
    assert rows[d(2026, 8, 4)]["country"] == "Thailand"


def test_reading_change_takes_previous_row_even_if_null(golden):
    rows = A.reading_change(*golden).where("location_name = 'Bangkok'").orderBy("reading_time").collect()
    diffs = [r["temp_diff_from_previous_reading"] for r in rows]
    assert diffs == [None, Decimal("2.0"), Decimal("5.0"), None, None]


def test_largest_changes_skip_nulls(golden):
    rows = A.largest_changes(*golden, k=3).orderBy("rank").collect()
    assert [(r["location_name"], r["reading_time"]) for r in rows] == [
        ("Bangkok", T(2026, 8, 2, 0)),
        ("Bangkok", T(2026, 8, 1, 23)),
        ("Tokyo", T(2026, 8, 2, 0)),
    ]
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_weekly_average_weeks_start_on_sunday(golden):
    rows = _by(A.weekly_average(*golden).where("location_name = 'Bangkok'").collect(), "week_start")
    assert rows[dt.date(2026, 7, 26)]["avg_temp"] == 29.0
    assert rows[dt.date(2026, 7, 26)]["avg_humidity"] == 70.0
    assert rows[dt.date(2026, 8, 2)]["avg_temp"] == 33.0
    assert rows[dt.date(2026, 8, 2)]["avg_humidity"] == pytest.approx(200 / 3)


def test_daily_counts_include_null_rows(golden):
    rows = _by(A.daily_counts(*golden).where("location_name = 'Bangkok'").collect(), "date")
    assert {k.isoformat(): v["reading_count"] for k, v in rows.items()} == {
        "2026-08-01": 2, "2026-08-02": 1, "2026-08-04": 2,
    }


def test_country_summary_means_over_readings(golden):
    rows = _by(A.country_summary(*golden).collect(), "country")
    assert rows["Thailand"]["num_cities"] == 2
    assert rows["Thailand"]["avg_temp_across_country"] == pytest.approx(28.8)
    assert rows["Japan"]["avg_temp_across_country"] == pytest.approx(9.95)
    assert rows[None]["avg_temp_across_country"] == -5.0
    assert "France" not in rows


def test_volatility_needs_five_rows(golden):
    rows = A.volatility(*golden).collect()
    assert [(r["location_name"], r["temp_std_dev"], r["avg_temp"]) for r in rows] == [("Bangkok", 2.94, 31.0)]


def test_missed_runs_fill_empty_days(golden):
    rows = _by(A.missed_runs(*golden).where("location_name = 'Bangkok'").collect(), "date")
    assert rows[dt.date(2026, 8, 3)]["readings"] == 0
    assert rows[dt.date(2026, 8, 3)]["missed_hours"] == 24
    assert rows[dt.date(2026, 8, 1)]["hours_seen"] == 2
