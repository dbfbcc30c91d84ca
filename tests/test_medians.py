"""Medians from kept sketches: rank error, increments and corrected months."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from barograph.operators.flatten import flat_readings
from barograph.plans import medians as MD
from barograph.sources.tables import WeatherTables


def assert_medians(found, readings, locations):
    """Every location and month has its median, with a rank at most 1 % from the middle."""
    groups = defaultdict(list)
    for r in flat_readings(readings, locations).collect():
        if r["temperature_c"] is not None:
            groups[r["location_name"], r["reading_time"].strftime("%Y-%m")].append(float(r["temperature_c"]))
    rows = {(r["location_name"], r["month"].strftime("%Y-%m")): r for r in found.collect()}
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n, median = len(values), rows[key]["median_temp"]
        assert rows[key]["readings"] == n and median in values
        assert bisect_left(values, median) <= 0.51 * n and bisect_right(values, median) >= 0.49 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_medians_by_month(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = WeatherTables(spark, data_dir)
    assert_medians(MD.monthly_medians_report(spark, data_dir), t.readings, t.locations)
