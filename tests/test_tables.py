"""Migration, schema evolution and the incremental flat copy."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from barograph.store import TableStore

UTC = dt.timezone.utc


def test_store_creates_typed_empty_tables(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    assert store.read("weather_readings").count() == 0
    store.ensure("locations")
    store.ensure("locations")
    table = store.read("locations")
    assert table.count() == 0
    assert [f.name for f in table.schema.fields] == ["id", "name", "country", "latitude", "longitude"]
