"""Embeddings and similarity search: SQL checks, exactness of the shortcuts, recall of the lists."""

from __future__ import annotations

import collections
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from barograph.plans import search as SE
from tests.compare import  spark_rows

RANK_COLUMNS = ["anchor_location", "rank", "id", "location_name", "distance"]


def test_backfill_then_nothing_pending(spark, sf0001, scratch):
    from barograph.sources.tables import WeatherTables

    readings = WeatherTables(spark, sf0001).readings
    store = SE.vector_store(spark, sf0001, os.path.join(scratch, "store"))
    first = spark_rows(SE.backfill_embeddings(readings, store, os.path.join(scratch, "w1")))
    assert first
    assert all(len(r["embedding"]) == 384 for r in first)
    by_sentence = {}
    for r in first:
        by_sentence.setdefault(r["weather_description"], r["embedding"])
        assert r["embedding"] == by_sentence[r["weather_description"]]
    assert len(by_sentence) <= 80
    assert SE.backfill_embeddings(readings, store, os.path.join(scratch, "w2")).count() == 0
