"""Temperature forecasts from each place's seasons and times of day.

The temperature at a place follows a yearly and a daily wave, and the daily one
changes with the season.  Each location's waves are fitted to its own readings by
least squares, held near the waves of all locations where it has few.  Spark sums
what the fit needs, so a location takes one row however many readings it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.vectors import column_matrix

YEAR_DAYS = 365.2425
# Readings that the waves of all locations count for in each location's fit.
PRIOR_READINGS = 10.0
# Stored temperatures lie in this range.
COLDEST, WARMEST = -60.0, 60.0

FORECAST_MODEL = "location_id long, waves array<double>"


def wave_values(time: str) -> list[Column]:
    """The terms of the fit at an instant: a constant, yearly and daily waves, and daily waves that change with the season."""
    days = F.unix_micros(time) / F.lit(86_400e6)
    year, day = days * (2 * np.pi / YEAR_DAYS), days * (2 * np.pi)
    yearly, daily = [F.sin(year), F.cos(year)], [F.sin(day), F.cos(day)]
    return [F.lit(1.0), *yearly, *daily, *[y * d for y in yearly for d in daily]]


N_WAVES = 9


def _sums(rows: DataFrame) -> DataFrame:
    """Per location, the sums of all products of two terms, and of each term and the temperature."""
    terms = rows.select("location_id", F.col("temperature_c").cast("double").alias("t"), *[x.alias(f"x{k}") for k, x in enumerate(wave_values("reading_time"))])
    products = [F.sum(F.col(f"x{a}") * F.col(f"x{b}")) for a in range(N_WAVES) for b in range(a + 1)]
    targets = [F.sum(F.col(f"x{a}") * F.col("t")) for a in range(N_WAVES)]
    return terms.groupBy("location_id").agg(F.array(*products, *targets).alias("sums"))


def solve_waves(sums: np.ndarray, prior: np.ndarray | None = None) -> np.ndarray:
    """Waves that fit each row of sums; without a ``prior``, those of small size are preferred."""
    half = N_WAVES * (N_WAVES + 1) // 2
    products = np.zeros((len(sums), N_WAVES, N_WAVES))
    rows, columns = np.tril_indices(N_WAVES)
    products[:, rows, columns] = products[:, columns, rows] = sums[:, :half]
    pull = np.eye(N_WAVES) * (1e-6 if prior is None else PRIOR_READINGS)
    wanted = sums[:, half:] + (0 if prior is None else PRIOR_READINGS * prior)
    return np.linalg.solve(products + pull, wanted[:, :, None])[:, :, 0]


def learn_waves(readings: DataFrame) -> DataFrame:
    """(location_id, waves) of every location with a temperature in ``readings``."""
    sums = _sums(readings.where(F.col("temperature_c").isNotNull()))
    # One row: the sums over all locations, each weighing the same.
    means = [F.avg(F.col("sums")[k] / F.col("sums")[0]) for k in range(N_WAVES * (N_WAVES + 1) // 2 + N_WAVES)]
    overall = np.array([sums.agg(*means).first()], dtype=np.float64)
    prior = solve_waves(overall)[0] if np.isfinite(overall).all() else np.zeros(N_WAVES)

    def solve(batches):
        for batch in batches:
            waves = solve_waves(column_matrix(pa.chunked_array([batch["sums"]])), prior)
            yield pa.RecordBatch.from_pydict({"location_id": batch["location_id"], "waves": waves.tolist()})

    return sums.mapInArrow(solve, FORECAST_MODEL)


def forecast_temperature(requests: DataFrame, model: DataFrame, time: str = "reading_time") -> DataFrame:
    """``requests`` (location_id, an instant) of the locations that ``model`` knows, with ``forecast_c``."""
    value = sum((F.col("waves")[k] * x for k, x in enumerate(wave_values(time))), F.lit(0.0))
    known = requests.join(model, "location_id")
    return known.withColumn("forecast_c", F.greatest(F.lit(COLDEST), F.least(F.lit(WARMEST), value))).drop("waves")


def mean_absolute_error(forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error over the rows with a temperature, and their number."""
    error = F.abs(F.col("forecast_c") - F.col("temperature_c").cast("double"))
    return forecasts.agg(F.avg(error).alias("mean_absolute_error"), F.count(error).alias("readings"))
