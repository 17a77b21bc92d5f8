"""Exact per-city averages, as a one-pass aggregate or as a mergeable running state.

The state per city is (temperature_sum, readings): an exact decimal sum and a count.
Merging states is a sum, so any split of the readings into batches gives the same
state, and averages are never averaged. Both the groupBy and the merge plan as a
partial plus final hash aggregate, so a hot city is summed map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_six_places(temperature_sum: str = "temperature_sum", readings: str = "readings") -> Column:
    """sum / count rounded half away from zero to six decimals, as decimal(9,6).

    Integer arithmetic on hundredths: avg * 10^6 = round(cents * 10^4 / n), computed as
    (|cents| * 20000 + n) div (2n) with the sign put back, so nothing is rounded twice.
    """
    cents = f"CAST({temperature_sum} * 100 AS DECIMAL(38,0))"
    n = f"CAST({readings} AS DECIMAL(38,0))"
    q = f"((abs({cents}) * 20000 + {n}) div ({n} * 2))"
    signed = f"CASE WHEN {cents} < 0 THEN -{q} ELSE {q} END"
    return F.expr(f"CAST(CAST({signed} AS DECIMAL(20,0)) / 1000000 AS DECIMAL(9,6))")


def city_state(readings: DataFrame, city: str = "city", temperature: str = "temperature") -> DataFrame:
    """(city, temperature_sum decimal(38,2), readings) over stored two-decimal readings."""
    return readings.groupBy(F.col(city).alias("city")).agg(
        F.sum(F.col(temperature).cast("decimal(38,2)")).cast("decimal(38,2)").alias("temperature_sum"),
        F.count(F.lit(1)).alias("readings"))


def merge_states(*states: DataFrame) -> DataFrame:
    """Sum several city states into one."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("city").agg(
        F.sum("temperature_sum").cast("decimal(38,2)").alias("temperature_sum"),
        F.sum("readings").alias("readings"))


def averages_from_state(state: DataFrame) -> DataFrame:
    """(city, avg_temperature decimal(9,6)) from a city state."""
    return state.select("city", mean_six_places().alias("avg_temperature"))


def averages_and_counts(state: DataFrame) -> DataFrame:
    """(city, avg_temperature, readings) from a city state, in one projection."""
    return state.select("city", mean_six_places().alias("avg_temperature"), "readings")


def city_averages(readings: DataFrame) -> DataFrame:
    """Average stored temperature per exact city string, every row counted."""
    return averages_from_state(city_state(readings))


def stamp(metrics: DataFrame, as_of: str) -> DataFrame:
    """Add last_updated = `as_of` (one processing time for every row)."""
    return metrics.withColumn("last_updated", F.lit(as_of).cast("timestamp_ntz"))
