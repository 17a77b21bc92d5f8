"""Threshold alerts. Both bounds are strict and test the unrounded temperature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflux.config import FREEZE_BELOW, FREEZE_LABEL, HEAT_ABOVE, HEAT_LABEL


def alert_type(temperature: Column, high: float = HEAT_ABOVE, low: float = FREEZE_BELOW,
               heat_label: str = HEAT_LABEL, freeze_label: str = FREEZE_LABEL) -> Column:
    """Heat label above `high`, freeze label below `low`, null for a normal reading.
    -0.0 is not below 0.0, so it is normal."""
    return (F.when(temperature > F.lit(high), F.lit(heat_label))
            .when(temperature < F.lit(low), F.lit(freeze_label)))
