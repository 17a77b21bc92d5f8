"""The stored-table contract: types of the logs and the rules a reading must pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflux.config import MAX_CITY_LENGTH


def to_stored_types(temperature: Column) -> Column:
    """Temperature as decimal(5,2): the double's shortest decimal form rounded half away
    from zero; null for NaN, infinities and values beyond +-999.99 after rounding."""
    return temperature.try_cast("decimal(5,2)")


def rejection_reason(malformed: Column, city: Column, temperature: Column, stored: Column,
                     epoch_seconds: Column, event_ts: Column,
                     max_city_length: int = MAX_CITY_LENGTH) -> Column:
    """First reason a decoded message cannot be stored, or null when it is accepted."""
    return (F.when(malformed, "malformed")
            .when(city.isNull(), "missing_city")
            .when(F.char_length(city) > max_city_length, "city_too_long")
            .when(temperature.isNull(), "missing_temperature")
            .when(stored.isNull(), "bad_temperature")
            .when(epoch_seconds.isNull(), "missing_timestamp")
            .when(event_ts.isNull(), "bad_timestamp"))
