"""Display formatting of the serving views and the console feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_event_time(ts: Column) -> Column:
    """A timestamp_ntz as 'yyyy-MM-dd HH:mm:ss', the fraction truncated, no zone shift."""
    return F.substring(ts.cast("string"), 1, 19)


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Round to `digits` decimals, exact halves to the even neighbour, as a double.
    A decimal input is rounded exactly; the result is a display value."""
    return F.bround(x, digits).cast("double")


def thousands(n: Column) -> Column:
    """An integer count with a comma between groups of three digits."""
    return F.format_number(n, 0)


def one_decimal_celsius(x: Column) -> Column:
    return F.concat(F.format_string("%.1f", x), F.lit(" C"))


def reading_report(city: Column, temperature: Column, shown_time: Column) -> Column:
    """The console line of one reading; a missing field shows as 'None'."""
    temp_text = F.coalesce(temperature.cast("string"), F.lit("None"))
    return F.concat(F.lit("City: "), F.coalesce(city, F.lit("None")), F.lit(" | Temperature: "),
                    temp_text, F.lit(" C | Timestamp: "), shown_time)
