"""Message payload codecs: bytes to text, text to typed fields, epoch seconds to time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflux.schemas import CORRUPT_FIELD, PAYLOAD_DDL

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Microseconds since the epoch of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.999999.
MIN_MICROS = -62135596800000000
MAX_MICROS = 253402300799999999


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Python programs print dicts with single quotes; that is not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_json(payload: Column) -> Column:
    """The payload read by Spark's permissive JSON reader with the fixed schema."""
    return F.from_json(payload, PAYLOAD_DDL, {
        **JSON_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_one_value(payload: Column) -> Column:
    """Whether nothing but white space follows the JSON object that a payload starts with.

    The reader stops after its first value. A flat object ends at its first closing brace; only
    payloads with text behind that brace are read again: as the single element of a list, and as a
    field that another one follows. Text that closes the one early is an error in the other.
    """
    def read_inside(before: str, after: str, fields: str) -> Column:
        return F.from_json(F.concat(F.lit(before), payload, F.lit(after)),
                           f"{fields}, {CORRUPT_FIELD} string",
                           {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_FIELD})

    text = F.rtrim(payload, F.lit(" \t\n\r"))
    listed = read_inside('{"list":[', "]}", "list array<struct<city:string>>")
    followed = read_inside('{"first":', ',"last":1}', "last int")
    alone = (F.size(listed["list"]) == 1) & (followed["last"] == 1) & \
        listed[CORRUPT_FIELD].isNull() & followed[CORRUPT_FIELD].isNull()
    flat = F.instr(text, "}") == F.length(text)
    return F.coalesce(F.when(flat, True).when(text.endswith("}"), alone), F.lit(False))


def payload_fields(p: Column, payload: Column) -> Column:
    """struct<city, temperature, epoch_seconds, malformed> from `read_json` output.

    Spark's permissive JSON reader keeps the fields that parse and records the raw
    text of a payload that is not one JSON object or whose field has the wrong JSON
    type. A number given as city becomes its text as the JSON reader writes it: '7'
    for 7, and Java's form for other numbers ('1.0E7' for 10000000.0). The reader does
    read a quoted "NaN" as a number and a boolean or object city as text; only those
    rare rows are read again with the type of each field.
    """
    city, temp, ts = p["city"], p["temperature"], p["timestamp"]
    typed = F.from_json(payload, "city variant, temperature variant, timestamp variant",
                        JSON_OPTIONS)

    def quoted_special(x: Column, field: str) -> Column:
        # NaN or an infinity that came from a JSON string rather than a number literal.
        special = F.isnan(x) | (F.abs(x) == float("inf"))
        return F.coalesce(F.when(special, F.schema_of_variant(typed[field]) == "STRING"),
                          F.lit(False))

    looks_structured = city.isin("true", "false") | city.startswith("{") | city.startswith("[")
    city_type = F.schema_of_variant(typed["city"])
    city_wrong_type = F.coalesce(F.when(looks_structured, (city_type == "BOOLEAN")
                                        | city_type.startswith("OBJECT")
                                        | city_type.startswith("ARRAY")), F.lit(False))

    temp_quoted, ts_quoted = quoted_special(temp, "temperature"), quoted_special(ts, "timestamp")
    valid_end = is_one_value(payload)
    malformed = (payload.isNull() | p.isNull() | p[CORRUPT_FIELD].isNotNull() | ~valid_end
                 | city_wrong_type | temp_quoted | ts_quoted)
    # A field of the wrong JSON type did not parse, so it is null; the others keep values.
    return F.struct(F.when(valid_end & ~city_wrong_type, city).alias("city"),
                    F.when(valid_end & ~temp_quoted, temp).alias("temperature"),
                    F.when(valid_end & ~ts_quoted, ts).alias("epoch_seconds"),
                    malformed.alias("malformed"))


def epoch_micros(epoch_seconds: Column) -> Column:
    """Microseconds since the epoch: the double product seconds * 1e6, truncated to zero."""
    return (epoch_seconds * F.lit(1000000.0)).try_cast("bigint")


def micros_to_ntz(micros: Column) -> Column:
    """UTC wall time `micros` after the epoch; null outside the years 1 to 9999."""
    return F.when(micros.between(MIN_MICROS, MAX_MICROS),
                  F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ)))


def event_time(epoch_seconds: Column) -> Column:
    """Event time as timestamp_ntz (UTC); null for null, NaN, infinite or out-of-range."""
    return micros_to_ntz(epoch_micros(epoch_seconds))


def default_event_time(ts: Column, as_of: str) -> Column:
    """`ts`, or the fixed report time `as_of` when `ts` is null."""
    return F.coalesce(ts, F.lit(as_of).cast("timestamp_ntz"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp_ntz wall time read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def ltz_to_utc_ntz(ts: Column) -> Column:
    """A zone-aware timestamp as its UTC wall time, whatever the session zone."""
    return micros_to_ntz(F.unix_micros(ts))


def encode_payload(city: Column, temperature: Column, ts: Column) -> Column:
    """A reading as UTF-8 JSON bytes: city, temperature and exact epoch seconds."""
    seconds = (ntz_micros(ts).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(20,6)")
    return F.to_json(F.struct(city.alias("city"), temperature.alias("temperature"),
                              seconds.alias("timestamp"))).cast("binary")
