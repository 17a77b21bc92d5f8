"""Decode topic messages into readings, judge them against the table contract, and
reduce repeated landings of a message position to one row."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.config import FREEZE_BELOW, HEAT_ABOVE, MAX_CITY_LENGTH
from meteoflux.functions.alerts import alert_type
from meteoflux.functions.contract import rejection_reason, to_stored_types
from meteoflux.functions.payloads import decode_payload, event_time, payload_fields, read_json
from meteoflux.schemas import POSITION

# Rows that one task holds at most, about, while it looks for copies among wide rows.
ROWS_PER_TASK = 500_000


def decode_messages(messages: DataFrame, high: float = HEAT_ABOVE, low: float = FREEZE_BELOW,
                    max_city_length: int = MAX_CITY_LENGTH) -> DataFrame:
    """Every message with its decoded payload, verdict and alert label.

    Columns: topic, partition, offset, broker_time, value, payload, city, temperature,
    epoch_seconds, malformed, event_time, stored, reason, accepted, alert_type.
    Works on a batch or a streaming frame; callers select what they need and Catalyst
    prunes the rest (including unused JSON fields).
    """
    df = messages.select(*POSITION, F.col("timestamp").alias("broker_time"), "value",
                         decode_payload(F.col("value")).alias("payload"))
    # The JSON is read once into its own column; the fields are derived from it.
    df = df.withColumn("_j", read_json(F.col("payload")))
    df = df.withColumn("_p", payload_fields(F.col("_j"), F.col("payload")))
    df = df.select(*POSITION, "broker_time", "value", "payload",
                   F.col("_p.city").alias("city"), F.col("_p.temperature").alias("temperature"),
                   F.col("_p.epoch_seconds").alias("epoch_seconds"),
                   F.col("_p.malformed").alias("malformed"))
    df = df.withColumns({"event_time": event_time(F.col("epoch_seconds")),
                         "stored": to_stored_types(F.col("temperature"))})
    df = df.withColumn("reason", rejection_reason(
        F.col("malformed"), F.col("city"), F.col("temperature"), F.col("stored"),
        F.col("epoch_seconds"), F.col("event_time"), max_city_length))
    df = df.withColumn("accepted", F.col("reason").isNull())
    return df.withColumn("alert_type",
                         F.when(F.col("accepted"), alert_type(F.col("temperature"), high, low)))


def one_per_position(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Copies of a position are identical in every column (and so in anything computed
    from them), so a plain `distinct` over the projected columns keeps exactly one row
    per position. It plans as a hash aggregate with no buffer (keeping the first of
    binary or string columns would need a sort-based one). The shuffle hashes on all
    columns, which spreads a hot partition or city evenly, and the partial aggregate
    drops copies that land in the same input split before anything is shuffled.
    """
    return df.distinct()


def spread_positions(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal stored rows out by message position, to more tasks the more rows there are.

    `one_per_position` then needs no other shuffle. A task holds the distinct rows of its share only,
    so its memory depends neither on the size of the table nor on that of the input splits.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism,
                math.ceil(rows.count() / rows_per_task))
    return rows.repartition(tasks, *POSITION)


def scan_is_narrow(messages: DataFrame) -> bool:
    """Whether the input has fewer splits than the cluster has task slots.

    Planning only, nothing runs. Files of one row group cannot be split, so a few
    large files would otherwise decode in a few tasks.
    """
    spark = messages.sparkSession
    return messages.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism


def judged_positions(messages: DataFrame, columns: list[str], **kw) -> DataFrame:
    """Decoded messages, one row per position, with `columns`.

    The position dedupe needs one shuffle either way. On an input of many splits the
    messages are decoded first, so only the narrow decoded columns are shuffled; on an
    input of few splits the raw rows are shuffled first and decoded after the shuffle,
    in parallel. Copies of a position are identical, so the rows are the same.
    """
    cols = list(dict.fromkeys(POSITION + columns))
    if scan_is_narrow(messages):
        return decode_messages(distinct_raw(messages), **kw).select(*cols)
    return one_per_position(decode_messages(messages, **kw).select(*cols))


def distinct_raw(messages: DataFrame) -> DataFrame:
    """One raw row per position, with a named metric: the number of distinct positions.

    Spark moves no filter below an observed metric, so a filter on decoded columns
    (accepted rows only, say) stays after the shuffle, where the decode runs in
    parallel, instead of moving into the few scan tasks.
    """
    raw = one_per_position(messages.select(*POSITION, "timestamp", "value"))
    # A plan may hold several of these (two decoded inputs joined), so names are unique.
    name = f"distinct_positions_{uuid.uuid4().hex[:12]}"
    return raw.observe(name, F.count(F.lit(1)).alias("positions"))
