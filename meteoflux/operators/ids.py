"""Log ids for appended rows, computed from the source position alone.

id = last_id + 1 + offset * PARTITION_SLOTS + partition

This is a projection: no shuffle, no window, no single numbering task. Ids are unique
per topic, grow with the offset inside a partition whatever the batching, exceed
`last_id`, and are the same on every run with the same `last_id`. Offsets or partitions
not used leave gaps. Partitions must lie in [0, PARTITION_SLOTS) and offsets below
2^47, which leaves room for far more than any topic holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_SLOTS = 1 << 16
MAX_OFFSET = (1 << 47) - 1


def position_id(partition: Column, offset: Column, last_id: int,
                slots: int = PARTITION_SLOTS) -> Column:
    ok = partition.between(0, slots - 1) & offset.between(0, MAX_OFFSET)
    value = F.lit(last_id) + 1 + offset * F.lit(slots) + partition.cast("long")
    return F.when(ok, value).otherwise(F.raise_error(F.lit("message position outside the id range")))


def assign_ids(rows: DataFrame, last_id: int, id_col: str = "id") -> DataFrame:
    """Add `id_col` to rows that carry partition and offset."""
    return rows.withColumn(id_col, position_id(F.col("partition"), F.col("offset"), last_id)
                           .cast("long"))
