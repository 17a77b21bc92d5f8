"""Compact sets of message positions as offset ranges per (topic, partition).

The ingest job keeps the positions it has already applied as ranges. Offsets of a
partition are consecutive, so the set stays about one range per partition whatever
the volume, and checking a batch against it is a broadcast range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.config import BROADCAST_ROW_LIMIT
from meteoflux.operators.joins import join_small

PART = ["topic", "partition"]
# Consecutive offsets of a partition that one task sorts together.
OFFSETS_PER_BLOCK = 1 << 12


def to_ranges(positions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive offsets, as (topic, partition, first_offset, last_offset).
    A position that comes several times counts once.

    Runs are found in blocks of `OFFSETS_PER_BLOCK` offsets: along a run, an offset and its rank
    in the block grow together. The positions are read and shuffled once, and a hot partition
    spreads over as many tasks as it has blocks. Only the runs (few) then meet at block borders.
    """
    in_block = Window.partitionBy(*PART, "_block").orderBy("offset")
    runs = positions.select(*PART, "offset", F.expr(f"offset div {OFFSETS_PER_BLOCK}").alias("_block")) \
        .withColumn("_run", F.col("offset") - F.dense_rank().over(in_block)) \
        .groupBy(*PART, "_block", "_run").agg(F.min("offset").alias("first_offset"),
                                              F.max("offset").alias("last_offset"))
    return merge_ranges(runs.select(*PART, "first_offset", "last_offset"))


def batch_ranges(positions: DataFrame) -> DataFrame:
    """`to_ranges` of distinct positions, cheap when offsets are contiguous.

    One partial aggregate gives each partition's (min, max, count); a partition whose
    count equals its span is one range. Only positions of other partitions (found with
    a semi-join against the small span table) go through the run detection, so the
    usual batch, which covers a contiguous offset run per partition, needs no
    shuffle of its positions beyond that aggregate.
    """
    p = positions.select(*PART, "offset")
    spans = offset_spans(p)
    whole = F.col("_n") == F.col("last_offset") - F.col("first_offset") + 1
    simple = spans.where(whole).select(*PART, "first_offset", "last_offset")
    # One row per topic partition; without the broadcast, a join would gather a hot partition in a task.
    broken = F.broadcast(spans.where(~whole).select(*PART))
    return simple.unionByName(to_ranges(p.join(broken, PART, "left_semi")))


def offset_spans(positions: DataFrame) -> DataFrame:
    """Per (topic, partition): first_offset, last_offset and the number of positions `_n`
    (a partial aggregate, one row per partition)."""
    return positions.groupBy(*PART).agg(F.min("offset").alias("first_offset"),
                                        F.max("offset").alias("last_offset"),
                                        F.count(F.lit(1)).alias("_n"))



def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Union of possibly overlapping or adjacent ranges as disjoint maximal ranges."""
    w = Window.partitionBy(*PART).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_new", F.when(reach.isNull() | (F.col("first_offset") > reach + 1), 1)
                               .otherwise(0))
    grouped = marked.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*PART, "_g").agg(F.min("first_offset").alias("first_offset"),
                                            F.max("last_offset").alias("last_offset")).drop("_g")


def drop_seen(rows: DataFrame, seen: DataFrame, seen_rows: int | None = None) -> DataFrame:
    """Rows whose position lies in none of the `seen` ranges.

    `seen_rows`, when the caller knows it, is the number of ranges; the ranges are
    broadcast only up to the broadcast row limit, else the join shuffles on the
    partition key.
    """
    s = seen.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"),
                    "first_offset", "last_offset")
    cond = ((rows["topic"] == s["_t"]) & (rows["partition"] == s["_p"])
            & rows["offset"].between(s["first_offset"], s["last_offset"]))
    if seen_rows is not None:
        side = F.broadcast(s) if seen_rows <= BROADCAST_ROW_LIMIT else s
        return rows.join(side, cond, "left_anti")
    return join_small(rows, s, cond, "left_anti")
