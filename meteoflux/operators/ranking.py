"""Newest-first top-k with positions, and dense positions over a sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.session import ensure_checkpoint_dir


def newest(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first `n` rows by `order`, with `position` 1..n.

    `orderBy(...).limit(n)` plans as TakeOrderedAndProject: each task keeps its own top
    n and only n rows per task reach the final merge. The position window then runs
    over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def newest_first(ts: str = "timestamp", tie: str = "id") -> list[Column]:
    return [F.col(ts).desc(), F.col(tie).desc()]


def sorted_positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Every row with `position`, its 1-based rank in `order` (keys must be unique).

    Range-partitions and sorts the rows, numbers them inside each partition, and adds
    the row count of all earlier partitions. Only the per-partition counts (one row per
    partition) are combined in one place. The numbered rows are checkpointed (written to
    the shared checkpoint folder) before they are counted: range bounds come from a
    sample, and a shuffle may be read differently by two plans, so both uses must read
    the same materialized rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumns({
        "_part": F.spark_partition_id(),
        "_local": F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * (1 << 33)),
    }).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ranged.join(F.broadcast(counts.select("_part", "_start")), "_part")
    return out.withColumn("position", (F.col("_start") + F.col("_local") + 1).cast("int")) \
        .drop("_part", "_local", "_start")
