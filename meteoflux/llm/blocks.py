"""Bring rows that share a bucket together, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.batches import map_batches
from meteoflux.llm.staging import staged


def in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """`rows` (with a column `bucket`) with `block` and `side`, so that every two rows of a bucket
    share exactly one block in which they are to be compared.

    A bucket of up to `most` rows is one block with side 0. A larger one is cut into parts by a
    hash of `key`, and there is a block for every two parts (sides 0 and 1, compared across) and
    for every part with itself.
    """
    large = staged(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
                   .where(F.col("rows") > most)
                   .select("bucket", F.ceil(F.col("rows") / (most / 2)).cast("int").alias("parts")),
                   "large-buckets")
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    return rows.join(large, "bucket", "left") \
        .withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", other) \
        .withColumn("block", F.xxhash64("bucket", F.least("part", "other"),
                                        F.greatest("part", "other"))) \
        .withColumn("side", (F.col("part") > F.col("other")).cast("int")) \
        .drop("parts", "part", "other")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut so that no group lies in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(0)[-1].as_py() != keys[0]:
            changes = np.concatenate([[0], changes])
        if len(changes):
            if held or changes[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held = []
            batch = batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def per_block(rows: DataFrame, columns: list[str], schema: str,
              compare: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """What `compare` gives for each block (a table of `columns`) with more than one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys = table.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            table = table.combine_chunks()
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    yield from compare(table.slice(a, b - a)).to_batches()

    dealt = rows.select("block", *columns).repartition("block").sortWithinPartitions("block")
    return map_batches(dealt, run, schema)
