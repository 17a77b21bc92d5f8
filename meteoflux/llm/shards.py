"""Assign records to weighted shards by rendezvous hashing, and number them inside each shard.

Every shard draws a score for a record from a hash of (key, shard); the record goes to the shard
with the highest score. A new shard can only win records for itself, so adding one moves about
1/n of the rows and leaves the others where they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered together by one window partition.
ROWS_PER_BUCKET = 2_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key.

    A shard of weight w wins a share w / sum(weights) of the keys. Keys are hashed as text, so an
    id keeps its shard when its integer type changes. Null keys share one shard.
    """
    if not weights or any(not math.isfinite(w) or w <= 0 for w in weights):
        raise ValueError("weights must be one or more finite positive numbers")
    scores = []
    for i, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(i)), 11)
        uniform = (draw + F.lit(0.5)) / F.lit(float(2 ** 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"),
                               F.lit(i).alias("shard")))
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return best.getField("shard")


def with_shard_and_slot(df: DataFrame, key: str, weights: Sequence[float],
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """`df` with `shard` and `slot`, the record's gapless position from 0 inside its shard.

    Columns named `shard` or `slot` are replaced; all other columns and every row are kept, and
    repeated rows get slots of their own (keys are meant to be close to unique: the rows of one
    key are numbered together). Positions follow hash buckets whose number grows with
    the table, so no task numbers a whole shard. An empty table gives no rows.
    """
    shard = rendezvous_shard(F.col(key), weights)
    rows = df.agg(F.count(F.lit(1))).first()[0]
    buckets = max(1, math.ceil(rows / len(weights) / rows_per_bucket))
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col(key).cast("string")), F.lit(buckets))
    places = df.select(shard.alias("shard"), bucket.alias("bucket")).groupBy("shard", "bucket") \
        .agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = places.select("shard", "bucket",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy("key")
    kept = [F.col(f"row.`{c}`") for c in df.columns if c not in ("shard", "slot")]
    return df.select(shard.alias("shard"), bucket.alias("bucket"), F.col(key).alias("key"),
                     F.struct("*").alias("row")) \
        .withColumn("position", F.row_number().over(inside) - 1) \
        .join(starts, ["shard", "bucket"]) \
        .select(*kept, "shard", (F.col("start") + F.col("position")).cast("long").alias("slot"))
