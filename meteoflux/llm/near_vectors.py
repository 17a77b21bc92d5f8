"""Find vectors that point nearly the same way, and the groups that they form.

Random hyperplanes give every vector a few bits in each of several tables. Vectors that share the
bits of a table are compared exactly, so there are no false links; the tables are so many that a
pair at the threshold is missed with a known small probability, and closer pairs less often.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.batches import map_batches
from meteoflux.llm.blocks import in_blocks, per_block
from meteoflux.llm.components import connected_components
from meteoflux.llm.staging import staged

SIMILARITY = 0.93
# Chance that a pair right at the threshold shares no table.
MISSED = 0.005
# Unrelated vectors that a bucket has on average.
STRANGERS = 16
BLOCK_ROWS = 2_000
SEED = 20_11


def hash_plan(largest: int, similarity: float, missed: float = MISSED) -> tuple[int, int]:
    """(bits, tables) for groups of up to `largest` vectors."""
    bits = max(6, math.ceil(math.log2(max(1, largest / STRANGERS))))
    together = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - together)))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all of them 0."""
    value = F.coalesce(vector, F.array().cast("array<double>"))
    return F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


def hashed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """`vectors` (first, label, copies, vector) with `keys`, the bits of each table."""
    def run(batches):
        for batch in batches:
            values, sizes = batch.column(3), np.diff(batch.column(3).offsets.to_numpy())
            flat = values.flatten().to_numpy()
            start = np.cumsum(sizes) - sizes
            keys = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                planes = np.random.default_rng([SEED, size]).normal(size=(size, tables * bits))
                signs = flat[start[rows, None] + np.arange(size)] @ planes > 0
                keys[rows] = signs.reshape(-1, tables, bits) @ (1 << np.arange(bits))
            offsets = pa.array(np.arange(len(sizes) + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                ["first", "label", "copies", "vector", "keys"])

    return map_batches(vectors, run, "first long, label string, copies long, "
                                     "vector array<double>, keys array<long>")


def compare_block(block: pa.Table, similarity: float) -> pa.Table:
    """Links of each vector in a block, and the smallest id that it reaches by them.

    A pair counts in the first table that brings it together.
    """
    side, table = block["side"].to_numpy(), int(block["table"][0].as_py())
    first, copies = block["first"].to_numpy(), block["copies"].to_numpy()
    vectors = np.stack(block["vector"].to_numpy())
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.stack(block["keys"].to_numpy())
    linked = vectors @ vectors.T >= similarity
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side[None, :]
    at = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(at, at)]
    for t in range(table):
        linked &= keys[at, t][:, None] != keys[at, t][None, :]
    links = linked @ copies[at]
    root, last = first[at], None
    while last is None or (root != last).any():
        last = root
        root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max)
                          .min(axis=1, initial=np.iinfo(np.int64).max))
    some = links > 0
    return pa.table({"first": first[at][some], "links": links[some], "root": root[some]})


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors`.

    `vectors` has vec_id (unique), embedding and label. Two vectors are linked if their labels are
    equal and not null, they have equally many numbers, and their cosine (in double precision) is
    at least `similarity`. `component_id` is the smallest vec_id that can be reached, `kept` marks
    it. A vector that is null, empty, all 0 or has a null or non-finite number links with nothing,
    and so does a row without a vec_id.
    """
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    valid = rows.dropna(subset=["vec_id"]).where(F.col("label").isNotNull() & comparable(F.col("vector")))
    # Equal vectors are compared once.
    distinct = staged(valid.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("first", "label", "copies", "vector"), "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = hash_plan(largest, similarity)
    buckets = staged(hashed(distinct, bits, tables), "hashed-vectors").select(
        "*", F.posexplode("keys").alias("table", "key")).withColumn(
        "bucket", F.xxhash64("label", F.size("vector"), "table", "key"))
    found = staged(per_block(
        in_blocks(buckets, "first", block_rows),
        ["side", "table", "first", "copies", "vector", "keys"], "first long, links long, root long",
        lambda block: compare_block(block, similarity)), "vector-links")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    summary = distinct.select("first", "label", "vector", "copies").join(links, "first", "left") \
        .join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                .alias("n_links"), F.coalesce("component", "first").alias("component"))
    linked = valid.join(staged(summary, "vector-groups"), ["label", "vector"]) \
        .select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
