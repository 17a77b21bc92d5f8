"""Where most rows of a group lie, and how far each row is from there.

The minimum covariance determinant estimates the centre and spread of a group from the share of its
rows that lie closest together, so outliers do not hide themselves by moving the estimate. It is
found by steps that each measure all rows by the last estimate and take the moments of the closest
ones. A step is one pass: moments are summed by rings of distance, and whole rings are then taken.

Groups are nested, from all rows to the finest group. A group starts from the estimate of the one
that holds it, which also counts as some rows of its own, so small groups differ little from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.llm.batches import map_batches
from meteoflux.llm.staging import staged

# Share of the rows that an estimate is made of, steps for each nesting of groups, and how many rows
# the estimate of the larger group counts as.
CLOSEST, STEPS, PRIOR_ROWS = 0.75, 3, 100
# Rings for each doubling of the squared distance.
RINGS = 8


def chi_square_share(value: float, numbers: int) -> float:
    """The share of normal rows of `numbers` (even) numbers with a squared distance below `value`."""
    term, total = 1.0, 1.0
    for k in range(1, numbers // 2):
        term *= value / 2 / k
        total += term
    return 1 - exp(-value / 2) * total


def chi_square_bound(share: float, numbers: int) -> float:
    """The squared distance below which that share of normal rows lies."""
    low, high = 0.0, 1e4
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, numbers) < share else (low, middle)
    return high


def squared_distance(names: list[str], centre: Column, precision: Column) -> Column:
    """Mahalanobis distance, squared, by the upper triangle of the inverse covariance."""
    off = [F.col(name) - F.get(centre, F.lit(i)) for i, name in enumerate(names)]
    terms = [off[i] * off[j] * F.get(precision, F.lit(k)) * (1 if i == j else 2) for k, (i, j) in
             enumerate(combinations_with_replacement(range(len(names)), 2))]
    return sum(terms[1:], terms[0])


def with_estimates(sums: DataFrame, least: list[float]) -> DataFrame:
    """`group` and `moments` (1, means, mean products) with `centre` and `precision`.

    The closest rows spread less than all: normal rows would by a known factor, which is put right.
    `least` is the variance that every number has at least, for numbers that hardly ever vary.
    """
    size = len(least)
    at = np.triu_indices(size)
    factor = CLOSEST / chi_square_share(chi_square_bound(CLOSEST, size), size + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = np.array(batch.column(1).to_pylist(), float).reshape(len(batch), -1)
            centre = moments[:, 1:size + 1]
            spread = np.zeros((len(batch), size, size))
            spread[:, at[0], at[1]] = spread[:, at[1], at[0]] = moments[:, size + 1:]
            spread = (spread - centre[:, :, None] * centre[:, None, :]) * factor + np.diag(least)
            precision = np.linalg.inv(spread)[:, at[0], at[1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(list(x), pa.list_(pa.float64())) for x in
                                   (centre, precision))], names)

    names = ["key", "moments", "centre", "precision"]
    return map_batches(sums.select(*names[:2]), run, "key string, moments array<double>, "
                                                     "centre array<double>, precision array<double>")


def group_key(columns: list[str]) -> Column:
    """One text for the values of a group; null is a value of its own."""
    return F.to_json(F.struct(F.lit(0).alias("all"), *columns))


def closest_rows(measured: DataFrame, names: list[str]) -> DataFrame:
    """key, parent and the sums of 1, numbers and products over every group's closest rows."""
    ring = F.floor(F.log2(F.col("distance") + 1e-3) * RINGS)
    products = [F.col(a) * F.col(b) for a, b in combinations_with_replacement(names, 2)]
    values = [F.lit(1.0), *map(F.col, names), *products]
    sums = [f"m{i}" for i in range(len(values))]
    rings = measured.groupBy("key", "parent", ring.alias("ring")).agg(
        *[F.sum(v).alias(s) for v, s in zip(values, sums)])
    inner = Window.partitionBy("key").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    taken = rings.withColumn("inside", F.coalesce(F.sum("m0").over(inner), F.lit(0.0))) \
        .withColumn("all", F.sum("m0").over(Window.partitionBy("key"))) \
        .where(F.col("inside") < F.col("all") * CLOSEST)
    return taken.groupBy("key", "parent").agg(*[F.sum(s).alias(s) for s in sums]) \
        .select("key", "parent", F.array(*sums).alias("sums"))


def estimate_scatter(rows: DataFrame, groups: list[str], names: list[str],
                     least: list[float]) -> DataFrame:
    """key (see `group_key`), centre and precision for every group of `rows`.

    `rows` has the columns `groups`, from the largest to the finest, and the numbers `names` (an
    even count, never null). Equal rows of a group count once, so copies do not pass for the rule.
    """
    keys = [f"key {depth}" for depth in range(len(groups) + 1)]
    rows = rows.select(*groups, *names).distinct()
    rows = staged(rows.select(*[group_key(groups[:i]).alias(k) for i, k in enumerate(keys)], *names),
                  "scatter-rows")
    low, middle, high = ([F.percentile_approx(n, p) for n in names] for p in (0.25, 0.5, 0.75))
    first = rows.agg(*low, *middle, *high).first()
    low, middle, high = np.array([x or 0.0 for x in first]).reshape(3, -1)
    start = np.diag(((high - low) / 1.349) ** 2) + np.outer(middle, middle)
    moments = [1.0, *middle.tolist(), *start[np.triu_indices(len(names))].tolist()]
    estimate = staged(with_estimates(rows.sparkSession.range(1).select(
        group_key([]).alias("key"), F.array(*map(F.lit, moments)).alias("moments")), least),
        "scatter-start")
    # Estimates are read back from files, so Spark knows whether they are small enough to broadcast.
    for depth, key in enumerate(keys):
        parent, prior = keys[max(depth - 1, 0)], estimate
        known = prior.select(F.col("key").alias("parent"), "moments")
        keyed = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{parent}`").alias("parent"), *names)
        for step in range(STEPS):
            measured = keyed.join(estimate, "key") if step else \
                keyed.join(prior.withColumnRenamed("key", "parent"), "parent")
            sums = closest_rows(measured.withColumn("distance", squared_distance(
                names, F.col("centre"), F.col("precision"))), names)
            if depth:
                sums = sums.join(known, "parent").withColumn("sums", F.zip_with(
                    "sums", "moments", lambda s, m: s + m * PRIOR_ROWS))
            estimate = staged(with_estimates(sums.select("key", F.transform(
                "sums", lambda s: s / F.get("sums", F.lit(0))).alias("moments")), least),
                "scatter-estimate")
    return estimate.select("key", "centre", "precision")
