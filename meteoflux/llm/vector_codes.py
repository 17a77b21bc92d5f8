"""Compress vectors to one small code per part, by codebooks learned from all of them.

Every vector is cut into equal parts, and a part's code is its nearest entry in the codebook of its
position. Entries are found by moving along neighbour lists: each entry has a list of the others,
nearest first. A search reads the list of the best entry so far, jumps to the list of any better
one, skips marked entries that it has met, and stops at the first entry that is more than twice as
far from the best one as the part itself is: by the triangle inequality none behind it is nearer.

All numbers are whole (components times 256), so results do not depend on how rows are split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.batches import map_batches
from meteoflux.llm.staging import staged

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Whole components beyond this are taken as the bound, so that squared distances fit 64 bits.
LARGEST = 1 << 26
# Rows searched at once.
SLICE_ROWS = 2_048


@dataclass
class Codebook:
    """The entries (rows) for one position, with the neighbour list of each."""

    entries: np.ndarray

    def __post_init__(self) -> None:
        gaps = self.entries[:, None, :] - self.entries[None, :, :]
        between = (gaps * gaps).sum(axis=2)
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.neighbours, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row (the lower index of equally near ones), and its squared
        distance. All rows take their next step at once."""
        rows, size = np.arange(len(parts)), len(self.entries)
        best = np.zeros(len(parts), np.int64)
        distance = self._squares(parts, best)
        met = np.zeros((len(parts), size), bool)
        met[:, 0] = True
        place = np.zeros(len(parts), np.int64)  # in the best entry's list
        while len(rows):
            at = best[rows]
            # Twice the distance is four times its square.
            rows = rows[self.between[at, place[rows]] <= 4 * distance[rows]]
            entry = self.neighbours[best[rows], place[rows]]
            place[rows] += 1
            new = ~met[rows, entry]
            tried, entry = rows[new], entry[new]
            met[tried, entry] = True
            found = self._squares(parts[tried], entry)
            better = (found < distance[tried]) | (found == distance[tried]) & (entry < best[tried])
            moved = tried[better]
            best[moved], distance[moved], place[moved] = entry[better], found[better], 0
            rows = rows[place[rows] < size]
        return best, distance

    def _squares(self, parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
        gaps = parts - self.entries[entry]
        return (gaps * gaps).sum(axis=1)


def cuts(length: int, parts: int) -> list[int]:
    """Where vectors of a length are cut: equal parts, or as equal as the length allows."""
    return [i * length // parts for i in range(parts + 1)]


Codebooks = dict[int, list[Codebook]]


def encode(vectors: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """The code of every part of equally long vectors, and each part's squared error."""
    at = cuts(vectors.shape[1], len(books))
    found = [book.nearest(vectors[:, a:b]) for book, a, b in zip(books, at, at[1:])]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def equally_long(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their vectors as a matrix), for each length and in bounded slices."""
    flat, first = vectors.values.to_numpy(), vectors.offsets.to_numpy()
    for length in np.unique(np.diff(first)):
        rows = np.flatnonzero(np.diff(first) == length)
        for a in range(0, len(rows), SLICE_ROWS):
            some = rows[a:a + SLICE_ROWS]
            yield some, flat[first[some][:, None] + np.arange(length)]


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, label and parts (components times 256, rounded down) of all complete vectors.

    A vector is complete if it is not null and all its numbers are finite.
    """
    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x * F.lit(float(SCALE))), F.lit(LARGEST)), F.lit(-LARGEST))

    value = F.col("embedding").cast("array<double>")
    complete = F.forall(value, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & complete).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"),
        F.transform(value, whole).alias("vector"))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """Codebooks of the vectors with the smallest ids, for each length of vectors."""
    books = {}
    for row in vectors.select(F.size("vector").alias("length")).distinct().collect():
        chosen = vectors.where(F.size("vector") == row["length"]) \
            .orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
        start = np.array([r["vector"] for r in chosen], np.int64).reshape(len(chosen), -1)
        at = cuts(row["length"], parts)
        books[row["length"]] = [Codebook(start[:, a:b]) for a, b in zip(at, at[1:])]
    return books


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean of the parts nearest to it, rounded down."""
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], np.ndarray] = {}
        for batch in batches:
            for _, rows in equally_long(batch.column(0)):
                length, own = rows.shape[1], sent.value[rows.shape[1]]
                codes, at = encode(rows, own)[0], cuts(length, len(own))
                for part, (a, b) in enumerate(zip(at, at[1:])):
                    order = np.argsort(codes[:, part], kind="stable")
                    entries, begin = np.unique(codes[order, part], return_index=True)
                    sums = np.add.reduceat(np.column_stack(
                        [np.ones(len(rows), np.int64), rows[:, a:b]])[order], begin)
                    for entry, total in zip(entries.tolist(), sums):
                        key = (length, part, entry)
                        totals[key] = totals[key] + total if key in totals else total
        keys = np.array(list(totals), np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, keys.T), pa.array([t.tolist() for t in totals.values()],
                                              pa.list_(pa.int64()))],
            ["length", "part", "entry", "totals"])

    sums = map_batches(vectors.select("vector"), run,
                       "length long, part long, entry long, totals array<long>") \
        .select("length", "part", "entry", F.posexplode("totals").alias("at", "total")) \
        .groupBy("length", "part", "entry", "at").agg(F.sum("total").alias("total")) \
        .groupBy("length", "part", "entry").agg(F.sort_array(F.collect_list(
            F.struct("at", "total"))).total.alias("totals"))
    new = {length: [book.entries.copy() for book in own] for length, own in books.items()}
    for length, part, entry, (count, *total) in sums.collect():
        new[length][part][entry] = [t // count for t in total]
    return {length: [Codebook(entries) for entries in own] for length, own in new.items()}


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all components by part, entry and place, comma-joined."""
    numbers = [str(x) for book in books for x in book.entries.ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> DataFrame:
    """vec_id, label, code, error and codebooks_sha256 of every complete vector.

    `vectors` has vec_id, embedding and label; vectors that are null or hold a null or non-finite
    number are left out. `code` has two hexadecimal digits for each part, `error` is the sum of the
    parts' squared distances from their entries. The codebooks start with the vectors of the
    smallest ids (fewer than `entries` if there are not so many) and are improved `rounds` times.
    Vectors of another length have codebooks of their own; an empty vector has error 0.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    whole = staged(whole_numbers(vectors), "whole-vectors")
    books = first_codebooks(whole, parts, entries)
    for _ in range(rounds):
        books = improved(whole, books)
    sent = whole.sparkSession.sparkContext.broadcast(
        {length: (own, digest(own)) for length, own in books.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in equally_long(batch.column(2)):
                own, known_by = sent.value[values.shape[1]]
                codes, errors = encode(values, own)
                some = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1),
                     pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)]),
                     pa.array(errors.sum(axis=1)), pa.array([known_by] * len(rows))],
                    ["vec_id", "label", "code", "error", "codebooks_sha256"])

    return map_batches(whole, run, "vec_id long, label string, code string, error long, "
                                   "codebooks_sha256 string")
