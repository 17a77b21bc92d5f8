"""Add columns that are computed from whole Arrow batches, in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.session import share_code

# Text bytes handled at once by one task; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """`df.mapInArrow(run, schema)` where `run` may use this package."""
    share_code(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) row ranges of about `limit` text bytes each, covering all rows."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    bounds = [0, *cuts.tolist(), len(sizes)]
    yield from ((a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null is empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def with_text_columns(df: DataFrame, text: str, added: T.StructType,
                      compute: Callable[[list[bytes]], list[pa.Array]],
                      keep: list[str] | None = None) -> DataFrame:
    """`df` with the columns of `added`, which `compute` gives for a list of texts.

    Every row stays, and every column or those in `keep`, except columns with an added name, which
    are replaced.
    """
    names = [f.name for f in added]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    text_at = len(kept)
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("text to read"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch.column(text_at)):
                part = batch.slice(start, length)
                new = compute(utf8_texts(part.column(text_at)))
                yield pa.RecordBatch.from_arrays([*part.columns[:text_at], *new], [*kept, *names])

    schema = T.StructType([*source.schema.fields[:text_at], *added.fields])
    return map_batches(source, run, schema)
