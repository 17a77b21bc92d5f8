"""Joins whose small side is broadcast only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.config import BROADCAST_ROW_LIMIT


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only if it has at most `max_rows`.

    Counting `small` runs it once; use this where the small side is an aggregate or a
    persisted frame. Beyond the limit the join shuffles and AQE splits skewed keys.
    """
    rows = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on, how)
