"""Reports on hand-made tables with null and repeated keys, and global positions."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meteoflux.operators.diagnostics import key_violations
from meteoflux.operators.ranking import sorted_positions

T0 = dt.datetime(2024, 1, 1)


def test_key_violations_finds_null_and_repeated_keys(spark):
    log = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d"), (None, "e")],
                                "id bigint, city string")
    metrics = spark.createDataFrame([("a", Decimal("1")), ("A", Decimal("1")), ("a", Decimal("2"))],
                                    "city string, avg_temperature decimal(9,6)")
    got = {tuple(r) for r in key_violations([("reading_log", log, "id"),
                                             ("city_metrics", metrics, "city")]).collect()}
    assert got == {("reading_log", "1", 2), ("reading_log", None, 2), ("city_metrics", "a", 2)}


def test_sorted_positions_match_a_plain_sort(spark):
    rnd = random.Random(9)
    keys = rnd.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, f"c{k % 13}") for k in keys], "k bigint, city string")
    ranked = sorted_positions(df, [F.col("k").asc()], partitions=7).collect()
    assert sorted((r["position"], r["k"]) for r in ranked) == list(enumerate(sorted(keys), start=1))
