"""Exact per-city averages and the mergeable (sum, count) state."""

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from meteoflux.operators.metrics import (averages_from_state, city_averages, city_state,
                                         merge_states)

SCHEMA = "city string, temperature decimal(5,2)"


def exact_mean(values):
    return (sum(values) / len(values)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) \
        if sum(values) >= 0 else -((-sum(values)) / len(values)).quantize(
            Decimal("0.000001"), rounding=ROUND_HALF_UP)


def test_means_round_half_away_from_zero(spark):
    rows = [("a", Decimal("10.00")), ("a", Decimal("20.00")),
            ("b", Decimal("0.01")), ("b", Decimal("0.00")), ("b", Decimal("0.00")),
            ("b", Decimal("0.00")), ("b", Decimal("0.00")), ("b", Decimal("0.00")),
            ("b", Decimal("0.00")), ("b", Decimal("0.00")),  # 0.01 / 8 = 0.00125
            ("c", Decimal("-0.01")), ("c", Decimal("0.00")), ("c", Decimal("0.00")),
            ("c", Decimal("0.00")), ("c", Decimal("0.00")), ("c", Decimal("0.00")),
            ("c", Decimal("0.00")), ("c", Decimal("0.00")),
            ("d", Decimal("0.01")), ("d", Decimal("0.00")), ("d", Decimal("0.00"))]
    rows += [("e", Decimal("999.99"))] * 3 + [("f", Decimal("-999.99"))]
    got = {r[0]: r[1] for r in city_averages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["a"] == Decimal("15.000000")
    assert got["b"] == Decimal("0.001250")
    assert got["c"] == Decimal("-0.001250")
    assert got["d"] == Decimal("0.003333")
    assert got["e"] == Decimal("999.990000") and got["f"] == Decimal("-999.990000")


def test_random_means_match_decimal_arithmetic(spark):
    rnd = random.Random(7)
    rows = [(f"c{rnd.randrange(12)}", Decimal(rnd.randrange(-99999, 99999)) / 100)
            for _ in range(3000)]
    want = {}
    for c, t in rows:
        want.setdefault(c, []).append(t)
    got = {r[0]: r[1] for r in city_averages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: exact_mean(v) for c, v in want.items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", " x", "X"]),
                          st.integers(-99999, 99999)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_any_split_into_batches_merges_to_the_same_state(spark, data, parts):
    rows = [(c, Decimal(v) / 100) for c, v in data]
    whole = city_averages(spark.createDataFrame(rows, SCHEMA)).collect()
    chunks = [rows[i::parts] for i in range(parts)]
    states = [city_state(spark.createDataFrame(ch, SCHEMA)) for ch in chunks if ch]
    merged = averages_from_state(merge_states(*states)).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, whole))
