"""Offset ranges of seen positions, checked against plain set arithmetic."""

import random

from meteoflux.operators.ranges import (OFFSETS_PER_BLOCK, batch_ranges, drop_seen, merge_ranges,
                                         to_ranges)

POS = "topic string, partition int, offset bigint"
RANGE = "topic string, partition int, first_offset bigint, last_offset bigint"


def brute_ranges(positions):
    out = []
    for t, p in sorted({(t, p) for t, p, _ in positions}):
        offs = sorted({o for tt, pp, o in positions if (tt, pp) == (t, p)})
        start = prev = offs[0]
        for o in offs[1:]:
            if o != prev + 1:
                out.append((t, p, start, prev))
                start = o
            prev = o
        out.append((t, p, start, prev))
    return sorted(out)


def test_runs_and_merges(spark):
    rnd = random.Random(3)
    positions = [("t", p, o) for p in range(3) for o in range(200) if rnd.random() < 0.7]
    positions += [("u", 0, 5), ("u", 0, 6), ("u", 0, 9)]
    got = sorted(map(tuple, to_ranges(spark.createDataFrame(positions, POS)).collect()))
    assert got == brute_ranges(positions)
    half1, half2 = positions[::2], positions[1::2]
    merged = merge_ranges(to_ranges(spark.createDataFrame(half1, POS)).unionByName(
        to_ranges(spark.createDataFrame(half2, POS))))
    assert sorted(map(tuple, merged.collect())) == brute_ranges(positions)


def test_drop_seen_keeps_only_new_positions(spark):
    seen = spark.createDataFrame([("t", 0, 0, 9), ("t", 1, 5, 5)], RANGE)
    rows = spark.createDataFrame([("t", 0, 9), ("t", 0, 10), ("t", 1, 5), ("t", 1, 4),
                                  ("t", 2, 0), ("u", 0, 3)], POS)
    got = sorted(map(tuple, drop_seen(rows, seen).collect()))
    assert got == [("t", 0, 10), ("t", 1, 4), ("t", 2, 0), ("u", 0, 3)]


def test_batch_ranges_mixes_contiguous_and_broken_partitions(spark):
    rnd = random.Random(5)
    positions = [("t", 0, o) for o in range(10, 60)]
    positions += [("t", 1, o) for o in range(100) if rnd.random() < 0.5]
    positions += [("u", 2, 7)]
    got = sorted(map(tuple, batch_ranges(spark.createDataFrame(positions, POS)).collect()))
    assert got == brute_ranges(positions)


def test_runs_are_found_in_one_pass_over_the_positions(spark):
    positions = spark.createDataFrame([("t", 0, 1), ("t", 0, 2), ("t", 0, 4)], POS)
    plan = to_ranges(positions)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_runs_cross_block_borders_and_count_repeated_positions_once(spark):
    edge = OFFSETS_PER_BLOCK
    positions = [("t", 0, o) for o in range(edge - 3, edge + 3)]
    positions += [("t", 0, edge - 2), ("t", 0, edge), ("t", 0, 3 * edge), ("t", 1, edge), ("t", 1, edge)]
    for found in (to_ranges, batch_ranges):
        got = sorted(map(tuple, found(spark.createDataFrame(positions, POS)).collect()))
        assert got == [("t", 0, edge - 3, edge + 2), ("t", 0, 3 * edge, 3 * edge), ("t", 1, edge, edge)]


def test_positions_without_a_topic_are_never_seen(spark):
    rows = spark.createDataFrame([(None, 0, 1), (None, 0, 3), ("t", 0, 1), ("t", 0, 3)], POS)
    got = sorted(map(tuple, drop_seen(rows, batch_ranges(rows)).collect()))
    assert got == [(None, 0, 1), (None, 0, 3)]
    assert batch_ranges(rows.limit(0)).count() == 0
