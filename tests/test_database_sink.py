"""Replay-safe appends for database tables, with the stored rows read from files."""

from meteoflux.sources import jdbc

POS = "topic string, partition int, offset bigint, id bigint, city string"


def test_predicates_cover_each_partition(spark):
    batch = spark.createDataFrame([("t", 0, 5, 1, "a"), ("t", 0, 9, 2, "b"), ("t'x", 3, 1, 3, "c")], POS)
    preds = sorted(jdbc.position_predicates(batch))
    assert preds == ['"topic" = \'t\' AND "partition" = 0 AND "offset" BETWEEN 5 AND 9',
                     '"topic" = \'t\'\'x\' AND "partition" = 3 AND "offset" BETWEEN 1 AND 1']


def test_replayed_positions_are_skipped(spark):
    batch = spark.createDataFrame([("t", 0, 5, 1, "a"), ("t", 0, 6, 2, "b")], POS)
    stored = spark.createDataFrame([("t", 0, 5, 1, "a")], POS)
    assert [r["offset"] for r in jdbc.new_positions(batch, stored).collect()] == [6]
