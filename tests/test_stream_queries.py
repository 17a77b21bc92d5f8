"""The streaming queries agree with the batch queries over the same stored tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteoflux.operators import views
from meteoflux.operators.messages import one_per_position, spread_positions
from meteoflux.operators.metrics import city_averages
from meteoflux.plans import logs, topic
from meteoflux.sources.tables import read_table
from meteoflux.streaming import jobs


def keyed(df, cols):
    return {(r["topic"], r["partition"], r["offset"]): tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module")
def store(spark, small):
    return jobs.ingest_folder(spark, small)


def test_readings_and_alerts_equal_the_batch_verdicts(spark, small, store):
    cols = ["city", "temperature", "timestamp"]
    appended = keyed(store.appended_readings(), cols)
    assert appended == keyed(topic.classify_alerts(spark, small), cols)
    alerts = keyed(store.appended_alerts(), cols + ["alert_type"])
    want = keyed(topic.classify_alerts(spark, small).where("alert_type IS NOT NULL"),
                 cols + ["alert_type"])
    assert alerts == want
    ids = [r["id"] for r in store.appended_readings().collect()]
    last = read_table(spark, small, "reading_log").agg({"id": "max"}).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > last


def test_quarantine_holds_every_reject_once(spark, small, store):
    q = keyed(store.quarantine(), ["reason"])
    v = keyed(topic.validate_readings(spark, small).where("NOT accepted"), ["reason"])
    assert q == v
    raw = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in
           read_table(spark, small, "weather_messages").collect()}
    assert all(bytes(r["value"]) == bytes(raw[(r[0], r[1], r[2])]) if r["value"] is not None
               else raw[(r[0], r[1], r[2])] is None for r in store.quarantine().collect())


def test_metrics_and_views_equal_batch_over_the_grown_logs(spark, small, store):
    log, alerts = store.reading_log(), store.alert_log()
    want = {r["city"]: r["avg_temperature"] for r in city_averages(log).collect()}
    got = {r["city"]: r["avg_temperature"] for r in store.metrics().collect()}
    assert got == want
    assert len({r["last_updated"] for r in store.metrics().collect()}) == 1
    assert [tuple(r) for r in views.latest_readings(store.latest_readings()).collect()] == \
        [tuple(r) for r in views.latest_readings(log).collect()]
    assert [tuple(r) for r in views.latest_alerts(store.latest_alerts()).collect()] == \
        [tuple(r) for r in views.latest_alerts(alerts).collect()]
    figures = store.serving_figures().first().asDict()
    assert figures == views.dashboard_kpis(log, store.metrics(), alerts).first().asDict()
    assert figures["total_readings"] == read_table(spark, small, "reading_log").count() + \
        store.appended_readings().count()


def test_batch_counts(spark, small, store):
    totals = store.batch_totals().first().asDict()
    verdicts = Counter(r["accepted"] for r in topic.validate_readings(spark, small).collect())
    assert totals == {"readings": verdicts[True], "rejected": verdicts[False],
                      "alerts": topic.filter_anomalies(spark, small).count()}


def test_stream_only_averages_and_topic_copy(spark, small):
    got = {r["city"]: (r["avg_temperature"], r["readings"])
           for r in jobs.stream_city_averages(spark, small).collect()}
    readings = topic.classify_alerts(spark, small)
    want_avg = {r["city"]: r["avg_temperature"] for r in city_averages(readings).collect()}
    want_n = Counter(r["city"] for r in readings.collect())
    assert got == {c: (want_avg[c], want_n[c]) for c in want_avg}
    copy = jobs.read_topic(spark, small)
    assert copy.count() == copy.select("topic", "partition", "offset").distinct().count()
    assert copy.count() == topic.validate_readings(spark, small).count()


def test_reading_feed_never_stops_on_bad_messages(spark, small):
    feed = jobs.reading_feed(spark, small, as_of="2024-03-31 23:59:59")
    rows = feed.collect()
    assert len(rows) == topic.validate_readings(spark, small).count()
    for r in rows:
        assert r["report"] == (f"City: {r['city']} | Temperature: "
                               f"{'None' if r['temperature'] is None else r['report'].split('Temperature: ')[1].split(' C |')[0]}"
                               f" C | Timestamp: {r['shown_time']}")
        assert len(r["shown_time"]) == 19
    assert any(r["city"] == "None" for r in rows)


def test_random_split_of_stored_messages_gives_the_same_tables(spark, small, store, scratch):
    from pyspark.sql import functions as F

    from meteoflux.streaming.ingest import IngestJob
    from meteoflux.streaming.store import open_store
    from meteoflux.sources.tables import table_path

    messages = read_table(spark, small, "weather_messages")
    # Each message goes to one of three batches by a hash of its position, so offsets
    # interleave; copies of a position land in the same batch.
    tagged = messages.withColumn("_b", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)))
    split = open_store(spark, scratch)
    split.seed(table_path(small, "reading_log"), table_path(small, "alert_log"))
    job = IngestJob(split)
    for b in range(3):
        job.process_batch(tagged.where(F.col("_b") == b).drop("_b"), b)
    job.process_batch(tagged.where(F.col("_b") == 1).drop("_b"), 3)   # landed again
    cols = ["topic", "partition", "offset", "id", "city", "temperature", "timestamp"]
    assert sorted(map(tuple, split.appended_readings().select(*cols).collect())) == \
        sorted(map(tuple, store.appended_readings().select(*cols).collect()))
    assert sorted(map(tuple, split.quarantine().collect())) == sorted(map(tuple, store.quarantine().collect()))
    m = lambda s: sorted(map(tuple, s.metrics().drop("last_updated").collect()))
    assert m(split) == m(store)
    assert split.serving_figures().first() == store.serving_figures().first()


def test_feed_lines_for_hand_made_messages(spark, scratch):
    import os

    from messages import message_rows, write_messages

    # Made-up messages for the test: a good one, one without a time, one without a city
    # and a broken one.
    payloads = ['{"city":"Oslo","temperature":-3.5,"timestamp":1700000000.9}',
                '{"city":"Oslo","temperature":21}',
                '{"temperature":1.0,"timestamp":1700000000}',
                'not json']
    folder = os.path.join(scratch, "tables")
    write_messages(spark, message_rows(payloads), os.path.join(folder, "weather_messages.parquet"))
    lines = {r["offset"]: r["report"] for r in
             jobs.reading_feed(spark, folder, as_of="2024-03-31 23:59:59").collect()}
    assert lines == {
        0: "City: Oslo | Temperature: -3.5 C | Timestamp: 2023-11-14 22:13:20",
        1: "City: Oslo | Temperature: 21.0 C | Timestamp: 2024-03-31 23:59:59",
        2: "City: None | Temperature: 1.0 C | Timestamp: 2023-11-14 22:13:20",
        3: "City: None | Temperature: None C | Timestamp: 2024-03-31 23:59:59",
    }


def test_copies_are_found_in_tasks_of_bounded_size(spark, small):
    messages = read_table(spark, small, "weather_messages")
    spread = spread_positions(messages.union(messages), rows_per_task=100)
    kept = one_per_position(spread)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == messages.select("topic", "partition", "offset").distinct().count()
    assert len(sizes) > sum(sizes) / 100 and max(sizes) < 100
