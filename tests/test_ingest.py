"""The ingest job over hand-made batches: totals after each batch, empty batches,
rejects, replays, a retried payload at a new offset, and restart from a checkpoint."""

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest
from messages import message_rows, messages_df, write_messages

from meteoflux.operators.views import global_average
from meteoflux.streaming.ingest import IngestJob, run_ingest_files
from meteoflux.streaming.store import open_store

DAY = 86400.0
T0 = 1709251200.0  # 2024-03-01 00:00:00 UTC


def reading(city, temp, ts=T0):
    return json.dumps({"city": city, "temperature": temp, "timestamp": ts})


# Batches of the scenario; payloads are made up for the test.
BATCHES = [
    [reading("A", 10.0), reading("A", 20.0), reading("B", 36.0)],
    [],
    [reading("A", -3.0, T0 - DAY), reading("C", 0.0), reading("C", 35.0)],
    ["not json", reading("B", 40.0)],
    [reading("B", 40.0)],
]
# After each batch: readings, alerts, rejects, city averages, global average.
EXPECTED = [
    (3, 1, 0, {"A": "15", "B": "36"}, 25.5),
    (3, 1, 0, {"A": "15", "B": "36"}, 25.5),
    (6, 2, 0, {"A": "9", "B": "36", "C": "17.5"}, 20.8),
    (7, 3, 1, {"A": "9", "B": "38", "C": "17.5"}, 21.5),
    (8, 4, 1, {"A": "9", "B": "38.666667", "C": "17.5"}, 21.7),
]


def batch_frames(spark):
    frames, offset = [], 0
    for payloads in BATCHES:
        rows = message_rows(payloads, first_offset=offset)
        offset += len(payloads)
        frames.append(spark.createDataFrame(rows, messages_df(spark, ["{}"]).schema))
    return frames


def check_totals(store, expected, extra_rejects=0):
    readings, alerts, rejects, averages, glob = expected
    assert store.reading_log().count() == readings
    assert store.alert_log().count() == alerts
    assert store.quarantine().count() == rejects + extra_rejects
    got = {r["city"]: r["avg_temperature"] for r in store.metrics().collect()}
    assert got == {k: Decimal(v) for k, v in averages.items()}
    assert global_average(store.metrics()).first()[0] == glob


def test_scenario_batch_by_batch(spark, scratch):
    store = open_store(spark, scratch)
    store.seed(None, None)
    job = IngestJob(store)
    frames = batch_frames(spark)
    stamps = []
    for b, frame in enumerate(frames):
        job.process_batch(frame, b)
        check_totals(store, EXPECTED[b])
        stamps.append(store.metrics().first()["last_updated"])
    assert stamps[1] == stamps[0], "an empty batch must not move last_updated"
    assert 1 not in store.commits(), "an empty batch writes nothing"
    before = store.reading_log().count()
    job.process_batch(frames[3], 3)       # replay of a committed batch
    job.process_batch(frames[3], 5)       # the same positions under a new batch id
    assert store.reading_log().count() == before
    q = store.quarantine().collect()
    assert [(r["value"], r["reason"]) for r in q] == [(b"not json", "malformed")]


def test_ids_follow_offsets_and_exceed_history(spark, scratch):
    store = open_store(spark, scratch)
    store.seed(None, None)
    job = IngestJob(store)
    for b, frame in enumerate(batch_frames(spark)):
        job.process_batch(frame, b)
    rows = store.appended_readings().orderBy("offset").collect()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and ids == sorted(ids) and min(ids) > 0
    alerts = store.appended_alerts().collect()
    assert len({r["id"] for r in alerts}) == len(alerts)


def test_any_batching_gives_the_same_result(spark, scratch):
    frames = batch_frames(spark)
    whole = frames[0]
    for f in frames[1:]:
        whole = whole.unionByName(f)
    one = open_store(spark, os.path.join(scratch, "one"))
    one.seed(None, None)
    IngestJob(one).process_batch(whole, 0)
    check_totals(one, EXPECTED[-1])
    # Reversed order of arrival, with a repeated landing of the first batch.
    rev = open_store(spark, os.path.join(scratch, "rev"))
    rev.seed(None, None)
    job = IngestJob(rev)
    for b, f in enumerate(list(reversed(frames)) + [frames[0]]):
        job.process_batch(f, b)
    check_totals(rev, EXPECTED[-1])
    a = one.appended_readings().collect()
    b = rev.appended_readings().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_history_seeds_metrics_and_ids(spark, scratch):
    log = spark.createDataFrame(
        [(7, "A", Decimal("30.00"), dt.datetime(2024, 1, 1)),
         (9, "A", Decimal("30.00"), dt.datetime(2024, 1, 1))],
        "id bigint, city string, temperature decimal(5,2), timestamp timestamp_ntz")
    log.write.parquet(os.path.join(scratch, "reading_log.parquet"))
    store = open_store(spark, os.path.join(scratch, "store"))
    store.seed(os.path.join(scratch, "reading_log.parquet"), None)
    IngestJob(store).process_batch(batch_frames(spark)[0], 0)
    got = {r["city"]: r["avg_temperature"] for r in store.metrics().collect()}
    assert got == {"A": Decimal("22.5"), "B": Decimal("36")}
    assert store.appended_readings().agg({"id": "min"}).first()[0] > 9
    assert store.reading_log().count() == 5


def test_stream_restart_resumes_from_checkpoint(spark, scratch):
    landing = os.path.join(scratch, "landing")
    offset = 0
    for b, payloads in enumerate(BATCHES[:3]):
        write_messages(spark, message_rows(payloads or ["{}"], first_offset=offset),
                       os.path.join(landing, f"b{b}"))
        offset += max(1, len(payloads))
        time.sleep(0.05)
    root = os.path.join(scratch, "store")
    store = run_ingest_files(spark, landing + "/*", root, None, None, max_files_per_trigger=1)
    first = store.reading_log().count()
    for b, payloads in enumerate(BATCHES[3:], start=3):
        write_messages(spark, message_rows(payloads, first_offset=offset),
                       os.path.join(landing, f"b{b}"))
        offset += len(payloads)
    store = run_ingest_files(spark, landing + "/*", root, None, None, max_files_per_trigger=1)
    assert first == 6
    # The empty batch was landed as one "{}" message, which is rejected (missing_city).
    check_totals(store, EXPECTED[-1], extra_rejects=1)


def test_failed_batch_is_invisible_then_redone(spark, scratch):
    store = open_store(spark, scratch)
    store.seed(None, None)
    frames = batch_frames(spark)

    def fail(stage, batch_id):
        if stage == "alerts":
            raise RuntimeError("made-up sink failure for the test")

    with pytest.raises(RuntimeError):
        IngestJob(store, on_stage=fail).process_batch(frames[0], 0)
    reopened = open_store(spark, scratch)
    assert reopened.reading_log().count() == 0, "readers see committed batches only"
    IngestJob(reopened).process_batch(frames[0], 0)
    check_totals(reopened, EXPECTED[0])


def test_skip_policy_logs_and_goes_on(spark, scratch):
    store = open_store(spark, scratch)
    store.seed(None, None)
    frames = batch_frames(spark)

    def fail(stage, batch_id):
        if batch_id == 0 and stage == "readings":
            raise RuntimeError("made-up sink failure for the test")

    job = IngestJob(store, on_stage=fail, on_error="skip")
    job.process_batch(frames[0], 0)
    job.process_batch(frames[2], 1)
    assert 0 not in store.commits() and 1 in store.commits()
    assert store.reading_log().count() == 3
    job.on_stage = None
    for _ in range(2):  # the second time changes nothing
        job.replay_skipped()
        check_totals(store, EXPECTED[2])
    job.process_batch(frames[3], 2)  # the stream goes on
    check_totals(open_store(spark, scratch), EXPECTED[3])


def test_batches_with_offset_gaps_are_applied_once(spark, scratch):
    store = open_store(spark, scratch)
    store.seed(None, None)
    job = IngestJob(store)
    payloads = [reading("A", float(i)) for i in range(8)]
    rows = message_rows(payloads)
    schema = messages_df(spark, ["{}"]).schema
    first = [r for r in rows if r[4] not in (3, 4)]          # offsets 0-2 and 5-7
    second = [r for r in rows if r[4] in (2, 3, 4, 5)]       # fills the gap, repeats 2 and 5
    job.process_batch(spark.createDataFrame(first, schema), 0)
    assert sorted(map(tuple, store.seen().select("first_offset", "last_offset").collect())) == \
        [(0, 2), (5, 7)]
    job.process_batch(spark.createDataFrame(second, schema), 1)
    assert sorted(r["offset"] for r in store.appended_readings().collect()) == list(range(8))
    assert [tuple(r) for r in store.seen().select("first_offset", "last_offset").collect()] == [(0, 7)]
    got = store.metrics().first()["avg_temperature"]
    assert got == Decimal("3.5")
