"""Late files, recovery against a clean run, publishing and serving what a job stored."""

import dataclasses
import os
import time

from compare import rows

from meteoflux import __main__ as command_line
from meteoflux.plans import upkeep
from meteoflux.sources.tables import read_table
from meteoflux.sources.topic import land_readings, read_topic_files
from meteoflux.streaming import drills, jobs
from meteoflux.streaming.ingest import run_ingest_files

POSITION_AND_READING = ["topic", "partition", "offset", "city", "temperature", "timestamp"]


def content(df, columns=POSITION_AND_READING):
    return rows(df.select(*columns).collect())


def test_files_dated_long_before_the_newest_are_read(spark, small, scratch):
    messages = read_table(spark, small, "weather_messages").coalesce(1)
    half = messages.agg({"offset": "max"}).first()[0] // 2
    messages.where(f"offset > {half}").write.parquet(f"{scratch}/landed/a")
    run_ingest_files(spark, f"{scratch}/landed/*", f"{scratch}/store", None, None)
    messages.where(f"offset <= {half}").write.parquet(f"{scratch}/landed/b")
    old = time.time() - 20 * 24 * 3600
    for name in os.listdir(f"{scratch}/landed/b"):
        os.utime(f"{scratch}/landed/b/{name}", (old, old))
    store = run_ingest_files(spark, f"{scratch}/landed/*", f"{scratch}/store", None, None)
    assert content(store.appended_readings()) == content(
        jobs.ingest_folder(spark, small, with_history=False).appended_readings())


def test_recovery_equals_a_clean_run(spark, small):
    clean = jobs.ingest_folder(spark, small)
    for run in (drills.restart_run, drills.failure_run):
        store = run(spark, small)
        assert len(store.commits()) > 2  # the history and several batches
        for part in ("appended_readings", "appended_alerts"):
            assert content(getattr(store, part)()) == content(getattr(clean, part)())
        columns = ["topic", "partition", "offset", "value", "reason"]
        assert content(store.quarantine(), columns) == content(clean.quarantine(), columns)
        averages = ["city", "avg_temperature"]
        assert content(store.metrics(), averages) == content(clean.metrics(), averages)


def test_drills_land_more_files_not_larger_ones(spark, small, scratch):
    messages = read_table(spark, small, "weather_messages")
    files = drills.land_messages(messages, f"{scratch}/landed", 2, messages_per_file=500)
    landed = spark.read.parquet(f"{scratch}/landed")
    sizes = [r["count"] for r in landed.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 2 * files and max(sizes) < 2 * 500 and sum(sizes) == messages.count()


def test_recovery_with_several_files_a_batch(spark, small):
    clean = content(jobs.ingest_folder(spark, small).appended_readings())
    for run, batches in ((drills.restart_run, 4), (drills.failure_run, 3)):
        store = run(spark, small, messages_per_file=500)
        assert len(store.commits()) == 1 + batches  # the history and every batch
        assert content(store.appended_readings()) == clean


def test_a_large_batch_is_written_by_several_tasks(spark, small):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "16k")
    try:
        store = jobs.ingest_folder(spark, small, with_history=False)
    finally:
        spark.conf.unset(setting)
    assert len(store.appended_readings().inputFiles()) > 2


def test_figures_are_refreshed_by_volume_not_by_file(spark, small, scratch):
    for name, files in (("weather_messages", 6), ("reading_log", 1), ("alert_log", 1)):
        read_table(spark, small, name).repartition(files).write.parquet(f"{scratch}/{name}.parquet")
    once = jobs.serving_refresh(spark, scratch).collect()
    often = jobs.serving_refresh(spark, scratch, refresh_bytes=1).orderBy("batch_id").collect()
    assert (len(once), len(often)) == (1, 6)
    figures = ["total_readings", "global_average", "active_alerts", "has_alerts"]
    assert [once[0][f] for f in figures] == [often[-1][f] for f in figures]


def test_published_readings_stream_back(spark, small, scratch):
    log = read_table(spark, small, "reading_log")
    landed = land_readings(log.repartition(3), f"{scratch}/topic")
    assert landed.select("topic", "partition", "offset").distinct().count() == log.count()
    assert read_topic_files(spark, f"{scratch}/topic").isStreaming
    store = run_ingest_files(spark, f"{scratch}/topic", f"{scratch}/store", None, None)
    assert content(store.appended_readings(), ["city", "temperature"]) == content(
        log, ["city", "temperature"])


def test_second_site_has_every_reading(spark, small):
    site = jobs.republish_history(spark, small)
    assert site.agg({"readings": "sum"}).first()[0] == read_table(spark, small, "reading_log").count()


def test_dashboard_of_an_ingest_run(spark, small):
    shown = jobs.serve_ingested_dashboard(spark, small).collect()
    panels = {p: [r for r in shown if r["panel"] == p] for p in {r["panel"] for r in shown}}
    assert {p: len(r) for p, r in panels.items() if p != "city_averages"} == {
        "total_readings": 1, "global_average": 1, "active_alerts": 1, "alerts": 20, "log": 20,
        "trend": 30}
    newest = max(panels["log"], key=lambda r: -r["position"])
    assert newest["timestamp"] == max(r["timestamp"] for r in panels["trend"])
    assert max(panels["trend"], key=lambda r: r["position"])["timestamp"] == newest["timestamp"]


def test_command_line_serves_what_was_ingested(spark, small, scratch, capfd):
    run_ingest_files(spark, f"{small}/weather_messages.parquet", scratch, None, None)
    command_line.main(["serve", "--root", scratch])
    total = f"{jobs.ingest_folder(spark, small, with_history=False).last_commit().total_readings}"
    assert total in capfd.readouterr().out


def test_restored_alerts_are_missing_no_more(spark, small, scratch):
    alerts = read_table(spark, small, "alert_log")
    missing = upkeep.restore_lost_alerts(spark, small, scratch)
    assert missing.count() > 0
    whole = upkeep.stored_alerts(spark, small, scratch)
    assert whole.count() == alerts.count() + missing.agg({"missing": "sum"}).first()[0]
    assert whole.select("id").distinct().count() == whole.count()
    assert upkeep.restore_lost_alerts(spark, small, scratch).count() == 0
