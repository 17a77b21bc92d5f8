"""The ingest job: topic messages in, reading log, alert log, quarantine and metrics out.

Each micro-batch (foreachBatch) is applied exactly once to a `TelemetryStore`:

1. decode and judge every message; keep one row per position, and drop positions an
   earlier batch already applied (a broadcast range join against the seen ranges);
2. cache that batch and count readings, alerts and rejects in one pass;
3. write, each to a new attempt folder and as concurrent jobs where independent:
   accepted readings with ids, alerts with ids (only if there are any), rejects with
   their reason and the new seen ranges; then the merged per-city state, a metrics
   snapshot from that state and the serving views (only if there are readings);
4. write the commit record last.

A batch whose commit exists is skipped, so a batch replayed after a restart writes
nothing twice; a batch that failed before its commit is redone in full. A batch with
nothing new writes nothing. The per-city average is merged from (sum, count) state
seeded once from the history, so no batch rescans the history.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteoflux.config import FREEZE_BELOW, HEAT_ABOVE, MAX_CITY_LENGTH
from meteoflux.operators.ids import assign_ids, position_id
from meteoflux.operators.messages import (decode_messages, distinct_raw, one_per_position,
                                          scan_is_narrow)
from meteoflux.operators.metrics import averages_from_state, city_state, merge_states, stamp
from meteoflux.operators.ranges import batch_ranges, drop_seen, merge_ranges, offset_spans
from meteoflux.operators.views import global_average
from meteoflux.schemas import MESSAGE, POSITION
from meteoflux.sources.topic import BYTES_PER_TRIGGER, read_topic_files
from meteoflux.streaming.store import (Commit, RunningTable, TelemetryStore, newest_rows,
                                       open_store, path_exists, utc_now_text)

log = logging.getLogger(__name__)

# Parts of a running table that are kept before they are merged.
PARTS_TO_MERGE = 16
# Stages after which `on_stage` is called, in order.
STAGES = ("readings", "alerts", "quarantine", "metrics", "serving", "seen", "commit")


def write_by_size(rows: DataFrame, path: str) -> None:
    """Write rows in as many parallel tasks as their measured bytes call for."""
    rows.hint("rebalance").write.parquet(path)


@dataclass
class IngestJob:
    store: TelemetryStore
    high: float = HEAT_ABOVE
    low: float = FREEZE_BELOW
    max_city_length: int = MAX_CITY_LENGTH
    on_stage: Callable[[str, int], None] | None = None
    on_commit: Callable[[TelemetryStore, int], None] | None = None
    # Optional database copy of the three tables (meteoflux.streaming.database).
    database: object | None = None
    # "fail": a sink error fails the query, and a restart redoes the batch exactly once.
    # "skip": log the error, set the batch's messages aside and go on; `replay_skipped` stores them.
    on_error: str = "fail"
    # False: keep only the per-city state, its averages and the seen positions; no rows, alerts,
    # rejects or serving views are written.
    keep_rows: bool = True
    # Further summaries of all readings, committed together with the rest of each batch.
    tables: tuple[RunningTable, ...] = ()

    def _stage(self, name: str, batch_id: int) -> None:
        if self.on_stage is not None:
            self.on_stage(name, batch_id)

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of topic rows; safe to call again with the same id."""
        # Batches that the store added itself moved the numbers of those that follow.
        number = batch_id + self.store.last_commit().own_batches
        if self.store.is_committed(number):
            return
        try:
            self._store_messages(messages, number)
        except Exception:
            if self.on_error != "skip":
                raise
            path = self.store.new_path("skipped", number, uuid.uuid4().hex)
            messages.select(*MESSAGE.fieldNames()).write.parquet(path)
            log.exception("batch %s not stored; its messages are kept in %s", batch_id, path)

    def replay_skipped(self) -> None:
        """Store what skipped batches held. Messages that are stored already are passed over, so
        this can be repeated. No stream may write to the store meanwhile."""
        path = f"{self.store.root}/skipped"
        if path_exists(self.store.spark, path):
            messages = self.store.spark.read.schema(MESSAGE) \
                .option("recursiveFileLookup", "true").parquet(path)
            self._store_messages(messages, self.store.last_commit().batch_id + 1, own=True)

    def _store_messages(self, messages: DataFrame, number: int, own: bool = False) -> None:
        prev = self.store.last_commit()
        # Message bytes are kept for rejected rows only, which go to the quarantine.
        cols = [*POSITION, "city", "stored", "event_time", "reason", "accepted", "alert_type",
                *(["broker_time"] if self.tables else []),
                F.when(~F.col("accepted"), F.col("value")).alias("value")]
        decode = dict(high=self.high, low=self.low, max_city_length=self.max_city_length)
        if scan_is_narrow(messages):
            batch = decode_messages(distinct_raw(messages), **decode).select(*cols)
        else:
            batch = one_per_position(decode_messages(messages, **decode).select(*cols))
        self.store_decoded(drop_seen(batch, self.store.seen(), prev.seen_ranges), number, own)

    def store_decoded(self, fresh: DataFrame, number: int, own: bool = False,
                      repaired: bool = False) -> None:
        """Store decoded messages as one batch. `own`: the batch is not one of the stream's.
        `repaired`: their positions are known already, and they leave the quarantine."""
        # Cached (memory and disk) while its outputs are written; a lost block is
        # recomputed from the batch's input.
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._apply(fresh, number, self.store.last_commit(), uuid.uuid4().hex, own, repaired)
        finally:
            fresh.unpersist()

    def _apply(self, fresh: DataFrame, batch_id: int, prev: Commit, attempt: str, own: bool,
               repaired: bool) -> None:
        store = self.store
        seed = store.commits()[min(store.commits())]
        base_reading_id, base_alert_id = seed.last_reading_id, seed.last_alert_id
        alerting = F.col("alert_type").isNotNull()
        counts = fresh.agg(
            F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("readings"),
            F.count_if(alerting).alias("alerts"),
            F.max(F.when(F.col("accepted"), position_id(F.col("partition"), F.col("offset"),
                                                        base_reading_id))).alias("last_reading_id"),
            F.max(F.when(alerting, position_id(F.col("partition"), F.col("offset"),
                                               base_alert_id))).alias("last_alert_id")).first()
        if counts["n"] == 0:
            return
        n_read, n_alert = int(counts["readings"]), int(counts["alerts"])
        c = Commit(batch_id=batch_id, attempt=attempt, committed_at="",
                   last_reading_id=prev.last_reading_id, last_alert_id=prev.last_alert_id,
                   batch_readings=n_read, batch_alerts=n_alert,
                   batch_rejected=int(counts["n"]) - n_read,
                   total_readings=prev.total_readings + n_read,
                   total_alerts=prev.total_alerts + n_alert,
                   state_path=prev.state_path, metrics_path=prev.metrics_path,
                   latest_readings_path=prev.latest_readings_path,
                   latest_alerts_path=prev.latest_alerts_path,
                   own_batches=prev.own_batches + own, running=prev.running)
        if counts["last_reading_id"] is not None:
            c.last_reading_id = max(prev.last_reading_id, int(counts["last_reading_id"]))
        if counts["last_alert_id"] is not None:
            c.last_alert_id = max(prev.last_alert_id, int(counts["last_alert_id"]))
        accepted = fresh.where("accepted").select(
            *POSITION, "city", F.col("stored").alias("temperature"),
            F.col("event_time").alias("timestamp"), "alert_type",
            *(["broker_time"] if self.tables else []))

        # Wave 1: everything that reads only the cached batch, as concurrent jobs.
        wave = {}
        if n_read and self.keep_rows:
            c.readings_path = store.new_path("readings", batch_id, attempt)
            wave["readings"] = lambda: write_by_size(assign_ids(accepted, base_reading_id).select(
                *POSITION, "id", "city", "temperature", "timestamp"), c.readings_path)
        if n_read and n_alert and self.keep_rows:
            c.alerts_path = store.new_path("alerts", batch_id, attempt)
            wave["alerts"] = lambda: write_by_size(
                assign_ids(accepted.where(alerting), base_alert_id).select(
                    *POSITION, "id", "city", "temperature", "alert_type", "timestamp"),
                c.alerts_path)
        if c.batch_rejected and self.keep_rows:
            c.quarantine_path = store.new_path("quarantine", batch_id, attempt)
            wave["quarantine"] = lambda: write_by_size(fresh.where(~F.col("accepted")).select(
                *POSITION, "value", "reason"), c.quarantine_path)
        if repaired:
            c.seen_path, c.seen_ranges = prev.seen_path, prev.seen_ranges
            c.repaired_path = store.new_path("repaired", batch_id, attempt)
            wave["repaired"] = lambda: write_by_size(fresh.select(*POSITION), c.repaired_path)
        else:
            c.seen_path = store.new_path("seen", batch_id, attempt)
            wave["seen"] = lambda: self._write_seen(fresh, c)
        parts = prev.running_parts()
        if n_read:
            for table in self.tables:
                path = store.new_path(f"running/{table.name}", batch_id, attempt)
                wave[table.name] = partial(self._write_running, table, accepted, parts, path)
        self._run_wave(wave, batch_id)
        c.running = json.dumps(parts)

        # Wave 2: state, metrics and serving views, from what wave 1 wrote.
        if n_read and not self.keep_rows:
            self._write_metrics(c, batch_id, attempt, accepted)
        elif n_read:
            def metrics_then_kpis():
                self._write_metrics(c, batch_id, attempt,
                                    store.spark.read.parquet(c.readings_path))
                self._write_kpis(c, batch_id, attempt)

            self._run_wave({"metrics": metrics_then_kpis,
                            "serving": lambda: self._write_latest(c, batch_id, attempt, prev)},
                           batch_id)
            if self.database is not None:
                spark = store.spark
                self.database.write_batch(
                    spark.read.parquet(c.readings_path),
                    spark.read.parquet(c.alerts_path) if c.alerts_path else None,
                    spark.read.parquet(c.metrics_path))
                self._stage("database", batch_id)
        c.committed_at = utc_now_text()
        store.write_commit(c)
        self._stage("commit", batch_id)
        if self.on_commit is not None:
            self.on_commit(store, batch_id)

    def _run_wave(self, jobs: dict, batch_id: int) -> None:
        """Run independent writes as concurrent Spark jobs; fail if any fails."""
        with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
            futures = {name: pool.submit(inheritable_thread_target(self.store.spark)(job))
                       for name, job in jobs.items()}
        for name in jobs:
            futures[name].result()
        for name in STAGES:
            if name in jobs:
                self._stage(name, batch_id)

    def _write_running(self, table: RunningTable, accepted: DataFrame, parts: dict[str, list[str]],
                       path: str) -> None:
        """Add a batch's summary to a running table. Now and then the parts so far become one, so
        that a batch costs about what it holds, and readers find few parts."""
        store, old = self.store, parts.get(table.name, [])
        rows = table.summarise(accepted)
        if not old and table.with_history:
            rows = rows.unionByName(table.summarise(store.history()))
        if len(old) >= PARTS_TO_MERGE:
            rows, old = table.merge(rows.unionByName(store.spark.read.parquet(*old))), []
        rows.write.parquet(path)
        parts[table.name] = [*old, path]

    def _write_seen(self, fresh: DataFrame, c: Commit) -> None:
        store = self.store
        spans = offset_spans(fresh.select(*POSITION))
        whole = F.col("_n") == F.col("last_offset") - F.col("first_offset") + 1
        n_spans, n_whole = spans.agg(F.count(F.lit(1)), F.count_if(whole)).first()
        if n_whole == n_spans:
            # Every partition's offsets in this batch form one run (the usual case).
            new = spans.select("topic", "partition", "first_offset", "last_offset")
        else:
            new = batch_ranges(fresh.select(*POSITION))
        seen = merge_ranges(store.seen().unionByName(new))
        self._write_counted_seen(seen, c)

    def _write_counted_seen(self, seen: DataFrame, c: Commit) -> None:
        # The number of ranges is observed while they are written, not by another job.
        counted = Observation(f"seen-{c.batch_id}-{c.attempt}")
        seen.observe(counted, F.count(F.lit(1)).alias("ranges")).coalesce(1) \
            .write.parquet(c.seen_path)
        c.seen_ranges = int(counted.get["ranges"])

    def _write_metrics(self, c: Commit, batch_id: int, attempt: str, readings: DataFrame) -> None:
        """Merge this batch's per-city (sum, count) into the state; snapshot the averages."""
        store, spark = self.store, self.store.spark
        state = merge_states(store.state(), city_state(readings))
        c.state_path = store.new_path("state", batch_id, attempt)
        state.coalesce(1).write.parquet(c.state_path)
        c.metrics_path = store.new_path("metrics", batch_id, attempt)
        stamp(averages_from_state(spark.read.parquet(c.state_path)), utc_now_text()) \
            .coalesce(1).write.parquet(c.metrics_path)

    def _write_latest(self, c: Commit, batch_id: int, attempt: str, prev: Commit) -> None:
        """Newest rows for serving. The logs only grow, so the newest N overall are the
        newest N of the previous newest N plus this batch."""
        store, spark = self.store, self.store.spark
        cols_r = ["id", "city", "temperature", "timestamp"]
        latest = newest_rows(store.latest_readings(prev.batch_id).unionByName(
            spark.read.parquet(c.readings_path).select(*cols_r)), store.keep_readings)
        c.latest_readings_path = store.new_path("latest_readings", batch_id, attempt)
        latest.coalesce(1).write.parquet(c.latest_readings_path)
        if c.alerts_path:
            cols_a = ["id", "city", "temperature", "alert_type", "timestamp"]
            latest_a = newest_rows(store.latest_alerts(prev.batch_id).unionByName(
                spark.read.parquet(c.alerts_path).select(*cols_a)), store.keep_alerts)
            c.latest_alerts_path = store.new_path("latest_alerts", batch_id, attempt)
            latest_a.coalesce(1).write.parquet(c.latest_alerts_path)

    def _write_kpis(self, c: Commit, batch_id: int, attempt: str) -> None:
        """The serving figures as of this batch: commit totals and the metrics snapshot."""
        store, spark = self.store, self.store.spark
        active = min(c.total_alerts, store.keep_alerts)
        kpi = global_average(spark.read.parquet(c.metrics_path)).select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(utc_now_text()).cast("timestamp_ntz").alias("refreshed_at"),
            F.lit(c.total_readings).cast("long").alias("total_readings"),
            "global_average", F.lit(active).cast("long").alias("active_alerts"),
            F.lit(active > 0).alias("has_alerts"))
        c.kpis_path = store.new_path("kpis", batch_id, attempt)
        kpi.coalesce(1).write.parquet(c.kpis_path)


def start_ingest(spark: SparkSession, messages: DataFrame, root: str,
                 reading_log_path: str | None, alert_log_path: str | None,
                 available_now: bool = True, processing_time: str = "5 seconds",
                 **job_args) -> tuple:
    """Start the ingest query on a streaming frame of topic rows; returns (query, job).

    The checkpoint lives in the store, so restarting with the same `root` resumes
    where the last committed batch ended.
    """
    store = open_store(spark, root)
    store.seed(reading_log_path, alert_log_path)
    job = IngestJob(store, **job_args)
    if job.database is not None:
        job.database.seed(store)
    writer = (messages.writeStream.foreachBatch(job.process_batch)
              .option("checkpointLocation", store.checkpoint)
              .queryName(f"ingest-{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start(), job


def run_ingest_files(spark: SparkSession, messages_path: str, root: str,
                     reading_log_path: str | None, alert_log_path: str | None,
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int = BYTES_PER_TRIGGER, **job_args) -> TelemetryStore:
    """Run the ingest job over all landed message files now present, then stop."""
    stream = read_topic_files(spark, messages_path, max_files_per_trigger, max_bytes_per_trigger)
    query, job = start_ingest(spark, stream, root, reading_log_path, alert_log_path, **job_args)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.store
