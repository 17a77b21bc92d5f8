"""The ingest job's tables under one folder, with a commit log.

Layout under `root`:
  readings/, alerts/, quarantine/   rows appended by each batch
  state/                            per-city (sum, count) after each batch
  metrics/                          metrics snapshot after each batch with readings
  seen/                             offset ranges of all positions applied so far
  latest_readings/, latest_alerts/  newest rows of the logs, kept for serving
  kpis/                             the serving figures after each batch
  commits/                          one record per committed batch
  summaries/                        all records up to a batch in one file, now and then
  running/                          summaries of all readings that a job was asked to keep
  repaired/                         positions of messages that left the quarantine
  skipped/                          messages of batches that failed and were skipped
  checkpoint/                       the streaming query's offsets

Every write goes to a folder of its own, `<table>/batch_id=<b>/attempt=<uuid>`, and
nothing is overwritten or deleted. A batch becomes visible only when its commit record
is written, last; the record names the attempt of each table that counts. A batch that
failed half way leaves an attempt no commit names, so readers never see it, and the
replay writes a new attempt. The history the job started from (an existing reading log
and alert log) stays where it is and is read together with the appended rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, asdict

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux import schemas
from meteoflux.config import LATEST_ALERTS_N, LATEST_READINGS_N
from meteoflux.operators.literals import empty_frame, literal_rows

COMMIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("last_reading_id", T.LongType()),
    T.StructField("last_alert_id", T.LongType()),
    T.StructField("batch_readings", T.LongType()),
    T.StructField("batch_alerts", T.LongType()),
    T.StructField("batch_rejected", T.LongType()),
    T.StructField("total_readings", T.LongType()),
    T.StructField("total_alerts", T.LongType()),
    T.StructField("readings_path", T.StringType()),
    T.StructField("alerts_path", T.StringType()),
    T.StructField("quarantine_path", T.StringType()),
    T.StructField("state_path", T.StringType()),
    T.StructField("metrics_path", T.StringType()),
    T.StructField("seen_path", T.StringType()),
    T.StructField("seen_ranges", T.LongType()),
    T.StructField("latest_readings_path", T.StringType()),
    T.StructField("latest_alerts_path", T.StringType()),
    T.StructField("kpis_path", T.StringType()),
    T.StructField("reading_log_path", T.StringType()),
    T.StructField("alert_log_path", T.StringType()),
    T.StructField("own_batches", T.LongType()),
    T.StructField("repaired_path", T.StringType()),
    T.StructField("running", T.StringType()),
])

SEED_BATCH = -1

POINTER = T.StructType([T.StructField("version", T.LongType()),
                        T.StructField("path", T.StringType()),
                        T.StructField("written_at", T.StringType())])

KPI_ROW = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("refreshed_at", T.TimestampNTZType()),
    T.StructField("total_readings", T.LongType()),
    T.StructField("global_average", T.DoubleType()),
    T.StructField("active_alerts", T.LongType()),
    T.StructField("has_alerts", T.BooleanType()),
])


@dataclass
class Commit:
    batch_id: int
    attempt: str
    committed_at: str
    last_reading_id: int
    last_alert_id: int
    batch_readings: int = 0
    batch_alerts: int = 0
    batch_rejected: int = 0
    total_readings: int = 0
    total_alerts: int = 0
    readings_path: str | None = None
    alerts_path: str | None = None
    quarantine_path: str | None = None
    state_path: str | None = None
    metrics_path: str | None = None
    seen_path: str | None = None
    seen_ranges: int = 0
    latest_readings_path: str | None = None
    latest_alerts_path: str | None = None
    kpis_path: str | None = None
    reading_log_path: str | None = None
    alert_log_path: str | None = None
    # Batches so far that the store added itself, between those of the stream.
    own_batches: int = 0
    # Positions whose messages left the quarantine with this batch.
    repaired_path: str | None = None
    # Running tables as JSON: name to the folders that together hold it.
    running: str | None = None

    def __post_init__(self) -> None:
        self.own_batches = self.own_batches or 0

    def running_parts(self) -> dict[str, list[str]]:
        return json.loads(self.running or "{}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def child_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows `prefix` in the names of a folder's entries that start with it."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = [s.getPath().getName() for s in found]
    return [n.removeprefix(prefix) for n in names if n.startswith(prefix)]


def newest_rows(df: DataFrame, n: int) -> DataFrame:
    """The `n` newest rows by (timestamp, id), a global top-k."""
    return df.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(n)


def utc_now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


@dataclass(frozen=True)
class RunningTable:
    """A summary of all readings that the ingest job keeps up to date.

    `summarise` turns accepted readings (schemas.ACCEPTED) into rows, and `merge` makes one summary
    of the rows of several batches. Any split of the readings must give the same after merging.
    """
    name: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    with_history: bool = False


@dataclass
class TelemetryStore:
    spark: SparkSession
    root: str
    keep_readings: int = LATEST_READINGS_N
    keep_alerts: int = LATEST_ALERTS_N
    # Batches after which the commit records so far are written as one file.
    summary_every: int = 200
    _commits: dict = field(default_factory=dict)
    _summed: int | None = None

    # ----- paths -------------------------------------------------------------------
    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def new_path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}/attempt={attempt}"

    # ----- commit log ----------------------------------------------------------------
    def load_commits(self) -> dict:
        """Read the commit log into the driver: the newest summary and the records after it."""
        summaries = [int(n) for n in child_names(self.spark, f"{self.root}/summaries", "upto=")
                     if path_exists(self.spark, f"{self.root}/summaries/upto={n}/_SUCCESS")]
        self._summed = max(summaries, default=None)
        paths = [f"{self.root}/commits/batch_id={n}" for n in child_names(
            self.spark, f"{self.root}/commits", "batch_id=")
            if self._summed is None or int(n) > self._summed]
        if self._summed is not None:
            paths.append(f"{self.root}/summaries/upto={self._summed}")
        rows = self.spark.read.schema(COMMIT).option("recursiveFileLookup", "true") \
            .json(paths).collect() if paths else []
        commits: dict[int, Commit] = {}
        for r in sorted(rows, key=lambda r: (r["batch_id"], r["committed_at"])):
            commits.setdefault(r["batch_id"], Commit(**r.asDict()))
        self._commits = commits
        return commits

    def commits(self) -> dict:
        return self._commits

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._commits

    def last_commit(self) -> Commit:
        if not self._commits:
            raise RuntimeError(f"store {self.root} has no seed; call seed() first")
        return self._commits[max(self._commits)]

    def write_commit(self, c: Commit) -> None:
        path = self.new_path("commits", c.batch_id, c.attempt)
        literal_rows(self.spark, [tuple(asdict(c).values())], COMMIT) \
            .write.mode("errorifexists").json(path)
        self._commits[c.batch_id] = c
        if c.batch_id - (SEED_BATCH if self._summed is None else self._summed) >= self.summary_every:
            self._write_summary(c.batch_id)

    def _write_summary(self, upto: int) -> None:
        """Write all commit records so far as one file. A summary that is cut short has no
        success mark and is passed over."""
        path = f"{self.root}/summaries/upto={upto}"
        if not path_exists(self.spark, path):
            lines = [(json.dumps(asdict(c)),) for c in self._commits.values()]
            self.spark.createDataFrame(lines, "value string").coalesce(1).write.text(path)
        self._summed = upto

    # ----- seeding -------------------------------------------------------------------
    def seed(self, reading_log_path: str | None, alert_log_path: str | None) -> Commit:
        """Start a store on top of an existing reading log and alert log (or none).

        Reads the history once: its last ids, row counts and per-city state. Later
        batches never rescan it.
        """
        from meteoflux.operators.metrics import city_state

        self.load_commits()
        if SEED_BATCH in self._commits:
            return self._commits[SEED_BATCH]
        spark = self.spark
        readings = self._base(reading_log_path, schemas.READING_LOG)
        alerts = self._base(alert_log_path, schemas.ALERT_LOG)
        attempt = uuid.uuid4().hex
        state_path = self.new_path("state", SEED_BATCH, attempt)
        seen_path = self.new_path("seen", SEED_BATCH, attempt)
        latest_r = self.new_path("latest_readings", SEED_BATCH, attempt)
        latest_a = self.new_path("latest_alerts", SEED_BATCH, attempt)
        # Independent reads of the history, run as concurrent jobs.
        jobs = {
            "r": lambda: readings.agg(F.max("id"), F.count(F.lit(1))).first(),
            "a": lambda: alerts.agg(F.max("id"), F.count(F.lit(1))).first(),
            "state": lambda: city_state(readings).coalesce(1).write.parquet(state_path),
            "seen": lambda: empty_frame(spark, schemas.SEEN_RANGES).coalesce(1)
            .write.parquet(seen_path),
            "latest_r": lambda: newest_rows(readings, self.keep_readings).coalesce(1)
            .write.parquet(latest_r),
            "latest_a": lambda: newest_rows(alerts, self.keep_alerts).coalesce(1)
            .write.parquet(latest_a),
        }
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            futures = {k: pool.submit(inheritable_thread_target(spark)(f)) for k, f in jobs.items()}
        done = {k: f.result() for k, f in futures.items()}
        r, a = done["r"], done["a"]
        c = Commit(batch_id=SEED_BATCH, attempt=attempt, committed_at=utc_now_text(),
                   last_reading_id=int(r[0] or 0), last_alert_id=int(a[0] or 0),
                   total_readings=int(r[1]), total_alerts=int(a[1]),
                   state_path=state_path, seen_path=seen_path,
                   latest_readings_path=latest_r, latest_alerts_path=latest_a,
                   reading_log_path=reading_log_path, alert_log_path=alert_log_path)
        self.write_commit(c)
        return c

    def _base(self, path: str | None, schema: T.StructType) -> DataFrame:
        if path is None:
            return empty_frame(self.spark, schema)
        return self.spark.read.parquet(path).select(*schema.fieldNames())

    # ----- committed reads -----------------------------------------------------------
    def _appended(self, attr: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        paths = [getattr(c, attr) for b, c in sorted(self._commits.items())
                 if getattr(c, attr) and (upto is None or b <= upto)]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _as_of(self, upto: int | None) -> Commit:
        if upto is None:
            return self.last_commit()
        return self._commits[max(b for b in self._commits if b <= upto)]

    def appended_readings(self, upto: int | None = None) -> DataFrame:
        return self._appended("readings_path", schemas.APPENDED_READING, upto)

    def batch_readings(self, batch_id: int) -> DataFrame:
        """What one batch appended to the reading log; nothing if it did not commit."""
        commit = self._commits.get(batch_id)
        if commit is None or not commit.readings_path:
            return empty_frame(self.spark, schemas.APPENDED_READING)
        return self.spark.read.schema(schemas.APPENDED_READING).parquet(commit.readings_path)

    def appended_alerts(self, upto: int | None = None) -> DataFrame:
        return self._appended("alerts_path", schemas.APPENDED_ALERT, upto)

    def quarantine(self, upto: int | None = None) -> DataFrame:
        """Rejected messages, without those that a later batch repaired."""
        rows = self._appended("quarantine_path", schemas.QUARANTINE, upto)
        if not any(c.repaired_path for b, c in self._commits.items() if upto is None or b <= upto):
            return rows
        repaired = self._appended("repaired_path", schemas.POSITIONS, upto)
        return rows.join(repaired, schemas.POSITION, "left_anti").select(*rows.columns)

    def running_table(self, table: RunningTable, upto: int | None = None) -> DataFrame:
        """A running table over all readings up to a commit."""
        parts = self._as_of(upto).running_parts().get(table.name)
        if parts:
            return table.merge(self.spark.read.parquet(*parts))
        return table.merge(table.summarise(self.history() if table.with_history else
                                           empty_frame(self.spark, schemas.ACCEPTED)))

    def history(self) -> DataFrame:
        """The reading log that the store started from, in the form of accepted readings."""
        log = self._base(self._commits[SEED_BATCH].reading_log_path, schemas.READING_LOG)
        return log.select(*[F.col(f.name) if f.name in log.columns else
                            F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ACCEPTED])

    def reading_log(self, upto: int | None = None) -> DataFrame:
        """The logical reading log: the history plus every committed appended row."""
        seed = self._commits[SEED_BATCH]
        base = self._base(seed.reading_log_path, schemas.READING_LOG)
        return base.unionByName(self.appended_readings(upto).select(*schemas.READING_LOG.fieldNames()))

    def alert_log(self, upto: int | None = None) -> DataFrame:
        seed = self._commits[SEED_BATCH]
        base = self._base(seed.alert_log_path, schemas.ALERT_LOG)
        return base.unionByName(self.appended_alerts(upto).select(*schemas.ALERT_LOG.fieldNames()))

    def state(self, upto: int | None = None) -> DataFrame:
        return self.spark.read.schema(schemas.CITY_STATE).parquet(self._as_of(upto).state_path)

    def seen(self, upto: int | None = None) -> DataFrame:
        return self.spark.read.schema(schemas.SEEN_RANGES).parquet(self._as_of(upto).seen_path)

    def metrics(self, upto: int | None = None) -> DataFrame:
        """The metrics snapshot as of a commit. Before any batch with readings it is the
        averages of the history, stamped with the time the store was seeded."""
        from meteoflux.operators.metrics import averages_from_state, stamp

        c = self._as_of(upto)
        if not c.metrics_path:
            seed = self._commits[SEED_BATCH]
            return stamp(averages_from_state(self.state(SEED_BATCH)), seed.committed_at)
        return self.spark.read.schema(schemas.CITY_METRICS).parquet(c.metrics_path)

    def serving_figures(self, upto: int | None = None) -> DataFrame:
        """total_readings, global_average, active_alerts, has_alerts as of one commit:
        totals from the commit record, the average from that commit's snapshot."""
        from meteoflux.operators.views import global_average

        c = self._as_of(upto)
        active = min(c.total_alerts, self.keep_alerts)
        return global_average(self.metrics(upto)).select(
            F.lit(c.total_readings).cast("long").alias("total_readings"), "global_average",
            F.lit(active).cast("long").alias("active_alerts"), F.lit(active > 0).alias("has_alerts"))

    def latest_readings(self, upto: int | None = None) -> DataFrame:
        """The newest `keep_readings` rows of the logical reading log."""
        return self.spark.read.schema(schemas.READING_LOG).parquet(
            self._as_of(upto).latest_readings_path)

    def latest_alerts(self, upto: int | None = None) -> DataFrame:
        return self.spark.read.schema(schemas.ALERT_LOG).parquet(self._as_of(upto).latest_alerts_path)

    def kpis(self) -> DataFrame:
        """The serving figures written after every committed batch, one row each."""
        return self._appended("kpis_path", KPI_ROW)

    def batch_totals(self) -> DataFrame:
        """Sums of the per-batch counts over all committed batches (one row)."""
        batches = [c for b, c in self._commits.items() if b != SEED_BATCH]
        totals = (sum(c.batch_readings for c in batches), sum(c.batch_alerts for c in batches),
                  sum(c.batch_rejected for c in batches))
        return literal_rows(self.spark, [totals], T.StructType([
            T.StructField("readings", T.LongType()), T.StructField("alerts", T.LongType()),
            T.StructField("rejected", T.LongType())]))


def open_store(spark: SparkSession, root: str) -> TelemetryStore:
    store = TelemetryStore(spark, root.rstrip("/"))
    store.load_commits()
    return store


@dataclass
class SnapshotTable:
    """A table replaced whole, version by version; readers see one whole version.

    Each version is written to its own folder, then a small pointer record names it.
    The newest pointer wins. Version 0 may name an existing table in place.
    """
    spark: SparkSession
    root: str
    schema: T.StructType

    def _pointers(self) -> list:
        if not path_exists(self.spark, f"{self.root}/pointers"):
            return []
        rows = (self.spark.read.schema(POINTER)
                .option("recursiveFileLookup", "true").json(f"{self.root}/pointers").collect())
        return sorted((r["version"], r["written_at"], r["path"]) for r in rows)

    def _point(self, version: int, path: str) -> None:
        literal_rows(self.spark, [(version, path, utc_now_text())], POINTER) \
            .write.json(f"{self.root}/pointers/v={version}-{uuid.uuid4().hex}")

    def start_from(self, path: str) -> None:
        """Make an existing table version 0, unless versions exist already."""
        if not self._pointers():
            self._point(0, path)

    def replace(self, df: DataFrame) -> int:
        version = (self._pointers()[-1][0] + 1) if self._pointers() else 0
        path = f"{self.root}/versions/v={version}-{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).coalesce(1).write.parquet(path)
        self._point(version, path)
        return version

    def read(self) -> DataFrame:
        ptrs = self._pointers()
        if not ptrs:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.parquet(ptrs[-1][2]).select(*self.schema.fieldNames())
