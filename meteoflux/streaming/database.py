"""Keep the ingest job's reading log, alert log and metrics in a relational database.

After a batch's files are written and before its commit record, the batch's readings
and alerts are appended to database tables, skipping positions the tables already
hold (so a batch replayed after a failure adds nothing twice), and the metrics table
is truncated and refilled so its declared types and key stay. The history the job
starts from is copied into the tables once, when they are created.

Unlike the Parquet store, database readers can see a batch's rows before its commit
record is written (Spark's JDBC writer commits per task); a replay still adds none of
them twice. Connection settings and credentials are arguments of `JdbcTarget`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meteoflux.sources import jdbc
from meteoflux.streaming.store import TelemetryStore


@dataclass
class DatabaseTables:
    target: jdbc.JdbcTarget
    readings: str = "raw_weather"
    alerts: str = "weather_alerts"
    metrics: str = "weather_metrics"

    def seed(self, store: TelemetryStore) -> None:
        """Create the tables from the store's history if they do not exist yet."""
        spark = store.spark
        for table, frame, ddl in ((self.readings, store.reading_log(-1), jdbc.READING_LOG_DDL),
                                  (self.alerts, store.alert_log(-1), jdbc.ALERT_LOG_DDL)):
            try:
                spark.read.jdbc(self.target.url, table, properties=self._props()).limit(0).collect()
                continue
            except Exception:
                pass
            with_position = frame.selectExpr("CAST(NULL AS string) AS topic",
                                             "CAST(NULL AS int) AS partition",
                                             "CAST(NULL AS bigint) AS offset", "*")
            jdbc.append_rows(with_position, self.target, table, jdbc.POSITION_DDL + "id BIGINT, " + ddl)

    def _props(self) -> dict:
        return {k: v for k, v in self.target.options().items() if k not in ("url", "batchsize")}

    def write_batch(self, readings: DataFrame, alerts: DataFrame | None, metrics: DataFrame) -> None:
        jdbc.append_once(readings, self.target, self.readings,
                         jdbc.POSITION_DDL + "id BIGINT, " + jdbc.READING_LOG_DDL)
        if alerts is not None:
            jdbc.append_once(alerts, self.target, self.alerts,
                             jdbc.POSITION_DDL + "id BIGINT, " + jdbc.ALERT_LOG_DDL)
        jdbc.replace_rows(metrics, self.target, self.metrics, jdbc.CITY_METRICS_DDL)
