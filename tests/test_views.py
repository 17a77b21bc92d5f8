"""Serving views and figures on small hand-made logs, and reading absent tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from meteoflux.operators import views
from meteoflux.plans import logs
from meteoflux.sources.tables import read_or_empty

LOG = "id bigint, city string, temperature decimal(5,2), timestamp timestamp_ntz"
ALERTS = "id bigint, city string, temperature decimal(5,2), alert_type string, timestamp timestamp_ntz"
METRICS = "city string, avg_temperature decimal(9,6), last_updated timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def readings(spark, n):
    return spark.createDataFrame(
        [(i, f"c{i % 3}", Decimal(i) / 4, T0 + dt.timedelta(minutes=i)) for i in range(1, n + 1)], LOG)


def test_latest_views_and_trend(spark):
    log = readings(spark, 60)
    latest = views.latest_readings(log).orderBy("position").collect()
    assert [r["id"] for r in latest] == list(range(60, 10, -1))
    trend = views.temperature_trend(log).orderBy("position").collect()
    assert [r["id"] for r in trend] == list(range(31, 61))
    recent = views.recent_log(log).orderBy("position").collect()
    assert [r["position"] for r in recent] == list(range(1, 21))
    assert recent[0]["city"] == "c0" and "id" not in recent[0].asDict()


def test_ties_go_to_the_higher_id(spark):
    log = spark.createDataFrame([(1, "a", Decimal("1"), T0), (2, "b", Decimal("2"), T0)], LOG)
    assert [r["id"] for r in views.latest_readings(log).orderBy("position").collect()] == [2, 1]
    assert [r["id"] for r in views.temperature_trend(log).orderBy("position").collect()] == [1, 2]


def test_alert_views_cap_at_twenty(spark):
    alerts = spark.createDataFrame(
        [(i, "a", Decimal("40"), "Extreme Heat Alert", T0 + dt.timedelta(hours=i)) for i in range(25)],
        ALERTS)
    assert views.active_alerts(alerts).first().asDict() == {"active_alerts": 20, "has_alerts": True}
    ids = [r["id"] for r in views.latest_alerts(alerts).collect()]
    assert sorted(ids) == list(range(5, 25))
    assert views.preview_alerts(alerts).count() == 10


def test_global_average_rounds_halves_to_even(spark):
    def glob(values):
        df = spark.createDataFrame([(f"c{i}", Decimal(v), T0) for i, v in enumerate(values)], METRICS)
        return views.global_average(df).first()[0]
    assert glob(["17.25"]) == 17.2
    assert glob(["17.45"]) == 17.4
    assert glob(["17.55"]) == 17.6
    assert glob(["10", "20", "36"]) == 22.0
    assert glob([]) == 0.0


def test_round_temperature_and_labels(spark):
    m = spark.createDataFrame([("a", Decimal("17.250000"), T0), ("b", Decimal("-0.050000"), T0),
                               ("c", Decimal("17.550000"), T0)], METRICS)
    got = {r["city"]: r["rounded"] for r in views.round_temperature(m).collect()}
    assert got["a"] == 17.2 and got["c"] == 17.6 and got["b"] == 0.0
    kpis = spark.createDataFrame([(1234567, -2.5, 20, True)],
                                 "total_readings bigint, global_average double, active_alerts bigint, has_alerts boolean")
    assert views.kpi_labels(kpis).first().asDict() == {
        "total_label": "1,234,567", "average_label": "-2.5 C", "alerts_label": "20"}


def test_absent_tables_read_as_empty(spark, scratch):
    folder = os.path.join(scratch, "nothing-here")
    assert read_or_empty(spark, folder, "reading_log").count() == 0
    assert logs.dashboard_kpis(spark, folder).first().asDict() == {
        "total_readings": 0, "global_average": 0.0, "active_alerts": 0, "has_alerts": False}
    assert logs.total_readings(spark, folder).first()[0] == 0


def test_other_read_failures_raise(spark, scratch):
    spark.createDataFrame([(1, "a")], "id bigint, city string").write.parquet(
        os.path.join(scratch, "reading_log.parquet"))
    with pytest.raises(ValueError):
        read_or_empty(spark, scratch, "reading_log")


def test_metrics_by_city_uses_byte_order(spark):
    m = spark.createDataFrame([("b", Decimal("1"), T0), ("B", Decimal("1"), T0),
                               ("\tz", Decimal("1"), T0), ("é", Decimal("1"), T0),
                               ("a", Decimal("1"), T0)], METRICS)
    got = [r["city"] for r in views.metrics_by_city(m).orderBy("position").collect()]
    assert got == sorted(["b", "B", "\tz", "é", "a"], key=lambda s: s.encode("utf-8"))


def test_create_tables_only_adds_missing_ones(spark, scratch):
    from meteoflux.sources.tables import create_tables, read_table
    assert create_tables(spark, scratch) == ["reading_log", "alert_log", "city_metrics"]
    assert create_tables(spark, scratch) == []
    assert read_table(spark, scratch, "alert_log").count() == 0
    assert logs.dashboard_kpis(spark, scratch).first()["total_readings"] == 0
