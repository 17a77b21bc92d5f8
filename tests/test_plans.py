"""Plan shape: top-k without a full sort, pruned scans, no Python in the decode."""

from meteoflux.plans import logs, topic


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_readings_is_a_top_k(spark, small):
    p = plan(logs.latest_readings(spark, small))
    assert "TakeOrderedAndProject" in p


def test_decode_stays_in_the_jvm(spark, small):
    p = plan(topic.validate_readings(spark, small))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_scans_read_only_needed_columns(spark, small):
    p = plan(logs.city_averages(spark, small))
    assert "ReadSchema: struct<city:string,temperature:decimal(5,2)>" in p
    p = plan(topic.partition_progress(spark, small))
    assert "key:" not in p.split("ReadSchema")[1].split("\n")[0]


def test_counts_use_partial_aggregation(spark, small):
    p = plan(logs.city_averages(spark, small))
    assert p.count("HashAggregate") >= 2


BATCH_QUERIES = [
    (topic, "decode_payload"), (topic, "parse_payload"), (topic, "validate_readings"),
    (topic, "classify_alerts"), (topic, "filter_anomalies"), (topic, "late_readings"),
    (topic, "partition_progress"), (topic, "quarantine_reason_counts"),
    (topic, "retried_payloads"), (topic, "message_position_duplicates"), (topic, "assign_ids"),
    (logs, "dashboard_kpis"), (logs, "kpi_labels"), (logs, "metrics_by_city"),
    (logs, "metrics_drift"), (logs, "duplicate_readings"), (logs, "key_violations"),
    (logs, "city_spelling_variants"), (logs, "temperature_trend"),
]


def test_no_cross_joins_and_no_python_beyond_the_normal_form(spark, small):
    for mod, name in BATCH_QUERIES:
        p = plan(getattr(mod, name)(spark, small))
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p, name
        if name != "city_spelling_variants":
            assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, name
