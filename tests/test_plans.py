"""Physical plans of the core jobs: pushdown, pruning, no Python, few joins."""

import re

import pytest

from ridewatch.operators import fraud, metrics, reports
from ridewatch.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> set:
    cols = set()
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols |= {field.split(":")[0] for field in schema.split(",")}
    return cols


@pytest.fixture(scope="module")
def events(spark, data_root):
    return batch._table(spark, str(data_root / "sf0.01"), "trip_events")


def test_metrics_plan(events):
    plan = _plan(metrics.daily_metrics(events))
    assert "EqualTo(event_type,trip_started)" in plan and "EqualTo(event_type,trip_ended)" in plan
    assert _read_columns(plan) == {"event_type", "trip_id", "city", "timestamp"}
    assert "Python" not in plan
    assert plan.count("HashJoin") + plan.count("SortMergeJoin") == 1


def test_fraud_plan(events):
    plan = _plan(fraud.detect_fraud(events))
    assert "EqualTo(event_type,trip_started)" in plan
    assert _read_columns(plan) == {"event_type", "trip_id", "driver_id", "timestamp", "lat", "lon"}
    assert "Python" not in plan
    # Only the join against per-trip end extremes: positions are compared by one aggregation.
    assert plan.count("HashJoin") + plan.count("SortMergeJoin") == 1


def test_recent_alerts_is_top_k(spark, data_root):
    alerts = batch._table(spark, str(data_root / "sf0.01"), "trip_alerts")
    plan = _plan(reports.recent_alerts(alerts))
    assert "TakeOrderedAndProject" in plan


def test_dashboard_filters_push_down(spark, data_root):
    m = batch._table(spark, str(data_root / "sf0.01"), "trip_metrics")
    plan = _plan(reports.filter_metrics(m, "2026-01-05", "2026-01-09", "Caelport"))
    assert "PushedFilters: [IsNotNull(city), IsNotNull(event_date), GreaterThanOrEqual(event_date" in plan


def test_bucketed_events_pair_without_shuffles(spark, events):
    from ridewatch.sources.tables import store_bucketed_events
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = store_bucketed_events(events, "events_by_trip", buckets=8)
        plain = metrics.daily_metrics(events)
        fast = metrics.daily_metrics(bucketed)
        assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
        final = fast._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert final.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
