"""Hand-written edge cases: pairing, fraud rules, metrics and KPIs."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import edge_events
from ridewatch.operators import fraud, metrics, reports
from ridewatch.schemas import TRIP_METRICS

D = dt.date


def test_alerts(spark):
    alerts = fraud.detect_fraud(edge_events(spark), detected_at="2024-03-03 00:00:00").collect()
    got = {(r.alert_type, r.trip_id) for r in alerts}
    assert got == {("Static GPS", t) for t in ("both", "nullts", "static")} | \
        {("Short Trip", t) for t in ("both", "dup", "negative", "s59")} | \
        {("Sudden Jump", t) for t in ("jump", "nulllat", "wrap")}
    assert {r.driver_id for r in alerts} == {"d1"}
    assert {r.description for r in alerts if r.alert_type == "Short Trip"} == {"<1 min duration"}
    assert {r.timestamp for r in alerts} == {dt.datetime(2024, 3, 3)}


def test_rule_hits_count_pairs(spark):
    hits = {r.alert_type: r.hits for r in fraud.rule_hit_counts(edge_events(spark)).collect()}
    assert hits == {"Static GPS": 3, "Short Trip": 7, "Sudden Jump": 3}


def test_rule_hits_zero_rows_kept(spark):
    empty = edge_events(spark).where(F.lit(False))
    assert {r.alert_type: r.hits for r in fraud.rule_hit_counts(empty).collect()} == {
        "Static GPS": 0, "Short Trip": 0, "Sudden Jump": 0}
    assert fraud.detect_fraud(empty).count() == 0


def test_daily_metrics(spark):
    rows = {(r.city, r.event_date): (r.total_trips, r.avg_trip_duration, r.cancellations)
            for r in metrics.daily_metrics(edge_events(spark)).collect()}
    assert rows == {
        ("A", D(2024, 3, 1)): (7, 3.5, 1),
        ("B", D(2024, 3, 1)): (4, 3.0, 0),
        ("A", D(2024, 3, 2)): (6, 2.0, 1),
        ("B", D(2024, 3, 2)): (1, None, 2),
    }


def test_metrics_equal_pair_definition(spark):
    """The pre-aggregated metrics equal a plain pair join and group-by."""
    from ridewatch.operators.pairs import pair_trips
    ev = edge_events(spark)
    p = pair_trips(ev, "left")
    naive = p.groupBy("city", "event_date").agg(
        F.count("trip_id").alias("t"), F.avg("duration_s").alias("a"),
        F.count_if(F.col("end_ts").isNull()).alias("c")).collect()
    fast = metrics.daily_metrics(ev).collect()
    assert {(r.city, r.event_date, r.t, None if r.a is None else r.a / 60, r.c) for r in naive} == \
        {(r.city, r.event_date, r.total_trips, r.avg_trip_duration, r.cancellations) for r in fast}


def _kpis(spark, **kw):
    m = metrics.daily_metrics(edge_events(spark))
    return [tuple(r) for r in reports.latest_kpis(reports.filter_metrics(m, **kw)).collect()]


def test_kpis(spark):
    assert _kpis(spark) == [(D(2024, 3, 2), 7, 1.71, 3)]
    assert _kpis(spark, city="B") == [(D(2024, 3, 2), 1, 0.0, 2)]
    assert _kpis(spark, date_from="2024-03-01", date_to="2024-03-01") == [(D(2024, 3, 1), 11, 3.32, 1)]
    assert _kpis(spark, city="C") == []


def test_kpi_rounding_half_even(spark):
    for mean, expected in [(0.125, 0.12), (1.015, 1.01), (8.345, 8.35)]:
        m = spark.createDataFrame([("A", D(2024, 1, 1), 1, mean, 0)], TRIP_METRICS)
        assert reports.latest_kpis(m).first().avg_trip_duration == expected


def test_kpi_zero_trips(spark):
    m = spark.createDataFrame([("A", D(2024, 1, 1), 0, None, 1)], TRIP_METRICS)
    assert tuple(reports.latest_kpis(m).first()) == (D(2024, 1, 1), 0, 0.0, 1)


def test_custom_rule(spark):
    # A made-up extra rule: trips whose end lies south of the start.
    south = fraud.FraudRule("Heads South", "Ended south of the start", lambda p: p.end_lat < p.start_lat)
    alerts = fraud.detect_fraud(edge_events(spark), rules=(), extra_rules=(south,)).collect()
    assert {(r.trip_id, r.description) for r in alerts} == set()
    north = fraud.FraudRule("Heads North", "Ended north of the start", lambda p: p.end_lat > p.start_lat)
    got = {r.trip_id for r in fraud.detect_fraud(edge_events(spark), rules=(), extra_rules=(north,)).collect()}
    assert got == {"normal", "s59", "s60", "deg1", "jump", "negative", "midnight", "dup"}
    hits = {r.alert_type: r.hits for r in fraud.rule_hit_counts(
        edge_events(spark), rules=[*fraud.default_rules(), north]).collect()}
    assert hits["Static GPS"] == 3 and hits["Heads North"] == 11  # dup: 2 starts x 2 ends


def test_kpi_ignores_nan_means(spark):
    m = spark.createDataFrame([("A", D(2024, 1, 1), 2, float("nan"), 0), ("B", D(2024, 1, 1), 2, 3.0, 1)],
                              TRIP_METRICS)
    assert tuple(reports.latest_kpis(m).first()) == (D(2024, 1, 1), 4, 1.5, 1)
