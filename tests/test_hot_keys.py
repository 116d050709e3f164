"""Hot keys: one trip with hundreds of starts and ends, one city with most rows.

The metrics and fraud jobs never build the m x n pairs; these tests check
that their aggregated forms still equal the pair definitions exactly.
"""

import datetime as dt

from pyspark.sql import functions as F

from ridewatch.operators import fraud, metrics
from ridewatch.operators.pairs import completed_pairs, pair_trips
from ridewatch.schemas import TRIP_EVENTS

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)


def _hot_events(spark):
    # Made-up events: trip "hot" repeats 300 starts and 200 ends with varied
    # times and positions; 50 small trips share the same city.
    rows, i = [], 0
    for k in range(300):
        rows.append((i, "trip_started", "hot", "r", f"d{k % 7}", "Big" if k % 5 else None,
                     BASE + dt.timedelta(seconds=k * 17, microseconds=k * 999), 10.0 + (k % 11) * 0.25,
                     20.0 + (k % 3) * 0.5))
        i += 1
    for k in range(200):
        ts = None if k % 23 == 0 else BASE + dt.timedelta(seconds=3000 - k * 29)
        lat = float("nan") if k % 41 == 0 else 10.0 + (k % 13) * 0.25
        rows.append((i, "trip_ended", "hot", "r", "dx", "Big", ts, lat, 20.0 + (k % 4) * 0.5))
        i += 1
    for t in range(50):
        rows.append((i, "trip_started", f"t{t}", "r", f"d{t}", "Big", BASE, 1.0, 1.0))
        rows.append((i + 1, "trip_ended", f"t{t}", "r", f"d{t}", "Big",
                     BASE + dt.timedelta(seconds=30 * t), 1.0 + t * 0.05, 1.0))
        i += 2
    return spark.createDataFrame(rows, TRIP_EVENTS)


def test_metrics_equal_pairs_under_a_hot_trip(spark):
    ev = _hot_events(spark)
    p = pair_trips(ev, "left")
    naive = {(r.city, r.event_date): (r.t, r.s, r.n, r.c) for r in p.groupBy("city", "event_date").agg(
        F.count("trip_id").alias("t"), F.sum("duration_s").alias("s"), F.count("duration_s").alias("n"),
        F.count_if(F.col("end_ts").isNull()).alias("c")).collect()}
    fast = {(r.city, r.event_date): (r.total_trips, r.duration_sum_s, r.timed_pairs, r.cancellations)
            for r in metrics.trip_measures(ev, {"city": F.col("city"),
                                                "event_date": F.to_date("timestamp")}).collect()}
    assert {k: (t, s or 0, n, c) for k, (t, s, n, c) in naive.items()} == fast


def test_alerts_equal_pairs_under_a_hot_trip(spark):
    ev = _hot_events(spark)
    p = completed_pairs(ev)
    static = fraud.static_gps_fires(p.start_lat, p.start_lon, p.end_lat, p.end_lon)
    short = fraud.short_trip_fires(p.duration_s)
    jump = fraud.sudden_jump_fires(p.start_lat, p.start_lon, p.end_lat, p.end_lon)
    naive = set()
    for name, cond in (("Static GPS", static), ("Short Trip", short), ("Sudden Jump", jump)):
        for r in p.where(F.coalesce(cond, F.lit(False))).groupBy("trip_id") \
                .agg(F.min("driver_id").alias("d")).collect():
            naive.add((r.trip_id, name, r.d))
    fast = {(r.trip_id, r.alert_type, r.driver_id) for r in fraud.detect_fraud(ev).collect()}
    assert fast == naive
    assert ("hot", "Sudden Jump", "d0") in fast


def test_trip_with_four_hundred_million_pairs(spark):
    # Made-up events: one trip with 20,000 starts and 20,000 ends, i.e. 4e8
    # pairs, which the metrics and alerts must handle without pairing rows.
    n = 20_000
    base = F.lit("2026-03-01 10:00:00").cast("timestamp")
    ids = spark.range(0, 2 * n)
    events = ids.select(
        F.col("id"),
        F.when(F.col("id") < n, "trip_started").otherwise("trip_ended").alias("event_type"),
        F.lit("hot").alias("trip_id"), F.lit("r").alias("rider_id"),
        F.concat(F.lit("d"), (F.col("id") % 97).cast("string")).alias("driver_id"),
        F.lit("Big").alias("city"),
        F.when(F.col("id") < n, base).otherwise(base + F.expr("INTERVAL 30 SECONDS")).alias("timestamp"),
        F.lit(10.0).alias("lat"), F.lit(20.0).alias("lon"))
    (row,) = metrics.daily_metrics(events).collect()
    assert (row.total_trips, row.cancellations) == (n * n, 0)
    assert row.avg_trip_duration == 0.5
    alerts = {(r.alert_type, r.driver_id) for r in fraud.detect_fraud(events).collect()}
    assert alerts == {("Static GPS", "d0"), ("Short Trip", "d0")}


def test_a_hot_trip_is_split_in_the_fraud_join(spark):
    # Made-up events: a third of all starts are of one trip, each with another driver.
    n = F.col("id")
    hot = n % 3 == 0
    trip = F.when(hot, "hot").otherwise(F.concat(F.lit("t"), (n % 5000).cast("string")))
    rows = spark.range(0, 60000, 1, 16).select(
        "id", F.when((n % 6 == 5) | (n == 0), "trip_ended").otherwise("trip_started").alias("event_type"), trip.alias("trip_id"),
        F.lit("r").alias("rider_id"), F.sha2(n.cast("string"), 256).alias("driver_id"), F.lit("c").alias("city"),
        F.timestamp_seconds(n).alias("timestamp"), n.cast("double").alias("lat"), n.cast("double").alias("lon"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        alerts = fraud.short_trip_alerts(rows)
        alerts.collect()
        assert "skew=true" in alerts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
