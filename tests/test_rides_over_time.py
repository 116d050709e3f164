"""Overlaps, shifts, forecasts, recovery and overdue alarms on events made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fixtures import UTC, ts
from ridewatch.functions.wire import is_json_object
from ridewatch.operators import overlaps
from ridewatch.operators.messages import parse_records
from ridewatch.plans import jobs
from ridewatch.schemas import EVENT_COLUMNS, TOPIC_RECORD, TRIP_EVENTS
from ridewatch.sources.tables import ParquetTable
from ridewatch.streaming.overdue import TRIP_STATES, overdue_trips, start_watch

EPOCH = dt.datetime(2026, 3, 1, tzinfo=UTC)


def trips(spark, spans, driver="d"):
    """One start and one end event for each (start, end) in seconds."""
    rows = []
    for i, (s, e) in enumerate(spans):
        for kind, at in (("trip_started", s), ("trip_ended", e)):
            rows.append((len(rows), kind, f"t{i:03}", "r", driver, "A", EPOCH + dt.timedelta(seconds=at), 1.0, 2.0))
    return spark.createDataFrame(rows, TRIP_EVENTS)


def test_overlaps_and_shifts_reach_over_days(spark):
    day, pick = 86400, random.Random(2)
    spans = [(0, 3 * day), (day + 5, day + 10), (200 * day, 200 * day + 1), (5, 300 * day), (9, 9), (20, 4)]
    spans += [(s, s + pick.randrange(4000)) for s in (pick.randrange(4 * day) for _ in range(60))]
    events = trips(spark, spans)
    plain = {(f"t{i:03}", f"t{j:03}", min(a[1], b[1]) - max(a[0], b[0])) for j, b in enumerate(spans) for i, a in enumerate(spans[:j])
             if min(a[1], b[1]) > max(a[0], b[0])}
    found = [(r.trip_a, r.trip_b, r.overlap_s) for r in overlaps.overlapping_trips(events).collect()]
    assert len(found) == len(plain) and set(found) == plain
    sessions = overlaps.shift_sessions(trips(spark, [(0, 2 * day), (day, day + 1), (2 * day + 1800, 2 * day + 1900), (2 * day + 3701, 2 * day + 3701)]))
    assert [(r.trips, r.busy_s) for r in sessions.orderBy("session_start").collect()] == [(3, 2 * day + 100), (1, 0)]


def test_peak_counts_trips_of_earlier_days_and_ends_first(spark):
    day = 86400
    found = overlaps.peak_concurrency(trips(spark, [(10, 2 * day + 50), (20, 30), (30, 40), (2 * day + 60, 2 * day + 70), (2 * day, 2 * day + 5)]))
    assert [(r.event_date.day, r.peak, r.peak_at.replace(tzinfo=UTC) if r.peak_at.tzinfo is None else r.peak_at) for r in found.orderBy("event_date").collect()] == [
        (1, 2, EPOCH + dt.timedelta(seconds=20)), (3, 2, EPOCH + dt.timedelta(days=2))]


def records(spark, events):
    """Topic records of (event_type, trip_id, event time, record time, driver) tuples."""
    rows = []
    for i, (kind, trip, at, recorded, driver) in enumerate(events):
        value = None if kind is None else json.dumps({"event_type": kind, "trip_id": trip, "driver_id": driver, "timestamp": at}).encode()
        rows.append((None, value, "t", i % 2, i, ts(recorded), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_recovery_adds_each_missing_event_once(spark, scratch_dir):
    lines = [("trip_started", "a", "2026-03-01T10:00:00", "2026-03-01 10:00:01", "d"), ("trip_ended", None, None, "2026-03-01 10:00:02", None)]
    topic = records(spark, lines + lines + [(None, None, None, "2026-03-01 10:00:03", None), ("trip_ended", "a", "2026-03-01T11:00:00", "2026-03-01 11:00:01", "d")])
    stored = parse_records(topic.where("offset = 0"), keep=()).withColumn("id", F.lit(5).cast("bigint")).select("id", *EVENT_COLUMNS)
    table = ParquetTable(spark, f"{scratch_dir}/trip_events", TRIP_EVENTS, stored)
    added = jobs.recover_missed(topic, table).collect()
    assert sorted((r.event_type, r.trip_id or "") for r in added) == [("trip_ended", ""), ("trip_ended", "a")]
    assert all(r.id > 5 for r in added) and table.read().count() == 3
    assert jobs.recover_missed(topic, table).count() == 0


@pytest.mark.parametrize("batches", [1, 3, 12])
def test_overdue_trips_do_not_depend_on_batches(spark, scratch_dir, batches):
    pick = random.Random(7)
    events, clock = [], EPOCH
    for _ in range(60):
        clock += dt.timedelta(minutes=pick.randrange(9))
        kind = pick.choice(["trip_started", "trip_started", "trip_ended", "Trip_started", None])
        started = clock - dt.timedelta(minutes=pick.randrange(3))
        events.append((kind, pick.choice(["a", "b", "c", "d", "e", "f", None]), started.isoformat()[:19], str(clock)[:19], pick.choice(["x", "y", None])))
    events += events[:6]  # delivered again
    limit, newest, expected = dt.timedelta(minutes=20), max(ts(e[3]) for e in events), {}
    for kind, trip, at, _, driver in events:
        if kind == "trip_started" and trip:
            due = ts(at.replace("T", " ")) + limit
            if newest > due and not any(k == "trip_ended" and t == trip and ts(r) <= due for k, t, _, r, _ in events):
                expected[trip, due - limit] = min(filter(None, [expected.get((trip, due - limit)), driver]), default=None)
    size = -(-len(events) // batches)
    for i in range(0, len(events), size):
        records(spark, events[i:i + size]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        stream = spark.readStream.schema(TOPIC_RECORD).parquet(f"{scratch_dir}/topic")
        states = ParquetTable(spark, f"{scratch_dir}/states", TRIP_STATES)
        start_watch(stream, states, f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    found = overdue_trips(states.read(), 20).withColumn("s", F.unix_seconds("started_at")).collect()
    assert {(r.trip_id, r.s): r.driver_id for r in found} == {(t, int(s.timestamp())): d for (t, s), d in expected.items()} and expected


def test_only_one_whole_object_is_json(spark):
    texts = {'{"a":1}': True, ' {"a": [1, {"b": NaN}]} ': True, "{}": True, '{"trip_id":"x"}]}': False, '{"trip_id":"x"}] {"a":1}': False,
             '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False, "null": False, "": False, '{"a":1} x': False, '{"a":1}]': False}
    df = spark.createDataFrame(list(texts.items()), "text string, good boolean")
    assert [r.text for r in df.where(is_json_object(F.col("text")) != F.col("good")).collect()] == []
