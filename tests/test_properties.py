"""Property tests: random small event sets against a pure-Python pair brute force."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridewatch.operators import events as ev
from ridewatch.operators import fraud, metrics
from ridewatch.schemas import EVENT_COLUMNS, TRIP_EVENTS

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, 23, 59, 0, tzinfo=UTC)

coord = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0),
                  st.sampled_from([10.0, 10.5, 11.0, 11.000000000000002, 12.5, -179.9, 179.9]))
event = st.tuples(
    st.sampled_from(["trip_started", "trip_ended", "trip_started", "trip_ended", "Trip_Ended", None]),
    st.sampled_from(["a", "b", "c", "d", None]),
    st.sampled_from(["d1", "d2", None]),
    st.sampled_from(["X", "Y", " x", None]),
    st.one_of(st.none(), st.integers(min_value=-200, max_value=400).map(
        lambda s: BASE + dt.timedelta(seconds=s, microseconds=(s * 7919) % 1_000_000))),
    coord, coord)


def _rows(spark, events):
    # Generated events; every value is made up by the strategy above.
    rows = [(i, t, trip, "r", drv, city, ts, lat, lon)
            for i, (t, trip, drv, city, ts, lat, lon) in enumerate(events)]
    return spark.createDataFrame(rows, TRIP_EVENTS)


def _pairs(events, inner):
    starts = [e for e in events if e[0] == "trip_started"]
    ends = [e for e in events if e[0] == "trip_ended" and e[1] is not None]
    out = []
    for s in starts:
        mine = [e for e in ends if s[1] is not None and e[1] == s[1]]
        if mine:
            out += [(s, e) for e in mine]
        elif not inner:
            out.append((s, None))
    return out


def _secs(ts):
    return None if ts is None else math.floor((ts - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds())


def brute_metrics(events):
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for s, e in _pairs(events, inner=False):
        key = (s[3], None if s[4] is None else s[4].date())
        g = groups[key]
        g[0] += s[1] is not None
        end_ts = None if e is None else e[4]
        g[3] += end_ts is None
        if s[4] is not None and end_ts is not None:
            g[1] += _secs(end_ts) - _secs(s[4])
            g[2] += 1
    return {k: (t, None if n == 0 else d / (60 * n), c) for k, (t, d, n, c) in groups.items()}


def _gt(a, b):
    # Spark ordering: NaN is larger than every number.
    if math.isnan(a):
        return not math.isnan(b)
    return False if math.isnan(b) else a > b


def brute_alerts(events):
    found = defaultdict(set)
    for s, e in _pairs(events, inner=True):
        (_, trip, drv, _, s_ts, s_lat, s_lon), (_, _, _, _, e_ts, e_lat, e_lon) = s, e

        def eq(a, b):
            return a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b)))

        def jump(a, b):
            return a is not None and b is not None and _gt(abs(b - a), 1.0)

        if eq(s_lat, e_lat) and eq(s_lon, e_lon):
            found[(trip, "Static GPS")].add(drv)
        if s_ts is not None and e_ts is not None and _secs(e_ts) - _secs(s_ts) < 60:
            found[(trip, "Short Trip")].add(drv)
        if jump(s_lat, e_lat) or jump(s_lon, e_lon):
            found[(trip, "Sudden Jump")].add(drv)
    return {k: min((d for d in v if d is not None), default=None) for k, v in found.items()}


SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(st.lists(event, min_size=0, max_size=14))
def test_metrics_match_brute_force(spark, events):
    df = _rows(spark, events)
    got = {(r.city, r.event_date): (r.total_trips, r.avg_trip_duration, r.cancellations)
           for r in metrics.daily_metrics(df).collect()}
    want = brute_metrics(events)
    assert got.keys() == want.keys()
    for k, (t, a, c) in want.items():
        gt, ga, gc = got[k]
        assert (gt, gc) == (t, c)
        assert (ga is None and a is None) or abs(ga - a) < 1e-9


@SETTINGS
@given(st.lists(event, min_size=0, max_size=14))
def test_alerts_match_brute_force_and_ignore_partitioning(spark, events):
    df = _rows(spark, events)
    got = {(r.trip_id, r.alert_type): r.driver_id for r in fraud.detect_fraud(df).collect()}
    assert got == brute_alerts(events)
    shuffled = {(r.trip_id, r.alert_type): r.driver_id
                for r in fraud.detect_fraud(df.repartition(3)).collect()}
    assert shuffled == got


@SETTINGS
@given(st.lists(event, min_size=1, max_size=10))
def test_encode_parse_round_trip(spark, events):
    df = _rows(spark, events)
    back = {r.id: tuple(r)[1:] for r in ev.decode_events(ev.encode_events(df)).collect()}
    for r in df.collect():
        for a, b in zip(tuple(r)[1:], back[r.id]):
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), EVENT_COLUMNS


# Made-up events with arbitrary text and extreme doubles.
wild = st.tuples(
    st.one_of(st.none(), st.text(max_size=10)), st.one_of(st.none(), st.text(max_size=10)),
    st.one_of(st.none(), st.text(max_size=10)),
    st.one_of(st.none(), st.integers(min_value=-10**9, max_value=4 * 10**9).map(
        lambda s: dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=s * 1_000_003))),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)))


@SETTINGS
@given(st.lists(wild, min_size=1, max_size=10))
def test_round_trip_of_arbitrary_values(spark, values):
    rows = [(i, t, trip, "r", "d", city, ts, lat, lon) for i, (t, trip, city, ts, lat, lon) in enumerate(values)]
    df = spark.createDataFrame(rows, TRIP_EVENTS)
    back = {r.id: tuple(r)[1:] for r in ev.decode_events(ev.encode_events(df)).collect()}
    for r in df.collect():
        for a, b in zip(tuple(r)[1:], back[r.id]):
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (r, back[r.id])
