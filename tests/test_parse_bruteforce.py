"""parse_wire_messages against an independent Python decoder of the same records."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridewatch.plans import batch

FIELDS = ["event_type", "trip_id", "rider_id", "driver_id", "city"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
UTC = dt.timezone.utc


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return v if isinstance(v, str) else json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _time(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    s = v.replace(" ", "T")
    m = re.match(r"^(.*?)(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$", s)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    frac = (frac[1:] + "000000")[:6] if frac else "000000"
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(microsecond=int(frac))
    except ValueError:
        return None
    if zone in (None, "Z"):
        return t.replace(tzinfo=UTC)
    sign = 1 if zone[0] == "+" else -1
    hh, mm = int(zone[1:3]), int(zone[-2:])
    return (t - sign * dt.timedelta(hours=hh, minutes=mm)).replace(tzinfo=UTC)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def decode(value):
    if value is None:
        return (None,) * 8
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return (None,) * 8
    if not isinstance(obj, dict):
        return (None,) * 8
    loc = obj.get("location")
    lat = _num(loc.get("lat")) if isinstance(loc, dict) else None
    lon = _num(loc.get("lon")) if isinstance(loc, dict) else None
    return tuple(_text(obj.get(f)) for f in FIELDS) + (_time(obj.get("timestamp")), lat, lon)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        a = a if a.tzinfo else a.replace(tzinfo=UTC)
        b = b if b.tzinfo else b.replace(tzinfo=UTC)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_decoder(spark, data_root, folder):
    path = data_root / folder
    table = pq.read_table(path / "ride_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    want = {(r["partition"], r["offset"]): decode(r["value"]) for r in table}
    got = {(r["partition"], r["offset"]): tuple(r)[2:] for r in batch.parse_wire_messages(spark, str(path)).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want
           if not all(_same(x, y) for x, y in zip(got[k], want[k]))]
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lateness_matches_python(spark, data_root, folder):
    path = data_root / folder
    table = pq.read_table(path / "ride_messages.parquet", columns=["timestamp", "value"]).to_pylist()
    per_city = {}
    for r in table:
        event = decode(r["value"])
        if event[5] is None:
            continue
        rec = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=UTC)
        lag = (rec - event[5]) // dt.timedelta(microseconds=1)
        n, late, worst = per_city.get(event[4], (0, 0, None))
        per_city[event[4]] = (n + 1, late + (lag > 15 * 60 * 10**6),
                              lag if worst is None else max(worst, lag))
    got = {r.city: (r.records, r.late, r.max_lag_seconds)
           for r in batch.late_messages_by_city(spark, str(path)).collect()}
    assert set(got) == set(per_city)
    for city, (n, late, worst) in per_city.items():
        assert got[city][:2] == (n, late)
        assert abs(got[city][2] - worst / 1e6) < 1e-6


def _reason(value):
    if value is None:
        return "not_json"
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    etype, trip, _, _, _, ts, lat, lon = decode(value)
    if etype is None or etype.strip().lower() not in ("trip_started", "trip_ended"):
        return "bad_event_type"
    if trip is None or trip.strip() == "":
        return "missing_trip_id"
    if ts is None:
        return "bad_timestamp"
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon) \
            or not -90 <= lat <= 90 or not -180 <= lon <= 180:
        return "bad_location"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_python(spark, data_root, folder):
    from ridewatch.operators.messages import classify_records, rejected_records
    path = data_root / folder
    table = pq.read_table(path / "ride_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    want = {(r["partition"], r["offset"]): _reason(r["value"]) for r in table}
    want = {k: v for k, v in want.items() if v is not None}
    records = batch._table(spark, str(path), "ride_messages")
    got = {(r.partition, r.offset): r.reason for r in rejected_records(classify_records(records)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip_keeps_every_stored_event(spark, data_root, folder):
    from pyspark.sql import functions as F
    from ridewatch.schemas import EVENT_COLUMNS
    path = str(data_root / folder)
    stored = batch._table(spark, path, "trip_events")
    back = batch.publish_parse_roundtrip(spark, path)
    joined = stored.alias("a").join(back.alias("b"), "id", "full_outer")
    assert joined.count() == stored.count()
    for c in EVENT_COLUMNS:
        assert joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0, c


# Made-up wire objects: random text, numbers and nulls in every field,
# missing keys, extra keys and a variety of timestamp spellings.
_any_text = st.one_of(st.none(), st.text(max_size=12), st.integers(-10**6, 10**6))
_any_stamp = st.one_of(
    st.none(), st.text(max_size=10),
    st.tuples(st.integers(2000, 2030), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
              st.integers(0, 59), st.integers(0, 59), st.sampled_from(["", ".5", ".123456", ".1234567"]),
              st.sampled_from(["", "Z", "+02:00", "-05:30"]), st.sampled_from(["T", " "]))
    .map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}{t[8]}{t[3]:02d}:{t[4]:02d}:{t[5]:02d}{t[6]}{t[7]}"))
_any_coord = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64), st.text(max_size=4))
_any_wire = st.fixed_dictionaries(
    {}, optional={"event_type": _any_text, "trip_id": _any_text, "rider_id": _any_text, "driver_id": _any_text,
                  "city": _any_text, "timestamp": _any_stamp, "extra": _any_text,
                  "location": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"lat": _any_coord,
                                                                                      "lon": _any_coord}))})


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_any_wire, min_size=1, max_size=20))
def test_random_messages_parse_like_python(spark, objects):
    from ridewatch.schemas import TOPIC_RECORD
    payloads = [json.dumps(o, ensure_ascii=bool(i % 2)).encode() for i, o in enumerate(objects)]
    rows = [(None, p, "t", 0, i, dt.datetime(2026, 5, 1, tzinfo=UTC), 0) for i, p in enumerate(payloads)]
    from ridewatch.operators.messages import parse_records
    got = {r.offset: tuple(r)[2:] for r in parse_records(spark.createDataFrame(rows, TOPIC_RECORD)).collect()}
    for i, p in enumerate(payloads):
        want = decode(p)
        assert all(_same(a, b) for a, b in zip(got[i], want)), (p, got[i], want)
