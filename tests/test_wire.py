"""Wire messages: permissive parsing, validation reasons and the encode/parse round trip."""

import datetime as dt
import math

from pyspark.sql import functions as F

from fixtures import edge_events
from ridewatch.functions.wire import with_wire_event
from ridewatch.operators import events as ev
from ridewatch.operators.messages import classify_records, parse_records, rejected_records
from ridewatch.schemas import EVENT_COLUMNS, TOPIC_RECORD

UTC = dt.timezone.utc
# A made-up wire message; the tests below derive broken variants from it.
GOOD = ('{"event_type":"trip_started","trip_id":"t1","rider_id":"r1","driver_id":"d1","city":"A",'
        '"timestamp":"2024-03-01T10:00:00.123456","location":{"lat":10.5,"lon":20.25}}')


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    e = with_wire_event(df, F.col("value"), event="e")
    return [tuple(r) for r in e.select(*[F.col("e")[c] for c in EVENT_COLUMNS]).collect()]


def test_valid_message(spark):
    (row,) = _parse(spark, [GOOD])
    assert row == ("trip_started", "t1", "r1", "d1", "A",
                   dt.datetime(2024, 3, 1, 10, 0, 0, 123456), 10.5, 20.25)


def test_variants_keep_other_fields(spark):
    variants = [GOOD.replace("10:00:00.123456", "10:00:00"),
                GOOD.replace("10:00:00.123456", "10:00:00+02:00"),
                GOOD.replace("2024-03-01T10:00:00.123456", "junk"),
                GOOD.replace(',"location":{"lat":10.5,"lon":20.25}', ""),
                GOOD.replace('"lat":10.5', '"lat":"bad"'),
                GOOD.replace('"lat":10.5', '"lat":NaN'),
                GOOD.replace('"trip_id":"t1"', '"trip_id":7'),
                GOOD.replace('"city":"A"', '"city":"A","extra":"x"'),
                GOOD.replace("2024-03-01T10:00:00.123456", "1709287200"),
                GOOD.replace("2024-03-01T10:00:00.123456", "2024-03-01 10:00:00Z"),
                GOOD.replace('"lat":10.5', '"lat":"NaN"'),
                GOOD.replace('"lat":10.5', '"lat":Infinity'),
                GOOD.replace('"lon":20.25', '"lon":"-Infinity"')]
    rows = _parse(spark, variants)
    assert rows[0][5] == dt.datetime(2024, 3, 1, 10)
    assert rows[1][5] == dt.datetime(2024, 3, 1, 8)
    assert rows[2][5] is None and rows[2][1] == "t1"
    assert rows[3][6] is None and rows[3][7] is None and rows[3][0] == "trip_started"
    assert rows[4][6] is None and rows[4][7] == 20.25
    assert math.isnan(rows[5][6])
    assert rows[6][1] == "7"
    assert rows[7][4] == "A"
    assert rows[8][5] is None
    assert rows[9][5] == dt.datetime(2024, 3, 1, 10)
    assert rows[10][6] is None and rows[10][7] == 20.25
    assert rows[11][6] == float("inf")
    assert rows[12][7] is None and rows[12][6] == 10.5


def test_malformed_gives_all_null(spark):
    bad = ["{oops", "{}", "null", "[1, 2]", "", None, GOOD[:60]]
    for row in _parse(spark, bad):
        assert row == (None,) * 8


def test_quarantine_reasons(spark):
    def rec(i, text):
        return (None, None if text is None else text.encode(), "t", 0, i, dt.datetime(2024, 3, 1, tzinfo=UTC), 0)
    texts = [GOOD, None, "{oops", GOOD.replace("trip_started", " Trip_Started\\n"),
             GOOD.replace("trip_started", "trip_paused"), GOOD.replace('"t1"', '"  "'),
             GOOD.replace("2024-03-01T10:00:00.123456", "junk"), GOOD.replace("10.5", "91.0"),
             GOOD.replace('"lat":10.5', '"lat":NaN')]
    records = spark.createDataFrame([rec(i, t) for i, t in enumerate(texts)], TOPIC_RECORD)
    got = {r.offset: r.reason for r in rejected_records(classify_records(records)).collect()}
    assert got == {1: "not_json", 2: "not_json", 4: "bad_event_type", 5: "missing_trip_id",
                   6: "bad_timestamp", 7: "bad_location", 8: "bad_location"}


def test_invalid_utf8_is_replaced(spark):
    records = spark.createDataFrame(
        [(None, b'{"event_type":"trip_started","city":"Caf\xe9"}', "t", 0, 1, None, 0)], TOPIC_RECORD)
    (row,) = parse_records(records).collect()
    assert row.city == "Caf�"


def test_round_trip_keeps_everything(spark):
    events = edge_events(spark).union(spark.createDataFrame(
        [(99, "trip_ended", 'q"uote\\', "ré", None, " Café \t",
          dt.datetime(2024, 3, 1, 10, 0, 0, 1, tzinfo=UTC), float("nan"), -0.0)], edge_events(spark).schema))
    back = ev.decode_events(ev.encode_events(events))
    joined = events.alias("a").join(back.alias("b"), "id")
    for c in EVENT_COLUMNS:
        mismatched = joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count()
        assert mismatched == 0, c


def test_encoded_shape(spark):
    events = edge_events(spark).where(F.col("trip_id") == "s60")
    values = [r.value for r in ev.encode_events(events).orderBy("id").collect()]
    assert values[0].startswith('{"event_type":"trip_started","trip_id":"s60","rider_id":"r1"')
    assert '"timestamp":"2024-03-01T10:00:00.900000"' in values[0]
    assert '"location":{"lat":10.0,"lon":20.0}' in values[0]
    no_fraction = ev.encode_events(edge_events(spark).where(F.col("trip_id") == "normal")).first().value
    assert '"timestamp":"2024-03-01T10:00:00"' in no_fraction


def test_only_one_whole_object_is_an_event(spark):
    """Made-up payloads: text after the object, two objects, and a quoted NaN beside a bare one."""
    from pyspark.sql import functions as F

    from ridewatch.functions.wire import with_wire_event
    good = '{"event_type":"a","location":{"lat":"NaN","lon":NaN}}'
    rows = [(0, good), (1, good + "x"), (2, good + good), (3, good + " "), (4, good + ",1"), (5, good + "]")]
    df = with_wire_event(spark.createDataFrame(rows, "i int, t string"), F.col("t"), keep=["i"])
    got = {r["i"]: r["_event"] for r in df.collect()}
    assert [i for i in range(6) if got[i] and got[i]["event_type"] == "a"] == [0, 3]
    assert got[0]["lat"] is None and got[0]["lon"] != got[0]["lon"]


def test_gaps_beside_lone_offsets(spark):
    from ridewatch.operators.messages import offset_gaps
    rows = [("t", 0, o) for o in (1, 3, 4, 7, 10, 11)]
    got = offset_gaps(spark.createDataFrame(rows, "topic string, partition int, offset long"))
    assert sorted((r.first_missing, r.last_missing) for r in got.collect()) == [(2, 2), (5, 6), (8, 9)]
