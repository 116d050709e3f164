"""Small hand-written inputs for edge-case tests (all values made up for the tests)."""

import datetime as dt

from ridewatch.schemas import TRIP_EVENTS

UTC = dt.timezone.utc


def ts(text):
    if not text:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


# event_type, trip_id, rider_id, driver_id, city, timestamp, lat, lon
EDGE_EVENTS = """\
trip_started,normal,r1,d1,A,2024-03-01 10:00:00,10,20
trip_ended,normal,r1,d1,A,2024-03-01 10:10:00,10.5,20.5
trip_started,static,r1,d1,A,2024-03-01 10:00:00,10,20
trip_ended,static,r1,d0,B,2024-03-01 10:05:00,10,20
trip_started,s59,r1,d1,A,2024-03-01 10:00:00,10,20
trip_ended,s59,r1,d1,A,2024-03-01 10:00:59,10.5,20
trip_started,s60,r1,d1,A,2024-03-01 10:00:00.9,10,20
trip_ended,s60,r1,d1,A,2024-03-01 10:01:00.1,10.5,20
trip_started,deg1,r1,d1,A,2024-03-01 10:00:00,10,20
trip_ended,deg1,r1,d1,A,2024-03-01 10:02:00,11,21
trip_started,jump,r1,d1,A,2024-03-01 10:00:00,10,20
trip_ended,jump,r1,d1,A,2024-03-01 10:02:01,11.5,20
trip_started,open,r1,d1,A,2024-03-01 10:00:00,10,20
trip_started,both,r1,d1,B,2024-03-01 10:00:00,10,20
trip_ended,both,r1,d1,B,2024-03-01 10:00:30,10,20
trip_started,negative,r1,d1,B,2024-03-01 10:01:30,10,20
trip_ended,negative,r1,d1,B,2024-03-01 10:00:00,10.5,20
trip_started,wrap,r1,d1,B,2024-03-01 10:00:00,10,179.9
trip_ended,wrap,r1,d1,B,2024-03-01 10:05:00,10,-179.9
trip_started,midnight,r1,d1,B,2024-03-01 23:58:00,10,20
trip_ended,midnight,r1,d1,B,2024-03-02 00:06:00,10.5,20
trip_started,dup,r1,d2,A,2024-03-02 10:00:00,10,20
trip_started,dup,r1,d1,A,2024-03-02 10:00:00,10,20
trip_ended,dup,r1,d1,A,2024-03-02 10:00:30,10.5,20
trip_ended,dup,r1,d1,A,2024-03-02 10:00:30,10.5,20
trip_started,nulllat,r1,d1,A,2024-03-02 10:00:00,10,20
trip_ended,nulllat,r1,d1,A,2024-03-02 10:08:00,,22
trip_started,nullts,r1,d1,A,2024-03-02 10:00:00,10,20
trip_ended,nullts,r1,d1,A,,10,20
trip_started,paused,r1,d1,B,2024-03-02 10:00:00,10,20
trip_paused,paused,r1,d1,B,2024-03-02 10:00:10,10,20
trip_started,,r1,d1,B,2024-03-02 10:00:00,10,20
trip_ended,,r1,d1,B,2024-03-02 10:00:10,10,20
trip_ended,orphan,r1,d1,B,2024-03-02 10:00:00,10,20
,,,,,,,
"""


def _value(v, kind):
    if v == "":
        return None
    return float(v) if kind == "d" else v


def edge_events(spark):
    rows = []
    for i, line in enumerate(EDGE_EVENTS.strip().splitlines()):
        f = line.split(",")
        rows.append((i, _value(f[0], "s"), _value(f[1], "s"), _value(f[2], "s"), _value(f[3], "s"),
                     _value(f[4], "s"), ts(f[5]), _value(f[6], "d"), _value(f[7], "d")))
    return spark.createDataFrame(rows, TRIP_EVENTS)
