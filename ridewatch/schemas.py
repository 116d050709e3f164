"""Fixed schemas and labels shared by every job.

Nothing is inferred from data: these are the declared layouts of the wire
event, the stored tables and the trip-request table.
"""

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# JSON event as the producer sends it; the timestamp travels as ISO text.
WIRE_EVENT = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("rider_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("location", LOCATION),
])

# The eight flat event columns, in stored order.
EVENT_COLUMNS = ["event_type", "trip_id", "rider_id", "driver_id", "city",
                 "timestamp", "lat", "lon"]

TRIP_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("rider_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

TRIP_METRICS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("total_trips", T.LongType()),
    T.StructField("avg_trip_duration", T.DoubleType()),
    T.StructField("cancellations", T.LongType()),
])

TRIP_ALERTS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

TRIP_REQUESTS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("rider_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("start_loc", LOCATION),
    T.StructField("end_loc", LOCATION),
])

# Kafka source layout of one topic record.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The two event types the jobs recognise; matching is exact.
TRIP_STARTED = "trip_started"
TRIP_ENDED = "trip_ended"

# Fraud rule labels as stored in the alert table: (alert_type, description).
STATIC_GPS = ("Static GPS", "Started & ended same place")
SHORT_TRIP = ("Short Trip", "<1 min duration")
SUDDEN_JUMP = ("Sudden Jump", "Unrealistic jump")
ALERT_TYPES = [STATIC_GPS[0], SHORT_TRIP[0], SUDDEN_JUMP[0]]

DEFAULT_TOPIC = "trip-events"
