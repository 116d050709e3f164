"""Report trips whose end has not arrived within a time limit after their start.

The stream keeps each trip's starts and the record time of its first end in
the state store and logs a trip's state whenever a batch changes it. Which trips
are overdue follows from the newest state of each trip and the newest record
time, so it doesn't depend on how the records are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery

from ridewatch.functions.wire import decode_payload, with_wire_event
from ridewatch.schemas import TRIP_ENDED, TRIP_STARTED
from ridewatch.sources.tables import ParquetTable
from ridewatch.streaming.ingest import _trigger

TRIP_STATES = T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("ended_by", T.TimestampType()),
    T.StructField("starts", T.ArrayType(T.StructType([T.StructField("started_at", T.TimestampType()),
                                                      T.StructField("driver_id", T.StringType())]))),
    T.StructField("newest", T.TimestampType()), T.StructField("batch", T.LongType())])


def start_watch(records: DataFrame, states: ParquetTable, checkpoint: str, available_now: bool = False,
                interval: str | None = None) -> StreamingQuery:
    """Log the state of every trip that a batch names; records without a trip only move the time on."""
    event = with_wire_event(records, decode_payload(F.col("value")), ["timestamp"], "e")
    starts = (F.col("e.event_type") == TRIP_STARTED) & F.col("e.trip_id").isNotNull() & F.col("e.timestamp").isNotNull()
    trips = event.groupBy(F.col("e.trip_id").alias("trip_id")).agg(
        F.min(F.when((F.col("e.event_type") == TRIP_ENDED) & F.col("e.trip_id").isNotNull(), F.col("timestamp"))).alias("ended_by"),
        F.collect_set(F.when(starts, F.struct(F.col("e.timestamp").alias("started_at"), "e.driver_id"))).alias("starts"),
        F.max("timestamp").alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        states.write_batch(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    writer = trips.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def overdue_trips(states: DataFrame, limit_minutes: float = 60) -> DataFrame:
    """One alarm for each overdue trip and start, with the smallest driver of that start."""
    newest = states.agg(F.max("newest").alias("now"))
    trips = states.where("trip_id is not null").groupBy("trip_id").agg(F.max_by(F.struct("ended_by", "starts"), "batch").alias("t"))
    starts = trips.select("trip_id", "t.ended_by", F.inline("t.starts")).groupBy("trip_id", "started_at").agg(
        F.min("driver_id").alias("driver_id"), F.max("ended_by").alias("ended_by"))
    due = F.timestamp_micros(F.unix_micros("started_at") + F.lit(round(limit_minutes * 60_000_000)))
    late = (F.col("now") > due) & (F.col("ended_by").isNull() | (F.col("ended_by") > due))
    return starts.join(F.broadcast(newest)).where(late).select("trip_id", "started_at", "driver_id")  # newest is one row
