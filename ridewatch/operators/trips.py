"""One clean row per trip, and per-trip facts derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.time import epoch_seconds, utc_date
from ridewatch.operators.pairs import trip_ends, trip_starts


def earliest_first(ts: Column, tie: Column) -> Column:
    """Ordering key: timestamp ascending with NULL last, then the tie-breaker."""
    return F.struct(ts.isNull(), ts, tie)


def trip_summary(events: DataFrame) -> DataFrame:
    """Per trip_id: status, first start and end, driver, city, duration, row counts.

    status is 'completed' (start and end rows), 'open' (starts only) or
    'orphan' (ends only). Repeated events collapse; the city is that of the
    earliest start (ties by smallest id). Both sides are aggregated per trip
    before a full outer join on the already co-partitioned key.
    """
    starts = (trip_starts(events).where(F.col("trip_id").isNotNull())
              .groupBy("trip_id")
              .agg(F.min("timestamp").alias("first_start"),
                   F.min("driver_id").alias("start_driver"),
                   F.min_by("city", earliest_first(F.col("timestamp"), F.col("id"))).alias("city"),
                   F.count(F.lit(1)).alias("start_rows")))
    ends = (trip_ends(events).where(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.min("timestamp").alias("first_end"),
                 F.min("driver_id").alias("end_driver"),
                 F.count(F.lit(1)).alias("end_rows")))
    j = starts.join(ends, "trip_id", "full_outer")
    has_start = F.col("start_rows").isNotNull()
    has_end = F.col("end_rows").isNotNull()
    status = (F.when(has_start & has_end, "completed").when(has_start, "open").otherwise("orphan"))
    return j.select(
        "trip_id", status.alias("status"),
        F.when(has_start, F.col("start_driver")).otherwise(F.col("end_driver")).alias("driver_id"),
        "city", "first_start", "first_end",
        (epoch_seconds(F.col("first_end")) - epoch_seconds(F.col("first_start"))).alias("duration_s"),
        F.coalesce(F.col("start_rows"), F.lit(0)).cast("bigint").alias("start_rows"),
        F.coalesce(F.col("end_rows"), F.lit(0)).cast("bigint").alias("end_rows"))


def completed_trips(events: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Trips with at least one start and one end row.

    Columns: trip_id, driver_id (smallest non-NULL among starts), city and
    event_date of the earliest start (ties by smallest id, NULL time last).
    ``ends`` may be any per-trip table of trips with ends (such as the end
    statistics shared with the fraud rules), so the ends are scanned once.
    """
    starts = (trip_starts(events).where(F.col("trip_id").isNotNull())
              .groupBy("trip_id")
              .agg(F.min("driver_id").alias("driver_id"),
                   F.min_by(F.struct("city", "timestamp"),
                            earliest_first(F.col("timestamp"), F.col("id"))).alias("first")))
    if ends is None:
        ends = trip_ends(events).where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
    return starts.join(ends.select("trip_id"), "trip_id", "left_semi").select(
        "trip_id", "driver_id", F.col("first.city").alias("city"),
        utc_date(F.col("first.timestamp")).alias("event_date"))
