"""Pairing trip starts with trip ends.

A trip's start and end are separate events joined on ``trip_id``. Matching
is exact: only ``event_type`` equal to 'trip_started' or 'trip_ended' counts,
a NULL ``trip_id`` never matches, and m starts with n ends give m x n pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.time import epoch_seconds, utc_date
from ridewatch.schemas import TRIP_ENDED, TRIP_STARTED


def trip_starts(events: DataFrame) -> DataFrame:
    """Rows whose event_type is exactly 'trip_started'."""
    return events.where(F.col("event_type") == F.lit(TRIP_STARTED))


def trip_ends(events: DataFrame) -> DataFrame:
    """Rows whose event_type is exactly 'trip_ended'."""
    return events.where(F.col("event_type") == F.lit(TRIP_ENDED))


def duration_seconds(start_ts: Column, end_ts: Column) -> Column:
    """Whole-second duration: each endpoint is floored before subtracting.

    10:00:00.9 to 10:01:00.1 is 60 seconds. NULL if either time is NULL;
    negative when the end precedes the start.
    """
    return epoch_seconds(end_ts) - epoch_seconds(start_ts)


def pair_trips(events: DataFrame, how: str = "inner") -> DataFrame:
    """Join every start with every end of the same trip.

    ``how='inner'`` keeps completed pairs only; ``how='left'`` also keeps each
    start without an end, once, with NULL end columns and ``has_end`` false.
    Columns: trip_id, driver_id, rider_id, city, event_date, start_ts,
    start_lat, start_lon, end_ts, end_lat, end_lon, duration_s, has_end.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    starts = trip_starts(events).select(
        "trip_id", "driver_id", "rider_id", "city",
        F.col("timestamp").alias("start_ts"),
        F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"))
    ends = trip_ends(events).where(F.col("trip_id").isNotNull()).select(
        "trip_id", F.col("timestamp").alias("end_ts"),
        F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon"),
        F.lit(True).alias("has_end"))
    pairs = starts.join(ends, on="trip_id", how=how)
    return pairs.select(
        "trip_id", "driver_id", "rider_id", "city",
        utc_date(F.col("start_ts")).alias("event_date"),
        "start_ts", "start_lat", "start_lon", "end_ts", "end_lat", "end_lon",
        duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_s"),
        F.coalesce(F.col("has_end"), F.lit(False)).alias("has_end"))


def completed_pairs(events: DataFrame) -> DataFrame:
    """Start/end pairs as the fraud rules see them, with whole-second duration."""
    return pair_trips(events, "inner").select(
        "trip_id", "driver_id", "start_ts", "start_lat", "start_lon",
        "end_ts", "end_lat", "end_lon", "duration_s")


def all_pairs(events: DataFrame) -> DataFrame:
    """Every start with each of its ends, or alone; duration in minutes."""
    return pair_trips(events, "left").select(
        "trip_id", "city", "start_ts", "end_ts", "has_end", "event_date",
        (F.col("duration_s") / F.lit(60.0)).alias("duration_min"))
