"""Driver, rider and city activity and fraud summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.time import utc_date
from ridewatch.operators.metrics import trip_measures
from ridewatch.operators.pairs import trip_starts
from ridewatch.operators.trips import completed_trips
from ridewatch.schemas import SHORT_TRIP, STATIC_GPS, SUDDEN_JUMP


def driver_daily_activity(events: DataFrame) -> DataFrame:
    """Per start driver and UTC start date: trip pairs, cancellations, minutes driven."""
    m = trip_measures(events, {"driver_id": F.col("driver_id"),
                               "event_date": utc_date(F.col("timestamp"))})
    return m.select("driver_id", "event_date",
                    F.col("total_trips").cast("bigint").alias("trips"),
                    F.col("cancellations").cast("bigint").alias("cancellations"),
                    (F.col("duration_sum_s") / F.lit(60.0)).alias("minutes"))


def _type_count(alert_type: str):
    return F.count_if(F.col("alert_type") == F.lit(alert_type)).cast("bigint")


def driver_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per non-NULL driver with alerts: alerts of each type and distinct alerted trips."""
    return (alerts.where(F.col("driver_id").isNotNull())
            .groupBy("driver_id")
            .agg(_type_count(STATIC_GPS[0]).alias("static_gps"),
                 _type_count(SHORT_TRIP[0]).alias("short_trip"),
                 _type_count(SUDDEN_JUMP[0]).alias("sudden_jump"),
                 F.count_distinct("trip_id").cast("bigint").alias("alerted_trips")))


def top_drivers(summary: DataFrame, k: int = 100) -> DataFrame:
    """The k drivers with most alerted trips (ties by driver_id), ranked 1..k.

    The cut is a top-k (no full sort); ranking then runs over k rows only.
    """
    top = summary.orderBy(F.desc("alerted_trips"), F.asc("driver_id")).limit(k)
    w = Window.orderBy(F.desc("alerted_trips"), F.asc("driver_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "driver_id",
                      "alerted_trips").orderBy("rank")


def _alert_flags(alerts: DataFrame) -> DataFrame:
    """One row per alerted trip with a flag per alert type."""
    return alerts.groupBy("trip_id").agg(
        (F.count_if(F.col("alert_type") == STATIC_GPS[0]) > 0).alias("static_gps"),
        (F.count_if(F.col("alert_type") == SHORT_TRIP[0]) > 0).alias("short_trip"),
        (F.count_if(F.col("alert_type") == SUDDEN_JUMP[0]) > 0).alias("sudden_jump"))


def driver_alert_rate(events: DataFrame, alerts: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Per driver: completed trips, those with any alert, and the share alerted."""
    trips = completed_trips(events, ends).where(F.col("driver_id").isNotNull())
    flagged = alerts.select("trip_id").distinct().withColumn("alerted", F.lit(True))
    j = trips.join(flagged, "trip_id", "left")
    return (j.groupBy("driver_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("completed_trips"),
                 F.count_if(F.col("alerted")).cast("bigint").alias("alerted_trips"))
            .withColumn("alert_rate", F.col("alerted_trips") / F.col("completed_trips")))


def city_fraud_rate_daily(events: DataFrame, alerts: DataFrame,
                          ends: DataFrame | None = None) -> DataFrame:
    """Per city and day of each completed trip's earliest start: trips and alerts by type."""
    trips = completed_trips(events, ends)
    j = trips.join(_alert_flags(alerts), "trip_id", "left")

    def flagged(c):
        return F.count_if(F.coalesce(F.col(c), F.lit(False))).cast("bigint")

    any_alert = F.coalesce(F.col("static_gps") | F.col("short_trip") | F.col("sudden_jump"),
                           F.lit(False))
    return (j.groupBy("city", "event_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("completed_trips"),
                 flagged("static_gps").alias("static_gps"),
                 flagged("short_trip").alias("short_trip"),
                 flagged("sudden_jump").alias("sudden_jump"),
                 F.count_if(any_alert).cast("bigint").alias("alerted_trips")))


def rider_driver_pairs(events: DataFrame, min_trips: int = 3) -> DataFrame:
    """Rider and driver pairs sharing at least ``min_trips`` distinct trips."""
    starts = trip_starts(events).where(
        F.col("trip_id").isNotNull() & F.col("rider_id").isNotNull() & F.col("driver_id").isNotNull())
    return (starts.groupBy("rider_id", "driver_id")
            .agg(F.count_distinct("trip_id").cast("bigint").alias("trips"),
                 F.min("timestamp").alias("first_start"), F.max("timestamp").alias("last_start"))
            .where(F.col("trips") >= F.lit(min_trips)))


def active_people_per_city_day(events: DataFrame) -> DataFrame:
    """Exact distinct drivers, riders and trips starting per city and UTC day."""
    starts = trip_starts(events).withColumn("event_date", utc_date(F.col("timestamp")))
    return starts.groupBy("city", "event_date").agg(
        F.count_distinct("driver_id").cast("bigint").alias("drivers"),
        F.count_distinct("rider_id").cast("bigint").alias("riders"),
        F.count_distinct("trip_id").cast("bigint").alias("trips"))


def approx_distinct(c, rsd: float = 0.014):
    """Distinct count from two HyperLogLog++ sketches over differently salted values.

    The larger estimate counts: a collision that hides a value in one sketch
    rarely repeats in the other, so tiny groups come out exact. Two sketches at
    ``rsd=0.014`` (8192 registers each) weigh as much as one at 0.01.
    """
    col = F.col(c) if isinstance(c, str) else c
    a = F.approx_count_distinct(col, rsd)
    b = F.approx_count_distinct(F.concat(F.lit("\u0001"), col), rsd)
    return F.greatest(a, b).cast("double")


def approx_active_people_per_city_day(events: DataFrame, rsd: float = 0.014) -> DataFrame:
    """HyperLogLog++ estimates of distinct drivers and riders per city and UTC day.

    Each group keeps fixed-size sketches, so the whole history aggregates in
    one pass with no distinct-value shuffle.
    """
    starts = trip_starts(events).withColumn("event_date", utc_date(F.col("timestamp")))
    return starts.groupBy("city", "event_date").agg(
        approx_distinct("driver_id", rsd).alias("drivers_approx"),
        approx_distinct("rider_id", rsd).alias("riders_approx"))
