"""Trip metrics: trips, cancellations and mean duration per group of starts.

The measures are defined over start/end pairs (m starts and n ends of a trip
give m x n pairs; a start without an end is one pair with a NULL end). They
are computed without materialising the pairs: ends are first reduced to one
summary row per trip, starts to one row per (trip, group), and the two are
joined one-to-one. The sums are exact integer sums, so

* total_trips   = pairs with a non-NULL trip_id,
* cancellations = pairs whose end time is NULL (no end, NULL trip_id, or an
                  end with a NULL timestamp),
* mean minutes  = sum of whole-second durations / (60 * number of timed pairs)

equal the pair-level definitions exactly while a trip that repeats its
events thousands of times costs no more than one that does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.time import (
    epoch_seconds, local_date, utc_date, utc_hour_start, week_start,
)
from ridewatch.operators.joins import small_side
from ridewatch.operators.pairs import trip_ends, trip_starts

MEASURE_COLUMNS = ["total_trips", "avg_trip_duration", "cancellations"]


def end_summary(events: DataFrame) -> DataFrame:
    """One row per trip with ends: counts and the sum of whole end seconds."""
    end_sec = epoch_seconds(F.col("timestamp"))
    return (trip_ends(events).where(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("n_ends"),
                 F.count(end_sec).alias("n_timed_ends"),
                 F.coalesce(F.sum(end_sec), F.lit(0)).alias("end_sec_sum")))


def end_statistics(events: DataFrame) -> DataFrame:
    """One row per trip with ends, holding what both metrics and fraud rules need.

    Columns: trip_id, n_ends, n_timed_ends, end_sec_sum (metrics) and
    min_end_sec, min/max_end_lat, min/max_end_lon (fraud rules).
    """
    end_sec = epoch_seconds(F.col("timestamp"))
    return (trip_ends(events).where(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("n_ends"),
                 F.count(end_sec).alias("n_timed_ends"),
                 F.coalesce(F.sum(end_sec), F.lit(0)).alias("end_sec_sum"),
                 F.min(end_sec).alias("min_end_sec"),
                 F.min("lat").alias("min_end_lat"), F.max("lat").alias("max_end_lat"),
                 F.min("lon").alias("min_end_lon"), F.max("lon").alias("max_end_lon")))


def trip_measures(events: DataFrame, keys: dict[str, Column],
                  ends: DataFrame | None = None) -> DataFrame:
    """Additive pair measures per group of start rows.

    ``keys`` maps output column names to expressions over a start row (its
    columns as stored, ``timestamp`` being the start time). Returns the key
    columns plus start_rows, total_trips, cancellations, duration_sum_s and
    timed_pairs, all additive over trips.
    """
    start_sec = epoch_seconds(F.col("timestamp"))
    names = list(keys)
    starts = (trip_starts(events)
              .select("trip_id", start_sec.alias("start_sec"),
                      *[expr.alias(name) for name, expr in keys.items()])
              .groupBy("trip_id", *names)
              .agg(F.count(F.lit(1)).alias("n_starts"),
                   F.count("start_sec").alias("n_timed_starts"),
                   F.coalesce(F.sum("start_sec"), F.lit(0)).alias("start_sec_sum")))
    summary = ends if ends is not None else end_summary(events)
    summary = summary.select("trip_id", "n_ends", "n_timed_ends", "end_sec_sum")
    joined = starts.join(summary, on="trip_id", how="left")
    matched = F.col("n_ends").isNotNull()
    c, k = F.col("n_starts"), F.col("n_timed_starts")
    per_trip = joined.select(
        *names, c.alias("start_rows"),
        F.when(F.col("trip_id").isNull(), F.lit(0))
         .when(matched, c * F.col("n_ends")).otherwise(c).alias("total_trips"),
        F.when(matched, c * (F.col("n_ends") - F.col("n_timed_ends")))
         .otherwise(c).alias("cancellations"),
        F.when(matched, k * F.col("end_sec_sum") - F.col("n_timed_ends") * F.col("start_sec_sum"))
         .otherwise(F.lit(0)).alias("duration_sum_s"),
        F.when(matched, k * F.col("n_timed_ends")).otherwise(F.lit(0)).alias("timed_pairs"))
    return (per_trip.groupBy(*names)
            .agg(F.sum("start_rows").alias("start_rows"),
                 F.sum("total_trips").alias("total_trips"),
                 F.sum("cancellations").alias("cancellations"),
                 F.sum("duration_sum_s").alias("duration_sum_s"),
                 F.sum("timed_pairs").alias("timed_pairs")))


# Additive daily sums from which the metrics table is derived exactly.
METRIC_SUMS = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("start_rows", T.LongType()), T.StructField("total_trips", T.LongType()),
    T.StructField("cancellations", T.LongType()), T.StructField("duration_sum_s", T.LongType()),
    T.StructField("timed_pairs", T.LongType())])
SUM_COLUMNS = ["start_rows", "total_trips", "cancellations", "duration_sum_s", "timed_pairs"]


def daily_sums(events: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Additive daily sums per city and UTC start date (see ``METRIC_SUMS``)."""
    sums = trip_measures(events, {"city": F.col("city"), "event_date": utc_date(F.col("timestamp"))}, ends)
    return sums.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRIC_SUMS.fields])


def fold_sums(sums: DataFrame, *changes: DataFrame, negate: DataFrame | None = None) -> DataFrame:
    """Add (and with ``negate``, subtract) sum tables; groups left without starts vanish."""
    parts = [sums.select(*[f.name for f in METRIC_SUMS.fields])]
    parts += [c.select(*[f.name for f in METRIC_SUMS.fields]) for c in changes]
    if negate is not None:
        parts.append(negate.select("city", "event_date", *[(-F.col(m)).alias(m) for m in SUM_COLUMNS]))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return (merged.groupBy("city", "event_date").agg(*[F.sum(m).cast("bigint").alias(m) for m in SUM_COLUMNS])
            .where(F.col("start_rows") > 0))


def mean_minutes(duration_sum_s: Column, timed_pairs: Column) -> Column:
    """Mean duration in minutes, dividing the exact second sum once; NULL if no pair."""
    return F.try_divide(duration_sum_s.cast("double"), (timed_pairs * F.lit(60)).cast("double"))


def finish(measures: DataFrame, names: list[str]) -> DataFrame:
    """Turn additive measures into the stored metric columns."""
    return measures.select(
        *names,
        F.col("total_trips").cast("bigint").alias("total_trips"),
        mean_minutes(F.col("duration_sum_s"), F.col("timed_pairs")).alias("avg_trip_duration"),
        F.col("cancellations").cast("bigint").alias("cancellations"))


def grouped_metrics(events: DataFrame, keys: dict[str, Column],
                    ends: DataFrame | None = None) -> DataFrame:
    """Stored metric columns for any grouping of start rows."""
    return finish(trip_measures(events, keys, ends), list(keys))


def daily_metrics(events: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Per city (as stored) and UTC start date: the metrics job's table."""
    return grouped_metrics(events, {
        "city": F.col("city"), "event_date": utc_date(F.col("timestamp"))}, ends)


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Per city and start time truncated to the UTC hour."""
    return grouped_metrics(events, {
        "city": F.col("city"), "start_hour": utc_hour_start(F.col("timestamp"))})


def weekly_metrics(events: DataFrame) -> DataFrame:
    """Per city and ISO week (Monday on or before the UTC start date)."""
    return grouped_metrics(events, {
        "city": F.col("city"), "week_start": week_start(utc_date(F.col("timestamp")))})


def daily_metrics_local_date(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily metrics with each start dated in its city's own time zone.

    The city is looked up in the registry by exact name; cities not in it
    (NULL included) are dated in UTC. The registry is a small fixed table,
    broadcast to the starts once its size is checked.
    """
    zones = small_side(cities.select(F.col("name").alias("_zone_city"),
                                     F.col("time_zone").alias("_zone")))
    with_zone = events.join(zones, events["city"] == zones["_zone_city"], "left")
    return grouped_metrics(with_zone, {
        "city": F.col("city"),
        "event_date": local_date(F.col("timestamp"), F.coalesce(F.col("_zone"), F.lit("UTC")))},
        end_summary(events))


def metrics_rollup(events: DataFrame) -> DataFrame:
    """Metrics at four levels: city and date, city, date, and overall.

    The cube runs over the per-(city, date) sums, which is exact because all
    measures are additive; means are recomputed from summed seconds.
    """
    base = trip_measures(events, {
        "city": F.col("city"), "event_date": utc_date(F.col("timestamp"))})
    cubed = (base.cube("city", "event_date")
             .agg(F.grouping_id().alias("_gid"),
                  F.sum("total_trips").alias("total_trips"),
                  F.sum("cancellations").alias("cancellations"),
                  F.sum("duration_sum_s").alias("duration_sum_s"),
                  F.sum("timed_pairs").alias("timed_pairs")))
    level = (F.when(F.col("_gid") == 0, "city_date").when(F.col("_gid") == 1, "city")
             .when(F.col("_gid") == 2, "date").otherwise("all"))
    return finish(cubed.withColumn("level", level), ["level", "city", "event_date"])


def rolling_cancellation_rate(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per city and day: trips and cancellations over the trailing ``days`` days.

    The frame is a date range, so missing days add nothing. A window per city
    holds at most one row per calendar day.
    """
    rows = daily.where(F.col("city").isNotNull() & F.col("event_date").isNotNull())
    w = (Window.partitionBy("city").orderBy(F.unix_date("event_date"))
         .rangeBetween(-(days - 1), 0))
    trips = F.sum("total_trips").over(w)
    cancels = F.sum("cancellations").over(w)
    return rows.select(
        "city", "event_date",
        trips.cast("bigint").alias("trips_7d"),
        cancels.cast("bigint").alias("cancellations_7d"),
        F.try_divide(cancels.cast("double"), trips.cast("double")).alias("rate_7d"))


def day_over_day(daily: DataFrame) -> DataFrame:
    """Per city and day: trips against the city's previous recorded day."""
    rows = daily.where(F.col("city").isNotNull() & F.col("event_date").isNotNull())
    w = Window.partitionBy("city").orderBy("event_date")
    return rows.select(
        "city", "event_date", "total_trips",
        F.lag("event_date").over(w).alias("prev_date"),
        F.lag("total_trips").over(w).alias("prev_trips"),
    ).withColumn("change", F.col("total_trips") - F.col("prev_trips"))


def replace_date_range(stored: DataFrame, fresh: DataFrame, date_from, date_to) -> DataFrame:
    """Stored rows outside [date_from, date_to] (or undated) plus fresh rows inside it."""
    lo, hi = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    keep = stored.where(F.col("event_date").isNull() | ~F.col("event_date").between(lo, hi))
    new = fresh.where(F.col("event_date").between(lo, hi))
    return keep.select(*fresh.columns).unionByName(new)
