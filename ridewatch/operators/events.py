"""Stored trip events: expansion from trips, wire encoding and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.time import utc_date, utc_hour, weekday_iso
from ridewatch.functions.wire import encode_event_json, with_wire_event
from ridewatch.operators.joins import with_spread
from ridewatch.operators.pairs import trip_ends, trip_starts
from ridewatch.schemas import EVENT_COLUMNS, TRIP_ENDED, TRIP_STARTED


def trips_to_events(trips: DataFrame) -> DataFrame:
    """Two flat events per trip row: its start and its end.

    Repeated trip rows stay repeated; a running trip (NULL end_ts) still
    yields an end row with a NULL timestamp, and a NULL position gives NULL
    coordinates.
    """
    def side(kind, ts, loc):
        return F.struct(F.lit(kind).alias("event_type"), F.col("trip_id"), F.col("rider_id"),
                        F.col("driver_id"), F.col("city"), F.col(ts).alias("timestamp"),
                        F.col(loc)["lat"].alias("lat"), F.col(loc)["lon"].alias("lon"))
    return trips.select(F.inline(F.array(side(TRIP_STARTED, "start_ts", "start_loc"),
                                         side(TRIP_ENDED, "end_ts", "end_loc"))))


def encode_events(events: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Wire JSON text per event, keeping the named columns (by default ``id``)."""
    value = encode_event_json(*[F.col(c) for c in EVENT_COLUMNS])
    return events.select(*keep, value.alias("value"))


def decode_events(encoded: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Parse wire JSON text back into the eight flat event columns."""
    parsed = with_wire_event(encoded, F.col("value"), keep, "_e")
    return parsed.select(*keep, *[F.col("_e")[c].alias(c) for c in EVENT_COLUMNS])


def event_type_profile(events: DataFrame) -> DataFrame:
    """Row count per exact event_type value and whether the jobs recognise it."""
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("event_type", "rows",
                    F.coalesce(F.col("event_type").isin(TRIP_STARTED, TRIP_ENDED),
                               F.lit(False)).alias("recognised")))


def copy_groups(events: DataFrame) -> DataFrame:
    """Events grouped by all eight value columns (NULL = NULL, NaN = NaN).

    Columns: the eight values, ``copies`` (group size) and ``min_id``. As
    copies agree in every value column, the group key is the first stored
    copy's values, so only ids are aggregated (a hash aggregation).
    """
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"))


def duplicate_event_groups(events: DataFrame) -> DataFrame:
    """Groups of two or more stored events equal in every column but id."""
    return (copy_groups(events).where(F.col("copies") >= 2)
            .select("min_id", *EVENT_COLUMNS, F.col("copies").cast("bigint").alias("copies")))


def dedupe_events(events: DataFrame) -> DataFrame:
    """The event table with repeats removed, keeping each first stored copy."""
    return copy_groups(events).select(F.col("min_id").alias("id"), *EVENT_COLUMNS)


def event_quality_daily(events: DataFrame) -> DataFrame:
    """Per UTC event date: rows and counts of each data-quality problem.

    ``repeated`` is rows minus distinct rows ignoring id; it comes from the
    same copy grouping, so the table is aggregated twice in one plan.
    """
    lat, lon = F.col("lat"), F.col("lon")
    bad_position = (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
                    | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    unknown = ~F.coalesce(F.col("event_type").isin(TRIP_STARTED, TRIP_ENDED), F.lit(False))
    copies = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def weighted(flag):
        return F.sum(F.when(flag, n).otherwise(F.lit(0))).cast("bigint")

    return (copies.withColumn("event_date", utc_date(F.col("timestamp")))
            .groupBy("event_date")
            .agg(F.sum(n).cast("bigint").alias("rows"),
                 weighted(unknown).alias("unknown_type"),
                 weighted(F.col("trip_id").isNull()).alias("null_trip_id"),
                 weighted(F.col("city").isNull()).alias("null_city"),
                 weighted(bad_position).alias("bad_position"),
                 (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated")))


def orphan_end_events(events: DataFrame) -> DataFrame:
    """End rows whose trip_id never appears on a start row."""
    starts = trip_starts(events).where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
    ends = trip_ends(events).where(F.col("trip_id").isNotNull())
    return (with_spread(ends, "trip_id").join(with_spread(starts, "trip_id"), ["trip_id", "spread"], "left_anti")
            .select("id", "trip_id", "driver_id", "city", "timestamp"))


def trip_multiplicity(events: DataFrame) -> DataFrame:
    """Trips with more than one start or more than one end, and their pair count."""
    counts = (events.where(F.col("trip_id").isNotNull())
              .groupBy("trip_id")
              .agg(F.count_if(F.col("event_type") == TRIP_STARTED).alias("starts"),
                   F.count_if(F.col("event_type") == TRIP_ENDED).alias("ends")))
    return (counts.where((F.col("starts") > 1) | (F.col("ends") > 1))
            .select("trip_id", F.col("starts").cast("bigint").alias("starts"),
                    F.col("ends").cast("bigint").alias("ends"),
                    (F.col("starts") * F.col("ends")).cast("bigint").alias("pairs")))


def open_trips_as_of(events: DataFrame, as_of=None) -> DataFrame:
    """Trips started but not ended by ``as_of`` and how long they have been open.

    ``as_of`` defaults to the latest stored event time, evaluated as a scalar
    subquery inside the same plan.
    """
    cutoff = (events.agg(F.max("timestamp")).scalar() if as_of is None
              else F.lit(as_of).cast("timestamp"))
    starts = (trip_starts(events)
              .where(F.col("trip_id").isNotNull() & (F.col("timestamp") <= cutoff))
              .groupBy("trip_id")
              .agg(F.min("timestamp").alias("first_start"),
                   F.min("driver_id").alias("driver_id"),
                   F.min_by("city", F.struct("timestamp", "id")).alias("city")))
    ended = (trip_ends(events)
             .where(F.col("trip_id").isNotNull() & (F.col("timestamp") <= cutoff))
             .select("trip_id").distinct())
    open_ = starts.join(ended, "trip_id", "left_anti")
    minutes = F.floor((F.unix_micros(cutoff) - F.unix_micros(F.col("first_start")))
                      / F.lit(60_000_000)).cast("bigint")
    return open_.select("trip_id", "driver_id", "city", "first_start", minutes.alias("open_minutes"))


def start_heatmap(events: DataFrame) -> DataFrame:
    """Trip starts per city, ISO weekday (1 = Monday) and UTC hour; untimed starts skipped."""
    starts = trip_starts(events).where(F.col("timestamp").isNotNull())
    return (starts.groupBy("city", weekday_iso(utc_date(F.col("timestamp"))).alias("weekday"),
                           utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("starts")))
