"""Trips in time: overlaps of one driver's trips, shifts, and how many trips a city has at once.

Days split every driver and city, so no task holds all trips of either; what
carries over from earlier days is one row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.time import epoch_seconds, utc_date
from ridewatch.operators.trips import trip_summary
from ridewatch.session import stored

DAY = 86_400
#: Days in a long span. A trip of up to this many days is looked up by day, a longer one by such spans.
LONG_SPAN = 64


def _driven_trips(events: DataFrame) -> DataFrame:
    """Completed trips with a driver: trip_id, driver_id, and start ``s`` and end ``e`` in epoch seconds."""
    return trip_summary(events).where("status = 'completed' and driver_id is not null").select(
        "trip_id", "driver_id", epoch_seconds(F.col("first_start")).alias("s"), epoch_seconds(F.col("first_end")).alias("e")
    ).where("s is not null and e is not null")


def _day(seconds: Column, days: int = 1) -> Column:
    return F.floor(seconds / F.lit(DAY * days))


def overlapping_trips(events: DataFrame) -> DataFrame:
    """Pairs of trips that one driver drives at the same time, and for how many seconds.

    Of each pair, the trip that starts later is looked up among the trips in
    progress on its first day. Trips of months or years, as clock errors make them,
    are entered by longer spans, so none takes many rows.
    """
    trips = stored(_driven_trips(events).where("e > s"), "overlaps")
    long = _day(F.col("e") - 1) - _day(F.col("s")) > LONG_SPAN
    level = F.when(long, LONG_SPAN).otherwise(1)
    running = (trips.withColumn("level", level)
               .withColumn("span", F.explode(F.sequence(F.floor(F.col("s") / (DAY * F.col("level"))),
                                                        F.floor((F.col("e") - 1) / (DAY * F.col("level"))))))).alias("x")
    starting = trips.withColumn("level", F.explode(F.array(F.lit(1), F.lit(LONG_SPAN))))
    starting = starting.withColumn("span", F.floor(F.col("s") / (DAY * F.col("level")))).alias("y")
    earlier = (F.col("x.s") < F.col("y.s")) | ((F.col("x.s") == F.col("y.s")) & (F.col("x.trip_id") < F.col("y.trip_id")))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("driver_id", "level", "span")]
    pairs = running.join(starting, [*same, earlier, F.col("x.e") > F.col("y.s")])
    return pairs.select("x.driver_id", F.least("x.trip_id", "y.trip_id").alias("trip_a"),
                        F.greatest("x.trip_id", "y.trip_id").alias("trip_b"),
                        (F.least("x.e", "y.e") - F.col("y.s")).alias("overlap_s"))


def shift_sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions of back-to-back trips of each driver, split where the driver idles for over ``idle_minutes``.

    busy_s counts time with overlapping trips once; a trip that ends before it starts takes no time.
    """
    trips = stored(_driven_trips(events).select("driver_id", "s", F.greatest("s", "e").alias("e"), _day(F.col("s")).alias("day")),
                   "shifts")
    days = Window.partitionBy("driver_id").orderBy("day")
    earlier_days = days.rowsBetween(Window.unboundedPreceding, -1)
    latest = (trips.groupBy("driver_id", "day").agg(F.max("e").alias("latest"))
              .select("driver_id", "day", F.max("latest").over(earlier_days).alias("carried")))
    in_day = Window.partitionBy("driver_id", "day").orderBy("s", "e")
    before = F.greatest(F.max("e").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.col("carried"))
    marked = trips.join(latest, ["driver_id", "day"]).withColumn("before", before)
    opens = F.col("before").isNull() | (F.col("s") > F.col("before") + idle_minutes * 60)
    opened = F.max(F.when(opens, F.col("s"))).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    busy = F.greatest(F.col("e") - F.greatest("s", "before"), F.lit(0))
    parts = (marked.withColumn("opened", opened).groupBy("driver_id", "day", "opened")
             .agg(F.max("e").alias("e"), F.count(F.lit(1)).alias("trips"), F.sum(busy).alias("busy_s")))
    # A day's first trips may belong to a session that an earlier day opened.
    running = Window.partitionBy("driver_id").orderBy("day", F.asc_nulls_first("opened")).rowsBetween(Window.unboundedPreceding, 0)
    sessions = (parts.withColumn("start", F.max("opened").over(running)).groupBy("driver_id", "start")
                .agg(F.max("e").alias("end"), F.sum("trips").alias("trips"), F.sum("busy_s").alias("busy_s")))
    return sessions.select("driver_id", F.timestamp_seconds("start").alias("session_start"),
                           F.timestamp_seconds("end").alias("session_end"), "trips", "busy_s",
                           F.try_divide(F.col("busy_s").cast("double"), F.col("end") - F.col("start")).alias("utilisation"))


def peak_concurrency(events: DataFrame) -> DataFrame:
    """The most trips in progress at once for each city and UTC day with a start, and when that was first reached.

    Starts and ends are summed in order within a day; trips carried over from
    earlier days lift the whole day by the same number.
    """
    trips = trip_summary(events).where("status = 'completed' and first_end > first_start")
    change = F.explode(F.array(F.struct(F.col("first_start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                               F.struct(F.col("first_end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts"))))
    changes = (trips.select("city", change.alias("x")).select("city", utc_date(F.col("x.at")).alias("event_date"), "x.*")
               .groupBy("city", "event_date", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")))
    midnight = F.timestamp_seconds(F.unix_date("event_date") * F.lit(DAY).cast("bigint"))
    none = F.lit(0).cast("bigint")
    changes = (changes.withColumn("x", F.explode(F.array(F.struct("at", "change", "starts"),
                                                         F.struct(midnight.alias("at"), none.alias("change"), none.alias("starts")))))
               .groupBy("city", "event_date", "x.at").agg(F.sum("x.change").alias("change"), F.sum("x.starts").alias("starts")))
    so_far = F.sum("change").over(Window.partitionBy("city", "event_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    daily = (changes.withColumn("high", F.struct(so_far.alias("trips"), (-F.unix_micros("at")).alias("at")))
             .groupBy("city", "event_date").agg(F.max("high").alias("high"), F.sum("change").alias("net"), F.sum("starts").alias("starts")))
    earlier = Window.partitionBy("city").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    return daily.withColumn("carried", carried).where("starts > 0").select(
        "city", "event_date", (F.col("high.trips") + F.col("carried")).alias("peak"),
        F.timestamp_micros(-F.col("high.at")).alias("peak_at"))
