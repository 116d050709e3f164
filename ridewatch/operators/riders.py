"""Weekly cohorts of riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.time import utc_date
from ridewatch.operators.pairs import trip_starts


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Riders by the week of their first start, and how many of them start a trip in each later week.

    A rider's starts are reduced to distinct weeks first, of which there are few.
    """
    starts = trip_starts(events).where("rider_id is not null and timestamp is not null")
    day = F.unix_date(utc_date(F.col("timestamp")))
    weeks = starts.select("rider_id", F.floor((day + 3) / 7).cast("int").alias("week")).distinct()  # day 0 was a Thursday
    riders = weeks.groupBy("rider_id").agg(F.min("week").alias("cohort"), F.collect_list("week").alias("weeks"))
    active = (riders.select("cohort", F.explode("weeks").alias("week"))
              .groupBy("cohort", (F.col("week") - F.col("cohort")).alias("week_offset")).agg(F.count(F.lit(1)).alias("active_riders")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_riders"))).over(Window.partitionBy("cohort"))
    return active.withColumn("riders", size).select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"), "week_offset", "riders", "active_riders",
        (F.col("active_riders") / F.col("riders")).alias("retention"))
