"""Forecast the trips of each city for the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.operators.drivers import active_people_per_city_day

#: Weeks of history looked at, weeks that the forecast may average, and weeks that it is tried on first.
HISTORY, AVERAGED, TRIED = 8, 4, 3
#: Share of the same weekday's mean; the rest is the city's mean over all days.
WEEKDAY_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def _mean(values: Column, first: int, count: int) -> Column:
    return F.aggregate(F.slice(values, first, count), F.lit(0.0), lambda a, b: a + b) / F.lit(count)


def forecast_demand(events: DataFrame, cutoff) -> DataFrame:
    """Trips of every city on each of the seven days after ``cutoff``, from starts up to that day.

    A day is forecast from the same weekday and from all days of the last weeks.
    How many weeks, and how much the weekday counts, is what had the smallest
    squared error over the last weeks of history; last week's value is among
    the choices. Cities have no trips on days without a row.
    """
    last = F.lit(cutoff).cast("date")
    daily = active_people_per_city_day(events.where(F.to_date("timestamp") <= last)).where("city is not null")
    age = F.datediff(last, "event_date")
    slots = (daily.select("city", "trips", age.alias("age")).where(F.col("age") < 7 * HISTORY)
             .groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("age", F.col("trips").cast("double")))).alias("by_age")))
    known = daily.select("city").distinct().join(slots, "city", "left")  # a city may have no recent trips
    weeks = daily.agg(F.least(F.floor((F.max(age) + 1) / 7), F.lit(HISTORY)).alias("weeks"))

    def trips(at: Column) -> Column:
        return F.coalesce(F.col("by_age")[at.cast("int")], F.lit(0.0))

    day = known.select("city", "by_age", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"))
    series = day.select(
        "city", "ahead", F.transform(F.sequence(F.lit(1), F.lit(HISTORY)), lambda k: trips(k * 7 - F.col("ahead"))).alias("same"),
        F.transform(F.sequence(F.lit(0), F.lit(HISTORY - 1)), lambda k: F.aggregate(
            F.sequence(F.lit(0), F.lit(6)), F.lit(0.0), lambda a, d: a + trips(k * 7 + d)) / 7).alias("all")).persist()
    choices = [(n, share) for n in range(1, AVERAGED + 1) for share in WEEKDAY_SHARES]

    def predicted(n: int, share: float, back: int) -> Column:
        return _mean(F.col("same"), back + 1, n) * share + _mean(F.col("all"), back + 1, n) * (1 - share)

    def error(n: int, share: float) -> Column:
        tried = [F.when(F.col("weeks") >= back + n, (F.col("same")[back - 1] - predicted(n, share, back)) ** 2)
                 for back in range(1, TRIED + 1)]
        count = sum(F.when(x.isNotNull(), 1).otherwise(0) for x in tried)
        return F.try_divide(F.sum(sum(F.coalesce(x, F.lit(0.0)) for x in tried)), F.sum(count))

    errors = series.join(F.broadcast(weeks)).agg(*[error(*c).alias(str(i)) for i, c in enumerate(choices)]).first()  # one row
    tried = [(e, i) for i, e in enumerate(errors) if e is not None]
    best = choices[min(tried)[1]] if tried else (1, 1.0)
    return series.select("city", F.date_add(last, F.col("ahead")).alias("event_date"), predicted(*best, 0).alias("predicted_trips"))
