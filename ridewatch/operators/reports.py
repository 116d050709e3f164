"""Dashboard reports over the stored metrics and alert tables.

The dashboard filters daily metrics by a date range and a city, shows KPIs
for the latest selected date and a time series, and lists the newest alerts
with a type filter applied after the newest-n cut. Everything here is lazy;
only the caller collects, and only the small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.numeric import round_half_even
from ridewatch.functions.time import utc_wall_clock
from ridewatch.schemas import ALERT_TYPES

METRIC_COLUMNS = ["city", "event_date", "total_trips", "avg_trip_duration", "cancellations"]
DEFAULT_RECENT_ALERTS = 500


def metrics_ordered(metrics: DataFrame) -> DataFrame:
    """All stored metrics, by date then city, NULLs last, binary text order."""
    return metrics.select(*METRIC_COLUMNS).orderBy(
        F.asc_nulls_last("event_date"), F.asc_nulls_last("city"))


def filter_metrics(metrics: DataFrame, date_from=None, date_to=None,
                   city: str | None = None) -> DataFrame:
    """Rows dated within [date_from, date_to] and, if given, of one exact city.

    Omitted bounds default to the first and last stored date, so only undated
    rows fall out. The predicates push down to the table scan.
    """
    cond = F.col("event_date").isNotNull()
    if date_from is not None:
        cond = cond & (F.col("event_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("event_date") <= F.lit(date_to).cast("date"))
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    return metrics.select(*METRIC_COLUMNS).where(cond)


def metric_series(filtered: DataFrame) -> DataFrame:
    """One point per filtered row; with all cities a date repeats per city."""
    return filtered.select("event_date", "total_trips", "avg_trip_duration", "cancellations")


def latest_kpis(filtered: DataFrame) -> DataFrame:
    """Totals for the latest filtered date over all its rows; no row if none.

    The mean is weighted by total_trips: rows with a NULL mean add nothing to
    the numerator but stay in the divisor. It is 0.0 when there are no trips,
    and rounded half to even at two decimals. The products are summed
    exactly (as decimals) so the result does not depend on row order, which
    matters next to rounding ties; products too large for that are summed as
    doubles, and a NaN product adds nothing.
    """
    latest = filtered.agg(F.max("event_date").alias("_latest"))
    rows = filtered.join(F.broadcast(latest), F.col("event_date") == F.col("_latest"), "left_semi")
    product = F.col("avg_trip_duration") * F.col("total_trips")
    exact = product.try_cast("decimal(38,18)")
    sums = rows.groupBy("event_date").agg(
        F.sum("total_trips").alias("total_trips"),
        (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))
         + F.coalesce(F.sum(F.when(exact.isNull() & ~F.isnan(product), product)), F.lit(0.0))).alias("_weighted"),
        F.sum("cancellations").alias("cancellations"))
    mean = F.when(F.col("total_trips") == 0, F.lit(0.0)).otherwise(
        round_half_even(F.coalesce(F.col("_weighted"), F.lit(0.0)) / F.col("total_trips")))
    return sums.select("event_date", F.col("total_trips").cast("bigint").alias("total_trips"),
                       mean.alias("avg_trip_duration"),
                       F.col("cancellations").cast("bigint").alias("cancellations"))


def date_bounds(metrics: DataFrame) -> DataFrame:
    """One row: the first and last stored date (both NULL when none)."""
    return metrics.agg(F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date"))


def city_values(metrics: DataFrame) -> DataFrame:
    """Distinct non-NULL cities, exact spellings, in code point order."""
    return (metrics.where(F.col("city").isNotNull()).select("city").distinct()
            .orderBy("city"))


def recent_alerts(alerts: DataFrame, n: int = DEFAULT_RECENT_ALERTS) -> DataFrame:
    """The newest ``n`` alerts: newest first (NULL first), then trip and type.

    ``ts`` is the detection time as UTC wall-clock time without zone. Spark
    plans this as a top-k (TakeOrderedAndProject), never a full sort.
    """
    return (alerts.orderBy(F.desc_nulls_first("timestamp"), F.asc("trip_id"), F.asc("alert_type"))
            .limit(n)
            .select(utc_wall_clock(F.col("timestamp")).alias("ts"), "trip_id", "driver_id",
                    "alert_type", "description"))


def _listing_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_first("ts"), F.asc("trip_id"), F.asc("alert_type"))


def recent_alerts_by_type(alerts: DataFrame, n: int = DEFAULT_RECENT_ALERTS,
                          alert_type: str | None = None) -> DataFrame:
    """The newest-n listing, then (optionally) one exact alert type."""
    recent = recent_alerts(alerts, n)
    if alert_type is not None:
        recent = recent.where(F.col("alert_type") == F.lit(alert_type))
    return _listing_order(recent)


def alert_type_values(alerts: DataFrame, n: int = DEFAULT_RECENT_ALERTS) -> DataFrame:
    """Distinct alert types among the newest ``n`` alerts, sorted."""
    return (recent_alerts(alerts, n).where(F.col("alert_type").isNotNull())
            .select("alert_type").distinct().orderBy("alert_type"))


def alert_type_counts(alerts: DataFrame, n: int = DEFAULT_RECENT_ALERTS,
                      alert_type: str | None = None) -> DataFrame:
    """Listed alerts in total (first row) and per type, largest first."""
    listed = recent_alerts_by_type(alerts, n, alert_type)
    per_type = listed.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alerts")) \
        .select(F.lit("type").alias("level"), "alert_type", "alerts")
    total = listed.agg(F.count(F.lit(1)).alias("alerts")) \
        .select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("alert_type"),
                "alerts")
    return (total.unionByName(per_type)
            .orderBy(F.when(F.col("level") == "total", 0).otherwise(1),
                     F.desc("alerts"), F.asc_nulls_first("alert_type")))


def alert_runs(alerts: DataFrame) -> DataFrame:
    """Per detector run (all alerts of a run share their timestamp): alerts, trips, types."""
    def typed(t):
        return F.count_if(F.col("alert_type") == F.lit(t)).cast("bigint")
    return (alerts.groupBy(F.col("timestamp").alias("run_ts"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("alerts"),
                 F.count_distinct("trip_id").cast("bigint").alias("trips"),
                 typed(ALERT_TYPES[0]).alias("static_gps"), typed(ALERT_TYPES[1]).alias("short_trip"),
                 typed(ALERT_TYPES[2]).alias("sudden_jump")))
