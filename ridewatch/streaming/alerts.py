"""Continuous fraud alerting as trip events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.operators.fraud import DEFAULT_MAX_DEGREES, DEFAULT_MIN_SECONDS, FraudRule, default_rules
from ridewatch.operators.messages import parse_records
from ridewatch.operators.pairs import duration_seconds, trip_ends, trip_starts


def streaming_alerts(records: DataFrame, min_seconds: int = DEFAULT_MIN_SECONDS,
                     max_degrees: float = DEFAULT_MAX_DEGREES,
                     state_horizon: str | None = None,
                     rules: list[FraudRule] | None = None) -> DataFrame:
    """Alerts raised by a stream-stream join of starts and ends on trip_id.

    Starts and ends are paired however late either arrives (no lateness
    cut, so both join sides keep every event in state), the rules (the
    standard three by default) run on each new pair, and deduplication on
    (trip_id, alert_type) emits each alert once. ``timestamp`` is the
    emission time; ``driver_id`` is the driver of the first firing start.

    ``state_horizon`` (for example ``"2 days"``) bounds the state for long
    runs: events are watermarked by that delay, an end pairs only with starts
    at most that far from it, and alert keys are forgotten after it. Events
    later than the horizon are then dropped, so this trades exactness for
    bounded state and is off by default.
    """
    rules = rules if rules is not None else default_rules(min_seconds, max_degrees)
    events = parse_records(records, keep=())
    if state_horizon:
        events = events.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", state_horizon)
    starts = trip_starts(events).where(F.col("trip_id").isNotNull()).select(
        "trip_id", "driver_id", F.col("timestamp").alias("start_ts"),
        F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"))
    ends = trip_ends(events).where(F.col("trip_id").isNotNull()).select(
        F.col("trip_id").alias("end_trip"), F.col("timestamp").alias("end_ts"),
        F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon"))
    condition = F.col("trip_id") == F.col("end_trip")
    if state_horizon:
        span = F.expr(f"INTERVAL {state_horizon}")
        condition = condition & F.col("end_ts").between(F.col("start_ts") - span, F.col("start_ts") + span)
    pairs = starts.join(ends, condition, "inner").withColumn(
        "duration_s", duration_seconds(F.col("start_ts"), F.col("end_ts")))
    fired = F.array(*[
        F.when(F.coalesce(r.fires(pairs), F.lit(False)),
               F.struct(F.lit(r.alert_type).alias("t"), F.lit(r.description).alias("d")))
        for r in rules])
    hits = (pairs.select("trip_id", "driver_id", "start_ts", F.explode(fired).alias("h"))
            .where(F.col("h").isNotNull()))
    alerts = hits.select("trip_id", "driver_id", "start_ts", F.col("h.t").alias("alert_type"),
                         F.col("h.d").alias("description"))
    if state_horizon:
        alerts = alerts.dropDuplicatesWithinWatermark(["trip_id", "alert_type"])
    else:
        alerts = alerts.dropDuplicates(["trip_id", "alert_type"])
    return alerts.drop("start_ts").withColumn("timestamp", F.current_timestamp())


def start_alerting(records: DataFrame, sink_path: str, checkpoint: str,
                   available_now: bool = False, **rule_params) -> StreamingQuery:
    """Append alerts to a Parquet alert table as they fire (exactly-once file sink)."""
    writer = (streaming_alerts(records, **rule_params).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)
