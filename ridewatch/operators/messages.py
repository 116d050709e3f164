"""Topic records: parsing, validation, redelivery, offset gaps and lateness.

A record has the Kafka layout (key, value, topic, partition, offset,
timestamp, timestampType). ``value`` holds the wire JSON of one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.text import trim_white_space
from ridewatch.functions.time import utc_hour_start
from ridewatch.functions.wire import decode_payload, with_wire_event
from ridewatch.schemas import EVENT_COLUMNS, TRIP_ENDED, TRIP_STARTED

REJECT_REASONS = ["not_json", "bad_event_type", "missing_trip_id", "bad_timestamp",
                  "bad_location"]


def parse_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One flat event row per record, keeping the named record columns first.

    Malformed payloads give all-NULL event columns; nothing is dropped.
    """
    parsed = with_wire_event(records, decode_payload(F.col("value")), keep, "_e")
    return parsed.select(*keep, *[F.col("_e")[c].alias(c) for c in EVENT_COLUMNS])


def reject_reason(text: Column, event: Column) -> Column:
    """First failed check of a record, in order of precedence; NULL if it passes.

    ``event`` is the parsed struct, which is NULL exactly when the payload is
    not a JSON object, so the payload is not parsed a second time.
    """
    etype = F.lower(trim_white_space(event["event_type"]))
    trip = event["trip_id"]
    lat, lon = event["lat"], event["lon"]
    bad_location = (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
                    | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    return (F.when(text.isNull() | event.isNull(), F.lit("not_json"))
            .when(etype.isNull() | ~etype.isin(TRIP_STARTED, TRIP_ENDED), F.lit("bad_event_type"))
            .when(trip.isNull() | (trim_white_space(trip) == ""), F.lit("missing_trip_id"))
            .when(event["timestamp"].isNull(), F.lit("bad_timestamp"))
            .when(bad_location, F.lit("bad_location")))


def classify_records(records: DataFrame) -> DataFrame:
    """Records with their parsed event columns, payload text and reject reason."""
    parsed = with_wire_event(records, decode_payload(F.col("value")), ["partition", "offset"], "_e")
    event = F.col("_e")
    return parsed.select(
        "partition", "offset", F.col("_wire_text").alias("value_text"),
        reject_reason(F.col("_wire_text"), event).alias("reason"),
        *[event[c].alias(c) for c in EVENT_COLUMNS])


def rejected_records(classified: DataFrame) -> DataFrame:
    """Quarantine rows: partition, offset, reason and the payload as text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("value_text").alias("value"))


def accepted_events(classified: DataFrame) -> DataFrame:
    """Events of records that passed every check, in the flat layout."""
    return classified.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per distinct payload: the first delivery and the number of copies.

    Payloads are compared by SHA-256 digest and length rather than by moving
    the bytes themselves through the shuffle; NULL payloads form one group.
    The kept record is the earliest timestamp, then lowest partition, offset.
    """
    key = F.when(F.col("value").isNull(), F.lit(None)).otherwise(
        F.concat(F.sha2(F.col("value"), 256), F.lit(":"), F.length("value").cast("string")))
    order = F.struct("timestamp", "partition", "offset")
    return (records.select(key.alias("_payload"), "partition", "offset", "timestamp")
            .groupBy("_payload")
            .agg(F.min_by(F.struct("partition", "offset", "timestamp"), order).alias("kept"),
                 F.count(F.lit(1)).alias("copies"))
            .select("kept.partition", "kept.offset", "kept.timestamp",
                    F.col("copies").cast("bigint").alias("copies")))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive present offsets per partition.

    Gap edges are found with two anti-joins (an offset whose successor, or
    predecessor, is absent), so only the edges - not every offset - are
    ordered within a partition.
    """
    present = records.select("topic", "partition", "offset").distinct()
    keys = ["topic", "partition", "offset"]
    shifted_down = present.select("topic", "partition", (F.col("offset") - 1).alias("offset"))
    shifted_up = present.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    # a: present offsets whose successor is missing; b: whose predecessor is missing.
    before_gap = present.join(shifted_down, keys, "left_anti").withColumn("edge", F.lit("a"))
    after_gap = present.join(shifted_up, keys, "left_anti").withColumn("edge", F.lit("b"))
    edges = before_gap.unionByName(after_gap)
    # A lone offset ends one gap (b) before it starts the next (a).
    w = Window.partitionBy("topic", "partition").orderBy("offset", F.desc("edge"))
    nxt = edges.select("topic", "partition", "offset", "edge",
                       F.lead("offset").over(w).alias("next_offset"),
                       F.lead("edge").over(w).alias("next_edge"))
    gaps = nxt.where((F.col("edge") == "a") & (F.col("next_edge") == "b")
                     & (F.col("next_offset") > F.col("offset") + 1))
    return gaps.select(
        "topic", "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("next_offset") - 1).alias("last_missing"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


def _lag_micros(parsed: DataFrame) -> Column:
    return F.unix_micros(F.col("record_ts")) - F.unix_micros(F.col("timestamp"))


def lateness_by_city(records: DataFrame, late_after_seconds: float = 15 * 60) -> DataFrame:
    """Per city as sent: records, records later than the allowance, worst lag."""
    timed = _parsed_with_record_time(records).where(F.col("timestamp").isNotNull())
    lag = _lag_micros(timed)
    return timed.groupBy("city").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > F.lit(int(late_after_seconds * 1_000_000))).alias("late"),
        (F.max(lag) / F.lit(1_000_000.0)).alias("max_lag_seconds"))


def _parsed_with_record_time(records: DataFrame) -> DataFrame:
    staged = records.select(F.col("timestamp").alias("record_ts"), "value")
    return parse_records(staged, keep=("record_ts",))


def lag_quantiles_by_hour(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC record hour: exact record count and approximate lag percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most records / accuracy), so a busy hour never gathers all its lags.
    """
    timed = _parsed_with_record_time(records).where(F.col("timestamp").isNotNull())
    lag_s = _lag_micros(timed) / F.lit(1_000_000.0)
    return (timed.select(utc_hour_start(F.col("record_ts")).alias("record_hour"), lag_s.alias("lag_s"))
            .groupBy("record_hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy).alias("q"))
            .select("record_hour", "records", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")))
