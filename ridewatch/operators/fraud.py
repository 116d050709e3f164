"""Fraud rules over paired trip events.

Three independent rules fire on a (start, end) pair of one trip:

* Static GPS  - both coordinates unchanged (exact double equality; NULL never
  matches, NaN equals NaN),
* Short Trip  - whole-second duration under ``min_seconds`` (zero and negative
  included),
* Sudden Jump - either axis moved more than ``max_degrees`` (per axis, no
  wrap at +-180; NaN compares greater than any number, so it fires).

An alert is one row per (trip, rule) with the smallest non-NULL driver among
the starts of the firing pairs.

Alerts are found without materialising the m x n pairs of a trip: ends are
reduced to per-trip extremes (earliest whole second, min and max of each
coordinate), which decide the duration and jump rules for each start exactly
because floating-point subtraction is monotone; the position rule matches
starts against each trip's distinct end positions. Only firing starts reach
the final per-(trip, rule) aggregation. Pair-level hit counts use the pair
join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.time import epoch_seconds, parse_iso_timestamp
from ridewatch.operators.joins import with_spread
from ridewatch.operators.pairs import completed_pairs, duration_seconds, trip_ends, trip_starts
from ridewatch.schemas import SHORT_TRIP, STATIC_GPS, SUDDEN_JUMP, TRIP_ENDED, TRIP_STARTED

DEFAULT_MIN_SECONDS = 60
DEFAULT_MAX_DEGREES = 1.0


def detection_time(detected_at=None) -> Column:
    """The alert timestamp: a fixed instant when given, else the run time.

    Accepts a Column, a datetime (naive means UTC) or ISO-8601 text
    (zone-less means UTC).
    """
    if detected_at is None:
        return F.current_timestamp()
    if isinstance(detected_at, Column):
        return detected_at.cast("timestamp")
    if isinstance(detected_at, str):
        return parse_iso_timestamp(F.lit(detected_at))
    if isinstance(detected_at, _dt.datetime) and detected_at.tzinfo is None:
        detected_at = detected_at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(detected_at).cast("timestamp")


def _beyond(delta: Column, limit: float) -> Column:
    # |delta| > limit, with NaN greater than every number (Spark ordering).
    return (delta > F.lit(limit)) | (delta < F.lit(-limit))


def static_gps_fires(start_lat, start_lon, end_lat, end_lon) -> Column:
    """Pair predicate: both coordinates exactly unchanged."""
    return (start_lat == end_lat) & (start_lon == end_lon)


def short_trip_fires(duration_s: Column, min_seconds: int = DEFAULT_MIN_SECONDS) -> Column:
    """Pair predicate: whole-second duration under ``min_seconds``."""
    return duration_s < F.lit(min_seconds)


def sudden_jump_fires(start_lat, start_lon, end_lat, end_lon,
                      max_degrees: float = DEFAULT_MAX_DEGREES) -> Column:
    """Pair predicate: either axis moved more than ``max_degrees``."""
    return (F.abs(end_lat - start_lat) > F.lit(max_degrees)) | \
           (F.abs(end_lon - start_lon) > F.lit(max_degrees))


@dataclass(frozen=True)
class FraudRule:
    """A rule: its alert type, its description and a predicate over one pair.

    ``fires`` receives the columns of ``pairs.completed_pairs`` (trip_id,
    driver_id, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon,
    duration_s) and returns a boolean Column; NULL counts as not firing.
    """
    alert_type: str
    description: str
    fires: Callable[[DataFrame], Column]


def default_rules(min_seconds: int = DEFAULT_MIN_SECONDS,
                  max_degrees: float = DEFAULT_MAX_DEGREES) -> list[FraudRule]:
    """The three standard rules with their thresholds as parameters."""
    return [
        FraudRule(*STATIC_GPS, lambda p: static_gps_fires(p.start_lat, p.start_lon, p.end_lat, p.end_lon)),
        FraudRule(*SHORT_TRIP, lambda p: short_trip_fires(p.duration_s, min_seconds)),
        FraudRule(*SUDDEN_JUMP, lambda p: sudden_jump_fires(p.start_lat, p.start_lon, p.end_lat,
                                                            p.end_lon, max_degrees)),
    ]


def _alerts_from_hits(hits: DataFrame, detected_at, extra_labels=()) -> DataFrame:
    """(trip_id, alert_type, driver_id) candidate rows -> one alert per key."""
    pairs = [STATIC_GPS, SHORT_TRIP, SUDDEN_JUMP, *extra_labels]
    labels = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return (hits.groupBy("trip_id", "alert_type")
            .agg(F.min("driver_id").alias("driver_id"))
            .select("trip_id", "driver_id", "alert_type",
                    labels[F.col("alert_type")].alias("description"),
                    detection_time(detected_at).alias("timestamp")))


def _static_hits(events: DataFrame) -> DataFrame:
    """Positions at which a trip both starts and ends, with the smallest driver starting there.

    One aggregation finds them, so repeated events of a trip collapse before the
    shuffle. Grouping takes NaN as equal to NaN and -0.0 to 0.0, as the pair predicate does.
    """
    positioned = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("trip_id").isNotNull()
    starts = F.col("event_type") == TRIP_STARTED
    found = (events.where(positioned & F.col("event_type").isin(TRIP_STARTED, TRIP_ENDED)).groupBy("trip_id", "lat", "lon")
             .agg(F.min(F.when(starts, F.col("driver_id"))).alias("driver_id"), F.bool_or(starts).alias("starts"),
                  F.bool_or(~starts).alias("ends")))
    return found.where("starts and ends").select("trip_id", F.lit(STATIC_GPS[0]).alias("alert_type"), "driver_id")


def end_extremes(events: DataFrame) -> DataFrame:
    """Per trip with ends: earliest whole end second and coordinate extremes."""
    return (trip_ends(events).where(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.min(epoch_seconds(F.col("timestamp"))).alias("min_end_sec"),
                 F.min("lat").alias("min_end_lat"), F.max("lat").alias("max_end_lat"),
                 F.min("lon").alias("min_end_lon"), F.max("lon").alias("max_end_lon")))


def _duration_and_jump_hits(events: DataFrame, min_seconds: int, max_degrees: float,
                            extremes: DataFrame | None = None) -> DataFrame:
    """Per start row: which of the short-trip and jump rules fire with some end."""
    ext = extremes if extremes is not None else end_extremes(events)
    starts = trip_starts(events).where(F.col("trip_id").isNotNull()).select(
        "trip_id", "driver_id", epoch_seconds(F.col("timestamp")).alias("start_sec"),
        F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    j = with_spread(starts, "trip_id").join(with_spread(ext, "trip_id"), on=["trip_id", "spread"], how="inner")
    # Some end is short iff the earliest end is; some end jumps iff an extreme does.
    short = F.coalesce(F.col("min_end_sec") - F.col("start_sec") < F.lit(min_seconds), F.lit(False))
    jump = F.coalesce(
        _beyond(F.col("max_end_lat") - F.col("s_lat"), max_degrees)
        | _beyond(F.col("min_end_lat") - F.col("s_lat"), max_degrees)
        | _beyond(F.col("max_end_lon") - F.col("s_lon"), max_degrees)
        | _beyond(F.col("min_end_lon") - F.col("s_lon"), max_degrees), F.lit(False))
    # Explode then drop NULLs (rather than a lambda filter) to stay in generated code.
    fired = F.array(F.when(short, F.lit(SHORT_TRIP[0])), F.when(jump, F.lit(SUDDEN_JUMP[0])))
    return (j.where(short | jump)
            .select("trip_id", "driver_id", F.explode(fired).alias("alert_type"))
            .where(F.col("alert_type").isNotNull())
            .select("trip_id", "alert_type", "driver_id"))


def detect_fraud(events: DataFrame, detected_at=None,
                 min_seconds: int = DEFAULT_MIN_SECONDS,
                 max_degrees: float = DEFAULT_MAX_DEGREES,
                 rules=("Static GPS", "Short Trip", "Sudden Jump"),
                 extremes: DataFrame | None = None,
                 extra_rules: tuple[FraudRule, ...] = ()) -> DataFrame:
    """All alerts: one row per (trip_id, alert_type) over the whole event history.

    Columns: trip_id, driver_id, alert_type, description, timestamp.
    ``rules`` names the standard rules to apply; ``extra_rules`` adds custom
    ``FraudRule``s, evaluated on the pair join. ``extremes`` may pass in a
    precomputed per-trip end summary (see ``end_extremes``) shared with
    other jobs.
    """
    parts = []
    if STATIC_GPS[0] in rules:
        parts.append(_static_hits(events))
    if SHORT_TRIP[0] in rules or SUDDEN_JUMP[0] in rules:
        dj = _duration_and_jump_hits(events, min_seconds, max_degrees, extremes)
        parts.append(dj.where(F.col("alert_type").isin(list(rules))))
    if extra_rules:
        p = completed_pairs(events)
        fired = F.array(*[F.when(F.coalesce(r.fires(p), F.lit(False)), F.lit(r.alert_type))
                          for r in extra_rules])
        parts.append(p.select("trip_id", "driver_id", F.explode(fired).alias("alert_type"))
                     .where(F.col("alert_type").isNotNull())
                     .select("trip_id", "alert_type", "driver_id"))
    if not parts:
        raise ValueError("no rule selected")
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)
    return _alerts_from_hits(hits, detected_at,
                             [(r.alert_type, r.description) for r in extra_rules])


def static_gps_alerts(events: DataFrame, detected_at=None) -> DataFrame:
    """One 'Static GPS' alert per trip with an end exactly at a start position."""
    return detect_fraud(events, detected_at, rules=(STATIC_GPS[0],))


def short_trip_alerts(events: DataFrame, detected_at=None,
                      min_seconds: int = DEFAULT_MIN_SECONDS) -> DataFrame:
    """One 'Short Trip' alert per trip with a pair under ``min_seconds`` whole seconds."""
    return detect_fraud(events, detected_at, min_seconds=min_seconds, rules=(SHORT_TRIP[0],))


def sudden_jump_alerts(events: DataFrame, detected_at=None,
                       max_degrees: float = DEFAULT_MAX_DEGREES) -> DataFrame:
    """One 'Sudden Jump' alert per trip with a pair moving over ``max_degrees`` on an axis."""
    return detect_fraud(events, detected_at, max_degrees=max_degrees, rules=(SUDDEN_JUMP[0],))


def rule_hit_counts(events: DataFrame, min_seconds: int = DEFAULT_MIN_SECONDS,
                    max_degrees: float = DEFAULT_MAX_DEGREES,
                    rules: list[FraudRule] | None = None) -> DataFrame:
    """Pairs each rule fires on, before alerts are reduced to one per trip.

    One row per rule (the three standard ones by default); a rule with no
    hit counts 0. Equal starts of a trip, and equal ends, are counted before they
    are paired, and a pair counts as often as both occur together.
    """
    rules = rules if rules is not None else default_rules(min_seconds, max_degrees)
    times, place = F.col("timestamp"), (F.col("lat"), F.col("lon"))
    starts = trip_starts(events).groupBy("trip_id", "driver_id", times.alias("start_ts"), place[0].alias("start_lat"),
                                         place[1].alias("start_lon")).agg(F.count(F.lit(1)).alias("n_starts"))
    ends = trip_ends(events).groupBy("trip_id", times.alias("end_ts"), place[0].alias("end_lat"),
                                     place[1].alias("end_lon")).agg(F.count(F.lit(1)).alias("n_ends"))
    p = starts.join(ends, "trip_id").withColumn("duration_s", duration_seconds(F.col("start_ts"), F.col("end_ts")))
    counts = p.agg(*[F.coalesce(F.sum(F.when(r.fires(p), F.col("n_starts") * F.col("n_ends"))), F.lit(0)).alias(f"r{i}")
                     for i, r in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r.alert_type).alias("alert_type"), F.col(f"r{i}").cast("bigint").alias("hits"))
        for i, r in enumerate(rules)])))


def first_detections(alerts: DataFrame) -> DataFrame:
    """One stored alert per (trip_id, alert_type): earliest timestamp, then smallest id."""
    ranked = alerts.groupBy("trip_id", "alert_type").agg(
        F.min_by(F.struct(*alerts.columns), F.struct("timestamp", "id")).alias("kept"))
    return ranked.select("kept.*")


def merge_alerts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored alerts (deduplicated, unchanged) plus fresh alerts for new keys only.

    Known alerts keep their id and first detection time; nothing is ever
    deleted. New alerts get ids above all stored ones.
    """
    kept = first_detections(stored).select(
        "id", "trip_id", "driver_id", "alert_type", "description", "timestamp")
    new = fresh.join(kept.select("trip_id", "alert_type"), ["trip_id", "alert_type"], "left_anti")
    top = stored.agg(F.coalesce(F.max("id"), F.lit(-1))).scalar()
    return kept.unionByName(new.withColumn("id", top + 1 + F.monotonically_increasing_id()).select(*kept.columns))
