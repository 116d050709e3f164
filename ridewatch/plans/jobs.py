"""Table-maintaining jobs over versioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.time import utc_date
from ridewatch.operators.fraud import detect_fraud, first_detections, merge_alerts
from ridewatch.operators.messages import accepted_events, classify_records, parse_records, rejected_records
from ridewatch.operators.metrics import (
    METRIC_SUMS, daily_metrics, daily_sums, end_statistics, end_summary, finish, fold_sums,
    replace_date_range,
)
from ridewatch.operators.pairs import trip_starts
from ridewatch.schemas import EVENT_COLUMNS, TRIP_ALERTS, TRIP_EVENTS, TRIP_METRICS
from ridewatch.session import stored
from ridewatch.sources.tables import ParquetTable, replace_together

STORED_ALERTS = T.StructType([T.StructField("id", T.LongType()), *TRIP_ALERTS.fields])
# Stored events partitioned by the UTC date of their own timestamp.
DATED_EVENTS = T.StructType([*TRIP_EVENTS.fields, T.StructField("event_date", T.DateType())])
QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.StringType())])


class Warehouse:
    """The job's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str, schema=None, seed: DataFrame | None = None) -> ParquetTable:
        """A versioned table under the warehouse root."""
        return ParquetTable(self.spark, f"{self.root}/{name}", schema, seed)

    def events(self, seed: DataFrame | None = None, by_date: bool = False) -> ParquetTable:
        """The event table; ``by_date`` stores it in event-date folders for pruning."""
        if by_date:
            return ParquetTable(self.spark, f"{self.root}/trip_events", DATED_EVENTS, seed,
                                partition_by=("event_date",),
                                derived={"event_date": utc_date(F.col("timestamp"))})
        return self.table("trip_events", TRIP_EVENTS, seed)

    def alerts(self, seed: DataFrame | None = None, with_id: bool = False) -> ParquetTable:
        """The alert table (with the stored id column when ``with_id``)."""
        return self.table("trip_alerts", STORED_ALERTS if with_id else TRIP_ALERTS, seed)

    def metrics(self, seed: DataFrame | None = None) -> ParquetTable:
        """The daily city metrics table."""
        return self.table("trip_metrics", TRIP_METRICS, seed)

    def metric_sums(self) -> ParquetTable:
        """Additive daily sums behind the metrics table, for incremental updates."""
        return self.table("trip_metric_sums", METRIC_SUMS)

    def quarantine(self) -> ParquetTable:
        """Rejected topic records with their reason."""
        return self.table("quarantine", QUARANTINE)


def rebuild_alerts(events: DataFrame, alerts: ParquetTable, detected_at=None,
                   end_stats: DataFrame | None = None) -> DataFrame:
    """Replace the alert table with the alerts of the whole event history.

    The new version is complete before it becomes current, and it is
    written even when there are no alerts.
    """
    return alerts.replace(detect_fraud(events, detected_at, extremes=end_stats))


def rebuild_metrics(events: DataFrame, metrics: ParquetTable,
                    end_stats: DataFrame | None = None, sums: ParquetTable | None = None) -> DataFrame:
    """Replace the metrics table with daily city metrics over the whole history.

    With ``sums`` the additive daily sums are stored as well (and the metrics
    derived from them), so later runs can fold in new events incrementally.
    """
    if sums is None:
        return metrics.replace(daily_metrics(events, end_stats))
    written = sums.replace(daily_sums(events, end_stats))
    return metrics.replace(finish(written, ["city", "event_date"]))


def refresh(events: DataFrame, alerts: ParquetTable, metrics: ParquetTable,
            detected_at=None) -> DataFrame:
    """Rebuild alerts, then metrics, from one read of the events.

    Both results derive from the same DataFrame, whose file listing is fixed
    when it is created, so they see one consistent snapshot. The per-trip
    end statistics both need are computed once and cached for the two
    writes (recomputed from the events if an executor holding them is lost).
    Both tables change in one step once both results are complete: a failure
    at any point leaves both as they were.
    Returns (table_name, rows) for the two tables as written.
    """
    stats = end_statistics(events).persist()
    try:
        new_alerts, new_metrics = replace_together([(alerts, detect_fraud(events, detected_at, extremes=stats)),
                                                    (metrics, daily_metrics(events, stats))])
    finally:
        stats.unpersist()
    return (new_alerts.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("trip_alerts").alias("table_name"), "rows")
            .unionByName(new_metrics.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("trip_metrics").alias("table_name"), "rows")))


def merge_detections(events: DataFrame, alerts: ParquetTable, detected_at=None) -> DataFrame:
    """Upsert this run's detections; stored alerts keep their first detection."""
    return alerts.replace(merge_alerts(alerts.read(), detect_fraud(events, detected_at)))


def clean_alerts(alerts: ParquetTable) -> DataFrame:
    """Rewrite the stored alerts with one row per (trip_id, alert_type)."""
    return alerts.replace(first_detections(alerts.read()))


def ingest_records(records: DataFrame, events: ParquetTable) -> DataFrame:
    """Parse every topic record and append it to the event table (no validation)."""
    events.append_with_ids(parse_records(records, keep=()))
    return events.read()


def recover_missed(records: DataFrame, events: ParquetTable) -> DataFrame:
    """Add the events of the topic that the event table lacks, each once, and return the added rows.

    Events are the same when all eight columns are; NULL equals NULL and NaN
    equals NaN. Records without any value add nothing. Of the stored events only
    those within the times of the topic's events are compared. A second run adds nothing.
    """
    found = parse_records(records, keep=()).distinct().where(F.coalesce(*[F.col(c).cast("string") for c in EVENT_COLUMNS]).isNotNull())
    found = stored(found, "recovery")
    first, last = found.agg(F.min("timestamp"), F.max("timestamp")).first()
    known = events.read().select(*EVENT_COLUMNS)
    known = known.where(F.col("timestamp").isNull() | F.col("timestamp").between(F.lit(first), F.lit(last))).alias("known")
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"known.{c}")) for c in EVENT_COLUMNS]
    missing = stored(found.alias("found").join(known, same, "left_anti"), "recovery")
    top = events.append_with_ids(missing)
    return events.read().where(F.col("id") > top)


def ingest_validated(records: DataFrame, events: ParquetTable, quarantine: ParquetTable) -> DataFrame:
    """Append accepted records to the events and rejected ones to the quarantine.

    The classification is cached for the two writes so each record is parsed
    once; every record lands in exactly one of the two tables.
    """
    classified = classify_records(records).persist()
    try:
        quarantine.append(rejected_records(classified))
        events.append_with_ids(accepted_events(classified))
    finally:
        classified.unpersist()
    return quarantine.read()


def backfill_metrics(events: DataFrame, metrics: ParquetTable, date_from, date_to) -> DataFrame:
    """Recompute the metrics of start dates in [date_from, date_to] only.

    Starts are filtered by date; their ends are not, since a trip may end on
    a later day (or, with a clock error, an earlier one).
    """
    lo, hi = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    in_range = utc_date(F.col("timestamp")).between(lo, hi)
    if "event_date" in events.columns:
        # Stored by event date: the same condition on the folder column prunes files.
        in_range = in_range & F.col("event_date").between(lo, hi)
    starts = trip_starts(events).where(in_range)
    fresh = daily_metrics(starts, end_summary(events))
    return metrics.replace(replace_date_range(metrics.read(), fresh, date_from, date_to))


def incremental_metrics(events: ParquetTable, sums: ParquetTable, metrics: ParquetTable,
                        new_events: DataFrame) -> DataFrame:
    """Fold newly arrived events into the metrics without rescanning the history.

    Only trips named by the new events can change: their contribution to the
    additive daily sums is computed from their stored events before the
    append and from all their events after it, and the difference is added
    to the stored sums (starts without a trip id add their cancellations
    directly). Their stored events are looked up once and kept for both. The
    metrics table is derived from the new sums, so it equals a full recompute;
    groups no new event touches keep their values.
    """
    history = events.read()
    new_events = new_events.persist()
    try:
        old_top = events.append_with_ids(new_events)
        touched = new_events.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
        needed = ["trip_id", "event_type", "timestamp", "city"]
        known = stored(history.select("id", *needed).join(touched, "trip_id", "left_semi"), "refresh")
        before = known.where(F.col("id") <= F.lit(old_top))
        after = known.select(*needed).unionByName(new_events.select(*needed))
        folded = sums.replace(fold_sums(sums.read(), daily_sums(after), negate=daily_sums(before)))
        return metrics.replace(finish(folded, ["city", "event_date"]))
    finally:
        new_events.unpersist()
