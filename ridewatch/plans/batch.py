"""Batch queries as functions of ``(spark, data_dir)``.

Each reads its named input tables from ``data_dir`` (``trip_events``,
``trip_alerts``, ``trip_metrics``, ``ride_messages``, ``trip_requests``,
``cities``), runs the operators and returns a DataFrame. Jobs that maintain
tables write them to a fresh warehouse folder under the session's
checkpoint folder and return the table as written. Reading a table sets the
session time zone to UTC, the zone of every stored time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.operators import (audits, drivers, events as ev, fraud, geo, messages, metrics, overlaps, pairs, reports,
                                  riders)
from ridewatch.operators.trips import trip_summary
from ridewatch.plans import jobs
from ridewatch.schemas import EVENT_COLUMNS
from ridewatch.session import run_dir, use_utc
from ridewatch.sources.idranges import scan_by_id_ranges
from ridewatch.sources.tables import read_named
from ridewatch.sources.topic import publish_values, read_published

# Detection instant stamped on alerts by these runnable jobs, so that reruns
# give identical tables; the operators default to the run time instead.
DETECTED_AT = dt.datetime(2026, 5, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, data_dir, name)


def _warehouse(spark: SparkSession) -> jobs.Warehouse:
    return jobs.Warehouse(spark, run_dir(spark, "warehouse"))


# -- pairing and fraud ------------------------------------------------------

def trip_pairs_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start paired with every end of the same trip (m x n), with both positions and the
    whole-second duration, as the fraud rules see them.
    """
    return pairs.completed_pairs(_table(spark, data_dir, "trip_events"))


def trip_pairs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start with each end of its trip, or alone with a NULL end; city, UTC start date
    and duration in minutes.
    """
    return pairs.all_pairs(_table(spark, data_dir, "trip_events"))


def fraud_static_gps(spark: SparkSession, data_dir: str, detected_at=DETECTED_AT) -> DataFrame:
    """One 'Static GPS' alert per trip whose end position equals a start position exactly."""
    return fraud.static_gps_alerts(_table(spark, data_dir, "trip_events"), detected_at)


def fraud_short_trip(spark: SparkSession, data_dir: str,
                     detected_at=DETECTED_AT, min_seconds=60) -> DataFrame:
    """One 'Short Trip' alert per trip with a pair under ``min_seconds`` whole seconds (zero
    and negative included).
    """
    return fraud.short_trip_alerts(_table(spark, data_dir, "trip_events"), detected_at, min_seconds)


def fraud_sudden_jump(spark: SparkSession, data_dir: str,
                      detected_at=DETECTED_AT, max_degrees=1.0) -> DataFrame:
    """One 'Sudden Jump' alert per trip with a pair moving more than ``max_degrees`` on either
    axis.
    """
    return fraud.sudden_jump_alerts(_table(spark, data_dir, "trip_events"), detected_at, max_degrees)


def detect_fraud_alerts(spark: SparkSession, data_dir: str, detected_at=DETECTED_AT) -> DataFrame:
    """The fraud job: all three rules over the whole history, replacing the alert table
    (written even when empty).
    """
    events = _table(spark, data_dir, "trip_events")
    return jobs.rebuild_alerts(events, _warehouse(spark).alerts(), detected_at)


def fraud_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs each rule fires on before alerts are reduced to one per trip; always three rows."""
    return fraud.rule_hit_counts(_table(spark, data_dir, "trip_events"))


def refresh_alerts_and_metrics(spark: SparkSession, data_dir: str,
                               detected_at=DETECTED_AT) -> DataFrame:
    """The scheduled refresh: rebuild alerts, then daily metrics, from one read of the events;
    returns rows written per table.
    """
    wh = _warehouse(spark)
    events = _table(spark, data_dir, "trip_events")
    return jobs.refresh(events, wh.alerts(), wh.metrics(), detected_at)


def merge_new_alerts(spark: SparkSession, data_dir: str, detected_at=DETECTED_AT) -> DataFrame:
    """Upsert this run's detections into the stored alerts, keeping the first detection of
    every known (trip, type).
    """
    stored = _table(spark, data_dir, "trip_alerts")
    events = _table(spark, data_dir, "trip_events")
    table = _warehouse(spark).alerts(seed=stored, with_id=True)
    merged = jobs.merge_detections(events, table, detected_at)
    return merged.select("trip_id", "driver_id", "alert_type", "description", "timestamp")


def dedupe_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored alerts with one row per (trip, type): earliest timestamp, then
    smallest id.
    """
    stored = _table(spark, data_dir, "trip_alerts")
    return jobs.clean_alerts(_warehouse(spark).alerts(seed=stored, with_id=True))


# -- metrics -----------------------------------------------------------------

def daily_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics job: trips, mean minutes and cancellations per city and UTC start date,
    replacing the metrics table.
    """
    events = _table(spark, data_dir, "trip_events")
    return jobs.rebuild_metrics(events, _warehouse(spark).metrics())


def daily_city_metrics_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily city metrics dated in each registry city's own time zone (UTC for unknown cities)."""
    return metrics.daily_metrics_local_date(_table(spark, data_dir, "trip_events"),
                                            _table(spark, data_dir, "cities"))


def hourly_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean minutes and cancellations per city and UTC start hour."""
    return metrics.hourly_metrics(_table(spark, data_dir, "trip_events"))


def weekly_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean minutes and cancellations per city and ISO week (recomputed from seconds,
    not from daily means).
    """
    return metrics.weekly_metrics(_table(spark, data_dir, "trip_events"))


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per city and date, per city, per date and overall, told apart by ``level``."""
    return metrics.metrics_rollup(_table(spark, data_dir, "trip_events"))


def city_cancellation_rate_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day trips, cancellations and cancellation rate per city and day."""
    return metrics.rolling_cancellation_rate(metrics.daily_metrics(_table(spark, data_dir, "trip_events")))


def metrics_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's trips against its previous recorded day."""
    return metrics.day_over_day(metrics.daily_metrics(_table(spark, data_dir, "trip_events")))


def backfill_metrics_date_range(spark: SparkSession, data_dir: str,
                                date_from="2026-04-01", date_to="2026-04-07") -> DataFrame:
    """Recompute metrics for start dates in [date_from, date_to] and replace only those dates
    in the stored metrics.
    """
    events = _table(spark, data_dir, "trip_events")
    table = _warehouse(spark).metrics(seed=_table(spark, data_dir, "trip_metrics"))
    return jobs.backfill_metrics(events, table, date_from, date_to)


def incremental_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly arrived topic records to the events and rewrite only the metric groups they
    touch.
    """
    wh = _warehouse(spark)
    events_table = wh.events(seed=_table(spark, data_dir, "trip_events"), by_date=True)
    metrics_table, sums_table = wh.metrics(), wh.metric_sums()
    jobs.rebuild_metrics(events_table.read(), metrics_table, sums=sums_table)
    new = messages.parse_records(_table(spark, data_dir, "ride_messages"), keep=())
    return jobs.incremental_metrics(events_table, sums_table, metrics_table, new)


def city_hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip starts per city, ISO weekday and UTC hour, for demand heat maps."""
    return ev.start_heatmap(_table(spark, data_dir, "trip_events"))


# -- dashboard ---------------------------------------------------------------

def metrics_report_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored metrics ordered by date, then city (NULLs last)."""
    return reports.metrics_ordered(_table(spark, data_dir, "trip_metrics"))


def metrics_filtered(spark: SparkSession, data_dir: str,
                     date_from=None, date_to=None, city=None) -> DataFrame:
    """Stored metrics within a date range (default: all dated rows) and optionally one exact
    city.
    """
    return reports.filter_metrics(_table(spark, data_dir, "trip_metrics"), date_from, date_to, city)


def metrics_series(spark: SparkSession, data_dir: str,
                   date_from=None, date_to=None, city=None) -> DataFrame:
    """The dashboard time series: one point per filtered metrics row, city dropped, nothing
    summed.
    """
    return reports.metric_series(metrics_filtered(spark, data_dir, date_from, date_to, city))


def latest_day_kpis(spark: SparkSession, data_dir: str,
                    date_from=None, date_to=None, city=None) -> DataFrame:
    """Totals for the latest filtered date: trips, trip-weighted mean minutes (half-even, two
    decimals), cancellations.
    """
    return reports.latest_kpis(metrics_filtered(spark, data_dir, date_from, date_to, city))


def metrics_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last stored metric date, the defaults of the date filter."""
    return reports.date_bounds(_table(spark, data_dir, "trip_metrics"))


def city_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored cities in code point order, for the city filter."""
    return reports.city_values(_table(spark, data_dir, "trip_metrics"))


def recent_alerts(spark: SparkSession, data_dir: str, n=reports.DEFAULT_RECENT_ALERTS) -> DataFrame:
    """The ``n`` newest stored alerts with detection time as UTC wall-clock time."""
    return reports.recent_alerts(_table(spark, data_dir, "trip_alerts"), n)


def recent_alerts_by_type(spark: SparkSession, data_dir: str,
                          n=reports.DEFAULT_RECENT_ALERTS, alert_type=None) -> DataFrame:
    """The newest-``n`` listing, then optionally one alert type (the cut comes first)."""
    return reports.recent_alerts_by_type(_table(spark, data_dir, "trip_alerts"), n, alert_type)


def alert_type_values(spark: SparkSession, data_dir: str,
                      n=reports.DEFAULT_RECENT_ALERTS) -> DataFrame:
    """Distinct alert types among the newest ``n`` alerts, sorted, for the type filter."""
    return reports.alert_type_values(_table(spark, data_dir, "trip_alerts"), n)


def alert_type_counts(spark: SparkSession, data_dir: str,
                      n=reports.DEFAULT_RECENT_ALERTS, alert_type=None) -> DataFrame:
    """Listed alerts in total and per type, largest first."""
    return reports.alert_type_counts(_table(spark, data_dir, "trip_alerts"), n, alert_type)


def alert_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector run (distinct detection time) in the stored alerts: alerts, trips and
    counts by type.
    """
    return reports.alert_runs(_table(spark, data_dir, "trip_alerts"))


# -- topic records -----------------------------------------------------------

def parse_wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded and flattened to the eight event columns, keeping its
    partition and offset.
    """
    return messages.parse_records(_table(spark, data_dir, "ride_messages"))


def ingest_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest: append every parsed topic record to the event table with fresh ids;
    returns the table.
    """
    table = _warehouse(spark).events(seed=_table(spark, data_dir, "trip_events"), by_date=True)
    out = jobs.ingest_records(_table(spark, data_dir, "ride_messages"), table)
    return out.select("id", *EVENT_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records: accepted events are appended to the event table, rejected ones go to
    the quarantine table with their first failed check; returns the quarantine.
    """
    wh = _warehouse(spark)
    table = wh.events(seed=_table(spark, data_dir, "trip_events"), by_date=True)
    return jobs.ingest_validated(_table(spark, data_dir, "ride_messages"), table, wh.quarantine())


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct payload: its first delivery and how many copies were sent."""
    return messages.first_deliveries(_table(spark, data_dir, "ride_messages"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges between present offsets of each topic partition."""
    return messages.offset_gaps(_table(spark, data_dir, "ride_messages"))


def late_messages_by_city(spark: SparkSession, data_dir: str,
                          late_after_seconds=15 * 60) -> DataFrame:
    """Per city: records, records later than the allowance, and the worst delivery lag."""
    return messages.lateness_by_city(_table(spark, data_dir, "ride_messages"), late_after_seconds)


def message_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC record hour: record count and approximate delivery-lag percentiles."""
    return messages.lag_quantiles_by_hour(_table(spark, data_dir, "ride_messages"))


def scan_events_by_id_range(spark: SparkSession, data_dir: str,
                            n=8, lower=None, upper=None) -> DataFrame:
    """The whole event table read as ``n`` parallel id-range scans; every row exactly once.

    The ranges split the table's own smallest to largest id unless bounds are given.
    """
    events = _table(spark, data_dir, "trip_events")
    if lower is None or upper is None:
        least, most = events.agg(F.min("id"), F.max("id")).first()
        lower = (least or 0) if lower is None else lower
        upper = (most or 0) + 1 if upper is None else upper
    return scan_by_id_ranges(events, n, lower, upper)


# -- wire encoding -----------------------------------------------------------

def trips_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip request expanded into its start event and its end event."""
    return ev.trips_to_events(_table(spark, data_dir, "trip_requests"))


def encode_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event encoded as wire JSON (nested location, zone-less UTC time)."""
    return ev.encode_events(_table(spark, data_dir, "trip_events"))


def publish_parse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event encoded to wire JSON and parsed back; equal to the stored columns."""
    return ev.decode_events(ev.encode_events(_table(spark, data_dir, "trip_events")))


def publish_trip_requests(spark: SparkSession, data_dir: str, kafka_servers=None) -> DataFrame:
    """Publish trips as wire records (two per trip) to Kafka or a text folder; returns the
    values, read back from the folder.
    """
    target = f"{run_dir(spark, 'published')}/trip-events"
    encoded = ev.encode_events(ev.trips_to_events(_table(spark, data_dir, "trip_requests")), keep=())
    publish_values(encoded, target, kafka_servers)
    if kafka_servers:
        return encoded
    return read_published(spark, target).select(F.col("value").cast("string").alias("value"))


def replay_trips_end_to_end(spark: SparkSession, data_dir: str,
                            detected_at=DETECTED_AT) -> DataFrame:
    """Publish trip requests, ingest them into an empty event table and refresh; returns the
    metrics table.
    """
    wh = _warehouse(spark)
    target = f"{wh.root}/published"
    encoded = ev.encode_events(ev.trips_to_events(_table(spark, data_dir, "trip_requests")), keep=())
    publish_values(encoded, target)
    events_table = wh.events()
    jobs.ingest_records(read_published(spark, target), events_table)
    jobs.refresh(events_table.read(), wh.alerts(), wh.metrics(), detected_at)
    return wh.metrics().read()


# -- event quality -----------------------------------------------------------

def event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact stored event_type and whether the jobs recognise it."""
    return ev.event_type_profile(_table(spark, data_dir, "trip_events"))


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date: rows, unknown types, missing ids and cities, bad positions and
    repeated rows.
    """
    return ev.event_quality_daily(_table(spark, data_dir, "trip_events"))


def duplicate_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored events equal in every column but id, with their size and smallest id."""
    return ev.duplicate_event_groups(_table(spark, data_dir, "trip_events"))


def dedupe_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event table keeping the first stored copy of each repeated event."""
    table = _warehouse(spark).events(seed=_table(spark, data_dir, "trip_events"))
    return table.replace(ev.dedupe_events(table.read()))


def orphan_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """End events whose trip never started in the stored history."""
    return ev.orphan_end_events(_table(spark, data_dir, "trip_events"))


def open_trips_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trips started but not ended by ``as_of`` (default: the latest event time) and for how
    many minutes.
    """
    return ev.open_trips_as_of(_table(spark, data_dir, "trip_events"), as_of)


def trip_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with more than one start or end, and how many pairs they produce."""
    return ev.trip_multiplicity(_table(spark, data_dir, "trip_events"))


def trip_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip table: one row per trip with status, first start and end, driver, city,
    duration and row counts.
    """
    table = _warehouse(spark).table("trips")
    return table.replace(trip_summary(_table(spark, data_dir, "trip_events")))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day, the most trips in progress at once and when that was first reached."""
    return overlaps.peak_concurrency(_table(spark, data_dir, "trip_events"))


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips that one driver drives at the same time, a sign of shared accounts."""
    return overlaps.overlapping_trips(_table(spark, data_dir, "trip_events"))


def driver_shift_sessions(spark: SparkSession, data_dir: str, idle_minutes=30) -> DataFrame:
    """Per driver, sessions of back-to-back trips with the share of time spent driving."""
    return overlaps.shift_sessions(_table(spark, data_dir, "trip_events"), idle_minutes)


# -- audits -------------------------------------------------------------------

def city_metrics_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshly computed daily metrics beside those that an earlier run stored, group by group."""
    return audits.compare_metrics(metrics.daily_metrics(_table(spark, data_dir, "trip_events")),
                                  _table(spark, data_dir, "metrics_snapshot"))


def alert_changes_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alerts are new, which continue, and which stored ones no longer hold."""
    current = fraud.detect_fraud(_table(spark, data_dir, "trip_events"), DETECTED_AT)
    return audits.alert_changes(current, _table(spark, data_dir, "alert_snapshot"))


# -- drivers, riders, cities -------------------------------------------------

def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start driver and UTC day: trip pairs, cancellations and minutes driven."""
    return drivers.driver_daily_activity(_table(spark, data_dir, "trip_events"))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.detect_fraud(_table(spark, data_dir, "trip_events"), DETECTED_AT)


def _events_alerts_and_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    # One per-trip end statistics table feeds both the rules and the
    # completed-trip test, so the end events are scanned once.
    events = _table(spark, data_dir, "trip_events")
    stats = metrics.end_statistics(events)
    return events, fraud.detect_fraud(events, DETECTED_AT, extremes=stats), stats


def driver_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: alerts of each type and distinct alerted trips."""
    return drivers.driver_alert_summary(_alerts(spark, data_dir))


def top_drivers_by_alerts(spark: SparkSession, data_dir: str, k=100) -> DataFrame:
    """The ``k`` drivers with most alerted trips, ranked."""
    return drivers.top_drivers(drivers.driver_alert_summary(_alerts(spark, data_dir)), k)


def driver_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: completed trips, alerted trips and the share alerted."""
    events, alerts, stats = _events_alerts_and_ends(spark, data_dir)
    return drivers.driver_alert_rate(events, alerts, stats)


def city_fraud_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day of each completed trip's earliest start: completed trips and alerted
    trips by type.
    """
    events, alerts, stats = _events_alerts_and_ends(spark, data_dir)
    return drivers.city_fraud_rate_daily(events, alerts, stats)


def rider_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the riders who first rode in a week, how many ride again in each later week."""
    return riders.retention_cohorts(_table(spark, data_dir, "trip_events"))


def rider_driver_pair_counts(spark: SparkSession, data_dir: str, min_trips=3) -> DataFrame:
    """Rider-driver pairs sharing at least ``min_trips`` distinct trips, a collusion signal."""
    return drivers.rider_driver_pairs(_table(spark, data_dir, "trip_events"), min_trips)


def active_drivers_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct drivers, riders and trips starting per city and UTC day."""
    return drivers.active_people_per_city_day(_table(spark, data_dir, "trip_events"))


def approx_active_drivers_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct drivers and riders per city and UTC day, for the whole history in
    one pass.
    """
    return drivers.approx_active_people_per_city_day(_table(spark, data_dir, "trip_events"))


def normalize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored city spelling with the registry city it denotes (by normal form), or NULL."""
    return geo.normalize_city_names(_table(spark, data_dir, "trip_events"),
                                    _table(spark, data_dir, "cities"))


def events_outside_city_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of a registry city positioned outside its service box."""
    return geo.events_outside_city_area(_table(spark, data_dir, "trip_events"),
                                        _table(spark, data_dir, "cities"))


def pickup_hotspots_grid(spark: SparkSession, data_dir: str, k=10) -> DataFrame:
    """Per city, the ``k`` busiest 0.01-degree pickup cells."""
    return geo.pickup_hotspots(_table(spark, data_dir, "trip_events"), k)
