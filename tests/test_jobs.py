"""Table-maintaining jobs: overwrite safety, reruns, replays and id handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from fixtures import edge_events
from ridewatch.operators import events as ev
from ridewatch.operators import fraud, metrics
from ridewatch.operators.messages import parse_records
from ridewatch.plans import batch, jobs
from ridewatch.schemas import EVENT_COLUMNS, TRIP_METRICS
from ridewatch.sources.idranges import id_range_predicates, scan_by_id_ranges
from ridewatch.sources.tables import ParquetTable


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.01")


def test_versioned_table(spark, scratch_dir):
    t = ParquetTable(spark, f"{scratch_dir}/t", TRIP_METRICS)
    assert t.read().count() == 0
    rows = metrics.daily_metrics(edge_events(spark))
    assert t.replace(rows).count() == 4
    t.append(rows)
    assert t.read().count() == 8
    assert t.replace(t.read().where(F.col("city") == "A")).count() == 4
    assert t.replace(rows.where(F.lit(False))).count() == 0
    assert t.versions() == [1, 2, 3]


def test_failed_replace_keeps_previous_version(spark, scratch_dir):
    t = ParquetTable(spark, f"{scratch_dir}/t", TRIP_METRICS)
    t.replace(metrics.daily_metrics(edge_events(spark)))
    boom = metrics.daily_metrics(edge_events(spark)).withColumn(
        "total_trips", F.raise_error(F.lit("fail mid-write")).cast("bigint"))
    with pytest.raises(Exception):
        t.replace(boom)
    assert t.read().count() == 4


def test_seeded_table_appends_after_seed(spark, scratch_dir):
    seed = edge_events(spark)
    t = ParquetTable(spark, f"{scratch_dir}/events", seed.schema, seed)
    t.append(seed.limit(3))
    assert t.read().count() == seed.count() + 3


def test_refresh_rerun_is_stable(spark, small):
    first = {r.table_name: r.rows for r in batch.refresh_alerts_and_metrics(spark, small).collect()}
    again = {r.table_name: r.rows for r in batch.refresh_alerts_and_metrics(spark, small).collect()}
    assert first == again
    assert first["trip_alerts"] == batch.detect_fraud_alerts(spark, small).count()
    assert first["trip_metrics"] == batch.daily_city_metrics(spark, small).count()


def test_alert_job_clears_when_nothing_fires(spark, scratch_dir):
    table = jobs.Warehouse(spark, scratch_dir).alerts()
    jobs.rebuild_alerts(edge_events(spark), table, "2024-03-03 00:00:00")
    assert table.read().count() > 0
    assert jobs.rebuild_alerts(edge_events(spark).where(F.lit(False)), table).count() == 0


def test_merge_keeps_first_detection_and_is_idempotent(spark, small, scratch_dir):
    stored = batch._table(spark, small, "trip_alerts")
    table = jobs.Warehouse(spark, scratch_dir).alerts(seed=stored, with_id=True)
    events = batch._table(spark, small, "trip_events")
    once = jobs.merge_detections(events, table, "2030-01-01 00:00:00").drop("id").collect()
    twice = jobs.merge_detections(events, table, "2031-01-01 00:00:00").drop("id").collect()
    assert same_rows(once, twice)
    keys = {(r.trip_id, r.alert_type) for r in once}
    assert len(keys) == len(once)


def test_dedupe_events_is_idempotent(spark, small):
    events = batch._table(spark, small, "trip_events")
    once = ev.dedupe_events(events)
    assert same_rows(ev.dedupe_events(once).collect(), once.collect())
    assert once.count() + sum(r.copies - 1 for r in ev.duplicate_event_groups(events).collect()) \
        == events.count()


@pytest.mark.parametrize("n,lower,upper", [(1, 0, 10), (4, 0, 100), (7, 5000, 6000), (3, -50, 10**9)])
def test_id_range_scan_returns_every_row_once(spark, small, n, lower, upper):
    events = batch._table(spark, small, "trip_events")
    got = scan_by_id_ranges(events, n, lower, upper)
    assert got.count() == events.count() == got.select("id").distinct().count()
    assert len(id_range_predicates(n, lower, upper)) >= 1


def test_ingest_ids_and_counts(spark, small):
    out = batch.ingest_ride_messages(spark, small)
    stored = batch._table(spark, small, "trip_events")
    records = batch._table(spark, small, "ride_messages")
    assert out.count() == stored.count() + records.count()
    assert out.select("id").distinct().count() == out.count()
    top = stored.agg(F.max("id")).first()[0]
    new = out.join(stored.select("id"), "id", "left_anti")
    assert new.agg(F.min("id")).first()[0] > top
    assert same_rows(new.select(*EVENT_COLUMNS).collect(), parse_records(records, keep=()).collect())


def test_incremental_equals_full_recompute(spark, small):
    got = batch.incremental_metrics_refresh(spark, small).collect()
    union = batch._table(spark, small, "trip_events").select(*EVENT_COLUMNS).unionByName(
        parse_records(batch._table(spark, small, "ride_messages"), keep=()))
    assert same_rows(got, metrics.daily_metrics(union).collect())


def test_incremental_twice_equals_full_recompute(spark, small, scratch_dir):
    wh = jobs.Warehouse(spark, scratch_dir)
    events = wh.events(seed=batch._table(spark, small, "trip_events"), by_date=True)
    jobs.rebuild_metrics(events.read(), wh.metrics(), sums=wh.metric_sums())
    records = batch._table(spark, small, "ride_messages")
    first = records.where(F.col("offset") % 2 == 0)
    second = records.where(F.col("offset") % 2 == 1)
    for part in (first, second):
        out = jobs.incremental_metrics(events, wh.metric_sums(), wh.metrics(),
                                       parse_records(part, keep=()))
    union = batch._table(spark, small, "trip_events").select(*EVENT_COLUMNS).unionByName(
        parse_records(records, keep=()))
    assert same_rows(out.collect(), metrics.daily_metrics(union).collect())


def test_incremental_looks_up_the_history_once(spark, scratch_dir, monkeypatch):
    def events(*rows):
        return spark.createDataFrame([(kind, trip, city, dt.datetime(2026, 4, day, 12, tzinfo=dt.timezone.utc)) for kind, trip, city, day in rows],
                                     "event_type string, trip_id string, city string, timestamp timestamp")

    old = [("trip_started", "a", "Oslo", 1), ("trip_started", "a", "Oslo", 1), ("trip_started", "b", None, 1), ("trip_started", None, "Oslo", 2)]
    new = [("trip_ended", "a", "Oslo", 3), ("trip_ended", "a", "Oslo", 3), ("trip_started", None, "Oslo", 2), (None, "b", "Rome", 3),
           ("trip_started", "c", "Rome", 3), ("trip_ended", None, None, 3)]
    wh = jobs.Warehouse(spark, scratch_dir)
    table = wh.events(by_date=True)
    table.append_with_ids(events(*old))
    jobs.rebuild_metrics(table.read(), wh.metrics(), sums=wh.metric_sums())
    files, replace = [], ParquetTable.replace
    monkeypatch.setattr(ParquetTable, "replace", lambda self, df: files.extend(df.inputFiles()) or replace(self, df))
    out = jobs.incremental_metrics(table, wh.metric_sums(), wh.metrics(), events(*new))
    assert files and not [f for f in files if "/trip_events/" in f]
    assert same_rows(out.collect(), metrics.daily_metrics(events(*old, *new)).collect())
    assert table.read().count() == len(old) + len(new)


def test_backfill_replaces_only_the_range(spark, small):
    out = batch.backfill_metrics_date_range(spark, small, "2026-04-01", "2026-04-07")
    stored = batch._table(spark, small, "trip_metrics")
    inside = F.col("event_date").between("2026-04-01", "2026-04-07")
    assert same_rows(out.where(~inside | F.col("event_date").isNull()).collect(),
                     stored.where(~inside | F.col("event_date").isNull()).collect())
    full = metrics.daily_metrics(batch._table(spark, small, "trip_events"))
    assert same_rows(out.where(inside).collect(), full.where(inside).collect())


def test_publish_and_replay_round_trip(spark, small):
    trips = batch._table(spark, small, "trip_requests")
    values = batch.publish_trip_requests(spark, small)
    assert values.count() == 2 * trips.count()
    decoded = ev.decode_events(values, keep=())
    assert same_rows(decoded.collect(), ev.trips_to_events(trips).collect())
    replayed = batch.replay_trips_end_to_end(spark, small).collect()
    assert same_rows(replayed, metrics.daily_metrics(ev.trips_to_events(trips)).collect())


def test_rule_thresholds_are_parameters(spark):
    e = edge_events(spark)
    strict = {r.trip_id for r in fraud.short_trip_alerts(e, min_seconds=31).collect()}
    assert strict == {"both", "dup", "negative"}
    wide = {r.trip_id for r in fraud.sudden_jump_alerts(e, max_degrees=0.9).collect()}
    assert {"deg1", "jump", "nulllat", "wrap"} <= wide


def test_catalog_tables_declared_once(spark, scratch_dir):
    from ridewatch.sources.tables import declare_catalog_tables
    names = declare_catalog_tables(spark, scratch_dir, database="rides_test")
    assert len(names) == 3
    declare_catalog_tables(spark, scratch_dir, database="rides_test")
    cols = [c.name for c in spark.catalog.listColumns("rides_test.trip_metrics")]
    assert cols == ["city", "event_date", "total_trips", "avg_trip_duration", "cancellations"]
    assert spark.table("rides_test.trip_events").count() == 0


def test_current_views_follow_replacements(spark, scratch_dir):
    from ridewatch.sources.tables import register_current_views
    t = ParquetTable(spark, f"{scratch_dir}/m", TRIP_METRICS)
    t.replace(metrics.daily_metrics(edge_events(spark)))
    t.replace(metrics.daily_metrics(edge_events(spark)).where(F.col("city") == "A"))
    register_current_views(spark, {"current_metrics": t})
    assert spark.sql("SELECT count(*) AS n FROM current_metrics").first().n == 2


def test_dated_event_store_prunes_and_matches(spark, small, scratch_dir):
    events = batch._table(spark, small, "trip_events")
    wh = jobs.Warehouse(spark, scratch_dir)
    dated = wh.events(by_date=True)
    dated.append(events)
    stored = dated.read()
    assert same_rows(stored.select(*events.columns).collect(), events.collect())
    window = stored.where(F.col("event_date").between("2026-04-01", "2026-04-07"))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    plain = jobs.backfill_metrics(events, wh.metrics(seed=batch._table(spark, small, "trip_metrics")),
                                  "2026-04-01", "2026-04-07").collect()
    pruned = jobs.backfill_metrics(stored, jobs.Warehouse(spark, f"{scratch_dir}/b").metrics(
        seed=batch._table(spark, small, "trip_metrics")), "2026-04-01", "2026-04-07").collect()
    assert same_rows(plain, pruned)


def test_appends_use_the_id_high_water_mark(spark, scratch_dir):
    seed = edge_events(spark)
    t = ParquetTable(spark, f"{scratch_dir}/events", seed.schema, seed)
    assert t.id_high_water() is None
    new = seed.drop("id")
    t.append_with_ids(new)
    first = t.id_high_water()
    t.append_with_ids(new)
    ids = [r.id for r in t.read().select("id").collect()]
    assert len(ids) == len(set(ids)) == 3 * seed.count()
    assert max(ids) == t.id_high_water() > first > seed.agg(F.max("id")).first()[0]


def test_replays_and_failed_writes_are_invisible(spark, scratch_dir):
    rows = metrics.daily_metrics(edge_events(spark))
    t = ParquetTable(spark, f"{scratch_dir}/t", TRIP_METRICS)
    t.write_batch(rows, 7)
    t.write_batch(rows, 7)
    assert t.read().count() == 4
    # A write that never committed: files without the _SUCCESS marker.
    rows.write.parquet(f"{scratch_dir}/partial")
    import glob
    import shutil
    target = f"{scratch_dir}/t/version=00000000/segment=batch-000000000008-broken"
    shutil.copytree(f"{scratch_dir}/partial", target, ignore=shutil.ignore_patterns("_SUCCESS"))
    assert glob.glob(f"{target}/*.parquet") and t.read().count() == 4
    t.replace(rows.where(F.col("city") == "A"), version=3)
    t.replace(rows, version=3)
    assert t.versions() == [3] and t.read().count() == 2


def test_compact_merges_segments(spark, scratch_dir):
    rows = metrics.daily_metrics(edge_events(spark))
    t = ParquetTable(spark, f"{scratch_dir}/t", TRIP_METRICS)
    for b in range(5):
        t.write_batch(rows, b)
    before = sorted(map(tuple, t.read().collect()), key=repr)
    t.compact()
    assert t.versions() == [1] and len(t._segments(1)) == 1
    assert sorted(map(tuple, t.read().collect()), key=repr) == before


@pytest.mark.parametrize("broken", ["trip_alerts", "trip_metrics"])
def test_a_failed_refresh_leaves_both_tables_as_they_were(spark, scratch_dir, monkeypatch, broken):
    events, wh = edge_events(spark), jobs.Warehouse(spark, scratch_dir)
    few = events.where("trip_id = 'static'")
    jobs.refresh(few, wh.alerts(), wh.metrics())
    before = wh.alerts().read().count(), wh.metrics().read().count()
    write = ParquetTable._write

    def fails(self, df, version, segment, unique=True):
        write(self, df, version, segment, unique)  # the table is written, but the job ends before both are
        if self.path.endswith(broken):
            raise OSError("made up for the test")

    monkeypatch.setattr(ParquetTable, "_write", fails)
    with pytest.raises(OSError):
        jobs.refresh(events, wh.alerts(), wh.metrics())
    assert (wh.alerts().read().count(), wh.metrics().read().count()) == before
    monkeypatch.undo()
    wanted = fraud.detect_fraud(events).count(), metrics.daily_metrics(events).count()
    jobs.refresh(events, wh.alerts(), wh.metrics())
    assert (wh.alerts().read().count(), wh.metrics().read().count()) == wanted != before
