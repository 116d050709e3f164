"""Alert listing: the newest-n cut comes before the type filter; ties are stable."""

import datetime as dt

from ridewatch.operators import reports
from ridewatch.schemas import TRIP_ALERTS

UTC = dt.timezone.utc
NOON = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)


def _alerts(spark, rows):
    # Alert rows in these tests are made up.
    return spark.createDataFrame(rows, TRIP_ALERTS)


def test_limit_before_type_filter(spark):
    rows = [(f"t{i:03d}", "d1", "Short Trip", "<1 min duration", NOON) for i in range(500)]
    rows.append(("x", "d1", "Static GPS", "Started & ended same place", NOON - dt.timedelta(hours=1)))
    alerts = _alerts(spark, rows)
    assert reports.recent_alerts_by_type(alerts, 500, "Static GPS").count() == 0
    assert [r.alert_type for r in reports.alert_type_values(alerts, 500).collect()] == ["Short Trip"]
    counts = [tuple(r) for r in reports.alert_type_counts(alerts, 500, "Static GPS").collect()]
    assert counts == [("total", None, 0)]


def test_ties_broken_by_trip(spark):
    rows = [(f"t{i:03d}", "d1", "Short Trip", "<1 min duration", NOON) for i in range(501)]
    listed = reports.recent_alerts(_alerts(spark, rows), 500).collect()
    assert len(listed) == 500 and "t500" not in {r.trip_id for r in listed}
    assert listed[0].trip_id == "t000"
    assert listed[0].ts == dt.datetime(2024, 3, 1, 12)


def test_counts_order(spark):
    rows = [("a", "d", "Short Trip", "x", NOON), ("b", "d", "Short Trip", "x", NOON),
            ("c", "d", "Static GPS", "x", NOON), ("d", "d", "Sudden Jump", "x", NOON)]
    got = [tuple(r) for r in reports.alert_type_counts(_alerts(spark, rows)).collect()]
    assert got == [("total", None, 4), ("type", "Short Trip", 2), ("type", "Static GPS", 1),
                   ("type", "Sudden Jump", 1)]


def test_type_filter_on_real_alerts(spark, data_root):
    from ridewatch.plans import batch
    folder = str(data_root / "sf0.01")
    listed = batch.recent_alerts(spark, folder).collect()
    only = batch.recent_alerts_by_type(spark, folder, alert_type="Short Trip").collect()
    assert only == [r for r in listed if r.alert_type == "Short Trip"]
    assert batch.recent_alerts_by_type(spark, folder).collect() == listed
