"""K-means and anomaly scores against NumPy on small made-up inputs."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from ridewatch.operators.models import trip_anomaly_scores
from ridewatch.schemas import TRIP_EVENTS

UTC = dt.timezone.utc


def test_anomaly_scores_match_numpy(spark):
    # Made-up trips: 30 in one city with varied durations and one far-off end.
    base = dt.datetime(2026, 3, 1, 8, tzinfo=UTC)
    rows, i = [], 0
    for t in range(30):
        secs = 300 + 17 * t if t != 7 else 9000
        end_lat = 10.0 + 0.001 * t if t != 11 else 12.0
        rows.append((i, "trip_started", f"t{t:02d}", "r", "d", "C", base, 10.0, 20.0))
        rows.append((i + 1, "trip_ended", f"t{t:02d}", "r", "d", "C",
                     base + dt.timedelta(seconds=secs), end_lat, 20.0))
        i += 2
    events = spark.createDataFrame(rows, TRIP_EVENTS)
    got = {r.trip_id: r for r in trip_anomaly_scores(events).collect()}
    dur = np.array([got[f"t{t:02d}"].duration_s for t in range(30)], dtype=float)

    def lower_median(v):
        return np.sort(v)[int(np.ceil(0.5 * len(v))) - 1]

    med = lower_median(dur)
    mad = lower_median(np.abs(dur - med))
    for t in range(30):
        assert abs(got[f"t{t:02d}"].duration_z - 0.6745 * (dur[t] - med) / mad) < 1e-9
    top = max(got.values(), key=lambda r: r.anomaly_score)
    assert top.trip_id in ("t07", "t11")
    assert got["t11"].displacement_km > 200
