"""Approximate and analytic queries against brute-force versions on the real tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridewatch.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ok = [j for j in range(1, n + 1) if values[j - 1] == got]
    return any(abs(j - target) <= 0.01 * n for j in ok)


def test_lag_quantiles(spark, folder):
    from ridewatch.operators.messages import _parsed_with_record_time
    recs = batch._table(spark, folder, "ride_messages")
    lags = (_parsed_with_record_time(recs).where(F.col("timestamp").isNotNull())
            .select(F.date_trunc("hour", "record_ts").alias("h"),
                    ((F.unix_micros("record_ts") - F.unix_micros("timestamp")) / 1e6).alias("lag"))
            .collect())
    by_hour = defaultdict(list)
    for r in lags:
        by_hour[r.h].append(r.lag)
    got = batch.message_lag_quantiles(spark, folder).collect()
    assert len(got) == len(by_hour)
    for r in got:
        vals = by_hour[r.record_hour]
        assert r.records == len(vals)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert _within_rank(vals, q, v)


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {(r.city, r.event_date): r for r in batch.active_drivers_per_city_day(spark, folder).collect()}
    approx = batch.approx_active_drivers_per_city_day(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.city, r.event_date)]
        assert abs(r.drivers_approx - e.drivers) <= 0.05 * e.drivers
        assert abs(r.riders_approx - e.riders) <= 0.05 * e.riders
