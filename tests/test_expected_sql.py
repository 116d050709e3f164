"""Each query with expected-result SQL equals that SQL run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small 'odd' tables (NULLs, repeated
rows and repeated keys).
"""

from pathlib import Path

import duckdb
import pytest

from compare import first_difference, same_rows
from ridewatch.plans import batch

SQL_DIR = Path(batch.__file__).resolve().parent / "sql"
TABLES = ["trip_events", "ride_messages", "trip_requests", "cities", "trip_alerts", "trip_metrics", "metrics_snapshot",
          "alert_snapshot"]
ORDERED = {"metrics_report_ordered", "city_values", "recent_alerts", "recent_alerts_by_type",
           "alert_type_values", "alert_type_counts", "top_drivers_by_alerts"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _duck(folder: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, folder, name):
    got = getattr(batch, name)(spark, str(folder)).collect()
    want = _duck(folder).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    assert same_rows(got, want, ordered=name in ORDERED), first_difference(got, want)
