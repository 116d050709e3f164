"""Jobs over a database and a live topic. No database runs here: a stand-in keeps each table's rows."""

import pytest

from compare import same_rows
from fixtures import edge_events
from ridewatch.operators.fraud import detect_fraud
from ridewatch.operators.messages import parse_records
from ridewatch.operators.metrics import daily_metrics
from ridewatch.plans import batch, live
from ridewatch.schemas import EVENT_COLUMNS
from ridewatch.sources import jdbc
from ridewatch.sources.tables import read_named

URL = "jdbc:postgresql://db/rides"


@pytest.fixture()
def database(spark, monkeypatch):
    """Tables by name; reads and writes of the JDBC source go there, and its options are noted."""
    tables, calls = {}, []

    def read(session, url, table, n, low, high, properties):
        calls.append((url, table, n, low, high))
        return tables[table]

    def query(self, text):
        rows = tables[text.split(" FROM ")[1].split()[0]]
        return rows.selectExpr("MIN(id) AS low", "MAX(id) AS high") if "MIN" in text else rows

    def write(df, url, table, properties, add=False):
        rows = spark.createDataFrame(df.collect(), df.schema)
        tables[table] = tables[table].unionByName(rows) if add and table in tables else rows

    monkeypatch.setattr(jdbc, "read_jdbc_by_id_ranges", read)
    monkeypatch.setattr(jdbc.DatabaseTable, "_query", query)
    monkeypatch.setattr(jdbc, "replace_jdbc_table", write)
    monkeypatch.setattr(jdbc, "append_jdbc_table", lambda *args: write(*args, add=True))
    tables["calls"] = calls
    return tables


def test_refresh_reads_events_once_and_replaces_both_tables(spark, database):
    events = edge_events(spark)
    database["trip_events"] = events
    when = batch.DETECTED_AT
    written = {r.table_name: r.rows for r in live.refresh_database(spark, URL, when, user="etl").collect()}
    assert [c[1] for c in database["calls"]].count("trip_events") == 1
    assert same_rows(database["trip_alerts"].collect(), detect_fraud(events, when).collect())
    assert same_rows(database["trip_metrics"].collect(), daily_metrics(events).collect())
    assert written == {t: database[t].count() for t in ("trip_alerts", "trip_metrics")}


def test_topic_events_are_added_once_over_two_runs(spark, database, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    for _ in range(2):
        audit = live.ingest_topic(spark, URL, folder, f"{scratch_dir}/ingest", starting="earliest")
    want = parse_records(read_named(spark, folder, "ride_messages"), keep=())
    assert same_rows(database["trip_events"].select(*EVENT_COLUMNS).collect(), want.collect())
    assert audit.agg({"rows": "sum"}).first()[0] == want.count()


def test_queries_read_a_database(spark, database):
    database["trip_events"] = edge_events(spark)
    assert same_rows(batch.hourly_city_metrics(spark, URL).collect(),
                     batch.metrics.hourly_metrics(database["trip_events"]).collect())
    assert database["calls"] == [(URL, "trip_events", 1, 0, edge_events(spark).count())]
