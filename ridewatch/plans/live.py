"""Jobs that keep a relational database up to date.

``ingest_topic`` stores a topic's events in the database's ``trip_events`` and
``refresh_database`` derives ``trip_alerts`` and ``trip_metrics`` from them; a scheduler
runs the second every few minutes. The three tables must exist. Further keyword
arguments are options of Spark's JDBC source, such as ``user`` and ``driver``; the
password is best left to the database driver's own password file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.plans.jobs import Warehouse, refresh
from ridewatch.plans.streams import topic_records
from ridewatch.session import run_dir, stored_for_now, use_utc
from ridewatch.sources.jdbc import DatabaseTable
from ridewatch.sources.tables import ParquetTable
from ridewatch.streaming.ingest import AUDIT, start_ingest


def ingest_topic(spark: SparkSession, url: str, records: str, checkpoint: str, starting="latest",
                 interval: str | None = None, **options) -> DataFrame:
    """Add the events of a topic (``kafka://brokers/topic`` or a folder of records) to the database at ``url``.

    The first run starts at the newest record unless ``starting`` is ``earliest``; later
    ones go on where the ``checkpoint`` folder says. With an ``interval``, such as ``10 seconds``, the job runs until
    it is stopped, else until all records that are there now are stored. Returns one row for each micro-batch.
    """
    audit = ParquetTable(spark, f"{checkpoint.rstrip('/')}/ingest_audit", AUDIT)
    query = start_ingest(topic_records(spark, records, checkpoint, starting), DatabaseTable(spark, url, "trip_events", options),
                         f"{checkpoint.rstrip('/')}/query", audit, available_now=interval is None, interval=interval)
    query.awaitTermination()
    return audit.read()


def refresh_database(spark: SparkSession, url: str, detected_at=None, **options) -> DataFrame:
    """Rebuild alerts and metrics from the events in the database at ``url``; returns rows written per table.

    The events are read once. Both results are complete before the first
    table is replaced, so a failure of the computation leaves the database as it was.
    """
    use_utc(spark)
    tables = Warehouse(spark, run_dir(spark, "refresh"))
    alerts, metrics = tables.alerts(), tables.metrics()
    with stored_for_now(DatabaseTable(spark, url, "trip_events", options).read(), "events") as events:
        written = refresh(events, alerts, metrics, detected_at)
    DatabaseTable(spark, url, "trip_alerts", options).replace(alerts.read())
    DatabaseTable(spark, url, "trip_metrics", options).replace(metrics.read())
    return written
