"""Ride-share trip-event analytics on Apache Spark.

The package ingests JSON trip events from a topic, pairs each trip's start
with its end, flags suspicious trips with three fixed rules, rolls trips up
into per-city metrics and answers the dashboard's reporting questions. Every
public operator is a ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so Catalyst plans and Spark distributes all of it.

Sub-packages:

* ``functions`` - column expressions (time arithmetic, wire JSON, text).
* ``operators`` - relational building blocks (pairing, fraud, metrics, ...).
* ``sources``   - tables, the message topic and id-range scans.
* ``streaming`` - Structured Streaming ingest, alerting and monitoring.
* ``plans``     - runnable jobs that read named tables from a folder.
"""

__version__ = "0.1.0"
