"""Sources and sinks: named Parquet tables, the trip-event topic, id-range scans."""
