"""Runnable jobs.

``jobs`` holds the table-maintaining jobs (fraud, metrics, refresh, ingest,
merges). ``batch``, ``streams`` and ``models`` expose every query as a
function of ``(spark, data_dir)`` that reads its named input tables from
``data_dir`` and returns a DataFrame; jobs that maintain tables write them
under a fresh folder in the session's checkpoint folder and return what
they wrote.
"""
