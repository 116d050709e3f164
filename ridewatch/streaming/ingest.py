"""Streaming ingest of topic records into the event table, with an audit trail."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import types as T

from ridewatch.operators.messages import accepted_events, classify_records, parse_records, rejected_records
from ridewatch.sources.tables import ParquetTable

AUDIT = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType())])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_ingest(records: DataFrame, events: ParquetTable, checkpoint: str,
                 audit: ParquetTable | None = None, available_now: bool = False,
                 interval: str | None = None) -> StreamingQuery:
    """Append every parsed record to the event table, one micro-batch at a time.

    Nothing is validated or dropped: malformed records become all-NULL rows
    and never stop the stream. Each batch's files are replaced if the batch
    is replayed after a failure, so no record is lost or written twice. With
    an ``audit`` table, one row per batch records its id, the rows written
    (after a crash, those that the first attempt stored) and the wall time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        t0 = time.monotonic()
        rows = events.write_batch_with_ids(parse_records(batch, keep=()), batch_id)
        if audit is not None:
            seconds = time.monotonic() - t0
            row = batch.sparkSession.createDataFrame([(int(batch_id), rows, float(seconds))], AUDIT)
            audit.write_batch(row, batch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_validated_ingest(records: DataFrame, events: ParquetTable, quarantine: ParquetTable,
                           checkpoint: str, available_now: bool = False,
                           interval: str | None = None) -> StreamingQuery:
    """Accepted records go to the event table, rejected ones to the quarantine.

    Each batch is classified once (cached for the two writes); both writes
    replace their batch files on replay, so every record lands in exactly one
    table whatever the batch boundaries and restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        try:
            quarantine.write_batch(rejected_records(classified), batch_id)
            events.write_batch_with_ids(accepted_events(classified), batch_id)
        finally:
            classified.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
