"""Live event counts per city, event type and five-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewatch.operators.messages import parse_records
from ridewatch.sources.tables import ParquetTable

EVENT_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("city", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("events", T.LongType())])


def windowed_counts(records: DataFrame, window: str = "5 minutes",
                    watermark: str | None = None) -> DataFrame:
    """Events per (window_start, city, event_type) by each event's own time.

    Windows are aligned to the UTC epoch. Without ``watermark`` every window
    stays open (exact counts, state grows with time); with one, a window is
    final once the watermark passes its end and later records are dropped.
    Events dated more than a window after their record are then left out: one
    wrong clock would otherwise close the windows of all others.
    """
    recorded = records.withColumn("recorded", F.col("timestamp"))
    events = parse_records(recorded, keep=("recorded",)).where(F.col("timestamp").isNotNull())
    if watermark:
        ahead = F.col("timestamp") > F.col("recorded") + F.expr(f"INTERVAL {window}")
        events = events.where(~F.coalesce(ahead, F.lit(False))).withWatermark("timestamp", watermark)
    return (events.groupBy(F.window("timestamp", window).alias("w"), "city", "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "city", "event_type", "events"))


def start_live_counts(records: DataFrame, table: ParquetTable, checkpoint: str,
                      available_now: bool = False, window: str = "5 minutes") -> StreamingQuery:
    """Keep a table of exact counts, replaced with the updated totals each batch.

    Batch ``b`` writes version ``b + 1``; the running query removes versions
    it wrote earlier than the last two.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, version=batch_id + 1)
        if batch_id + 1 not in written:
            written.append(batch_id + 1)
        for old in written[:-2]:
            table.drop_version(old)
        del written[:-2]

    writer = (windowed_counts(records, window).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_final_counts(records: DataFrame, sink_path: str, checkpoint: str,
                       watermark: str = "15 minutes", window: str = "5 minutes",
                       available_now: bool = False) -> StreamingQuery:
    """Append each window's counts once, after the lateness allowance has passed."""
    writer = (windowed_counts(records, window, watermark).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)
