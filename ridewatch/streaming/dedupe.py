"""Streaming removal of byte-identical redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def distinct_payloads(records: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """Each distinct payload once, however late a copy arrives.

    The state keeps one SHA-256 digest (plus length) per payload seen, not
    the payload itself; NULL payloads share one key. Without a horizon the
    state holds every key, since a redelivery may come at any time.
    ``state_horizon`` (for example ``"7 days"`` of record time) forgets keys
    after that delay; a copy arriving later is then emitted again, so it is
    off by default.
    """
    key = F.when(F.col("value").isNull(), F.lit("null")).otherwise(
        F.concat(F.sha2(F.col("value"), 256), F.lit(":"), F.length("value").cast("string")))
    keyed = records.select(key.alias("payload_key"), "value", "timestamp")
    if state_horizon:
        deduped = keyed.withWatermark("timestamp", state_horizon) \
            .dropDuplicatesWithinWatermark(["payload_key"])
    else:
        deduped = keyed.dropDuplicates(["payload_key"])
    return deduped.select("value")


def start_dedupe(records: DataFrame, sink_path: str, checkpoint: str,
                 available_now: bool = False, state_horizon: str | None = None) -> StreamingQuery:
    """Write first deliveries to a Parquet file sink (exactly-once)."""
    writer = (distinct_payloads(records, state_horizon).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)
