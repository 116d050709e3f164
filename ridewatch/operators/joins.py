"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup table that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def with_spread(df: DataFrame, key: str) -> DataFrame:
    """Add ``spread``, a number that follows from the key, to join by both.

    A side that was grouped by the key alone is then dealt out anew for the
    join. Adaptive execution splits a hot key only between two such shuffles.
    """
    return df.withColumn("spread", F.crc32(F.col(key).cast("binary")))


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast, but only after checking its size.

    The table is cached while it is counted, so the check and the join
    compute it once; counting stops early (``limit``). A table over the
    bound is released and returned unchanged, to be joined by shuffle.
    """
    cached = df.persist()
    if cached.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df
