"""Weighted rendezvous hashing of record keys over shards, with gapless slots.

Every shard bids for a record with a hash of the record's key and the shard's
number; the best bid wins. A shard that is added only takes records to itself,
and one that is removed only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.session import stored

ROWS_PER_RUN = 4096


def unused(columns: Sequence[str], *names: str) -> list[str]:
    """The names, lengthened where the columns have them already (in any case)."""
    taken = {c.lower() for c in columns}
    return [next(n for i in range(len(taken) + 1) if (n := name + "_" * i).lower() not in taken) for name in names]


def _bid(key: str, shard: int, weight: float) -> Column:
    """An exponential draw with the shard's weight as its rate; the smallest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
    return F.struct((-F.ln(uniform) / weight).alias("bid"), F.lit(shard).alias("shard"))


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key, among shards with these positive weights.

    Rows with the same key share a shard; a null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = [_bid(key, i, float(w)) for i, w in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    The table is written once; its rows are counted in short runs of each file,
    the runs' sizes are summed in order, and a row's slot is the rows before
    its run plus its place in it. No task holds a shard, whatever its size.
    """
    table = stored(df.drop(slot), "shards")
    file, number, part, n, before, place = unused(df.columns, "_file", "_row", "_run", "_n", "_before", "_place")
    run = [shard, file, part]
    rows = (table.withColumn(file, F.col("_metadata.file_name")).withColumn(number, F.col("_metadata.row_index"))
            .withColumn(part, F.floor(F.col(number) / ROWS_PER_RUN)))
    runs = rows.groupBy(*run).agg(F.count(F.lit(1)).alias(n))
    earlier = Window.partitionBy(shard).orderBy(file, part).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*run, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(*run).orderBy(number))
    return (rows.withColumn(place, within).join(runs, run)
            .select(*table.columns, (F.col(before) + F.col(place) - 1).alias(slot)))
