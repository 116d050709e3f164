"""Streams equal their batch counterparts, across micro-batches and a restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ridewatch.operators import metrics
from ridewatch.operators.messages import parse_records
from ridewatch.sources.tables import ParquetTable, read_named

WAVES = 3


@pytest.fixture(scope="module")
def records(spark, data_root):
    return read_named(spark, str(data_root / "sf0.001"), "ride_messages")


def _land(records, landing, waves):
    """Write the records into the landing folder in time-ordered files."""
    ranked = records.withColumn("_wave", F.ntile(WAVES).over(
        Window.orderBy("timestamp", "partition", "offset")))
    for w in waves:
        ranked.where(F.col("_wave") == w + 1).drop("_wave").coalesce(1) \
            .write.mode("overwrite").parquet(f"{landing}/wave={w}")


def test_batches_of_many_partitions_get_ids_above_stored_ones(spark, scratch_dir):
    seed = spark.range(0, 100).withColumn("day", F.lit(1))
    table = ParquetTable(spark, f"{scratch_dir}/rows", seed.schema, seed, partition_by=("day",))
    rows = spark.range(0, 6000, 1, 5000).select(F.lit(2).alias("day"))
    assert table.write_batch_with_ids(rows, 0) == 6000
    assert len(table.read().where("id > 99").inputFiles()) < 20
    assert table.write_batch_with_ids(rows, 0) == 6000  # replayed: counted, not written
    table.append_with_ids(seed.limit(10))
    assert table.write_batch_with_ids(seed.limit(20), 1) == 20
    ids = [r.id for r in table.read().select("id").collect()]
    assert len(ids) == len(set(ids)) == 6130
