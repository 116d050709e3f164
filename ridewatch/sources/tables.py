"""Named tables in a folder, and versioned Parquet tables for safe overwrites.

Input folders hold one Parquet file or folder per table (``<name>.parquet``
or ``<name>/``). Output tables are versioned folders: ``replace`` writes a
complete new ``version=N`` folder and readers switch to it only once Spark
has committed it, so a failed job leaves the previous contents readable and
a job may replace a table it reads from. ``append`` adds files to the
current version. A table may start from a *seed* DataFrame (for example the
history already stored elsewhere) that stays part of version 0.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.sources.jdbc import DatabaseTable, is_database

_VERSION = re.compile(r"^version=(\d+)$")
_TOGETHER = re.compile(r"-with-([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<name>.parquet`` or ``<name>/``) or from the database at a JDBC URL."""
    if is_database(folder):
        return DatabaseTable(spark, folder, name).read()
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if path_exists(spark, candidate):
            return spark.read.parquet(candidate)
    raise FileNotFoundError(f"table {name!r} not found in {folder}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast to a declared schema (missing columns become NULL)."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


class ParquetTable:
    """A table stored as committed ``version=N`` Parquet folders under ``path``.

    Nothing is ever overwritten. Every write lands in a new segment folder
    inside a version: ``segment=base`` for a replace, ``segment=append-<id>``
    for an append and ``segment=batch-<n>`` for streaming micro-batch ``n``
    (a retry after a crashed attempt adds ``-<id>`` to the name). Readers take only segments whose write
    committed (Spark's ``_SUCCESS`` marker), so a failed write leaves
    nothing visible, and a replayed micro-batch or version whose earlier
    attempt already committed is skipped. A version counts once its base
    segment committed; version 0 is the table before any replace.

    With ``partition_by`` the files are further split into ``column=value``
    folders, so filters on those columns prune files; ``derived`` computes
    partition columns (such as the event date) that the written rows lack.

    One job at a time may replace a table (as one scheduled refresh at a
    time does); readers may run alongside and always see a whole version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 seed: DataFrame | None = None, partition_by: tuple[str, ...] = (),
                 derived: dict | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if schema is not None else (seed.schema if seed is not None else None)
        self.partition_by = tuple(partition_by)
        self.derived = dict(derived or {})
        self.seed = self._prepare(seed) if seed is not None else None

    # -- listing ----------------------------------------------------------
    def _glob(self, pattern: str) -> list:
        fs, p = _fs(self.spark, pattern)
        found = fs.globStatus(p)
        return list(found) if found is not None else []

    def _exists(self, path: str) -> bool:
        fs, p = _fs(self.spark, path)
        return bool(fs.exists(p))

    def _committed(self, pattern: str) -> list:
        """Commit markers, without those of a joint replace that was not completed."""
        found = [(m, _TOGETHER.search(m.getPath().getParent().getName())) for m in self._glob(f"{pattern}/_SUCCESS")]
        return [m for m, joint in found if joint is None or self._exists(_switch(self.path, joint[1]))]

    def _segments(self, version: int, prefix: str = "") -> list[str]:
        """Committed segment folders of a version whose name starts with ``prefix``.

        One glob for the commit markers, however many segments exist.
        """
        markers = self._committed(f"{self._dir(version)}/segment={prefix}*")
        return sorted(m.getPath().getParent().toString() for m in markers)

    # -- versions ---------------------------------------------------------
    def versions(self) -> list[int]:
        """Committed version numbers (those whose base segment committed), oldest first."""
        found = set()
        for marker in self._committed(f"{self.path}/version=*/segment=base*"):
            m = _VERSION.match(marker.getPath().getParent().getParent().getName())
            if m:
                found.add(int(m.group(1)))
        return sorted(found)

    def current_version(self, at_most: int | None = None) -> int:
        """The latest committed version (optionally the latest not above ``at_most``)."""
        v = [x for x in self.versions() if at_most is None or x <= at_most]
        return v[-1] if v else 0

    def _dir(self, version: int) -> str:
        return f"{self.path}/version={version:08d}"

    def _read_version(self, version: int) -> DataFrame | None:
        segments = self._segments(version)
        if not segments:
            return None
        reader = self.spark.read.option("basePath", self._dir(version))
        if self.schema is not None:
            reader = reader.schema(T.StructType(
                [*self.schema.fields, T.StructField("segment", T.StringType())]))
        df = reader.parquet(*segments)
        names = [f.name for f in self.schema.fields] if self.schema is not None else \
            [c for c in df.columns if c != "segment"]
        return df.select(*names)

    # -- reading ----------------------------------------------------------
    def read(self, at_most: int | None = None) -> DataFrame:
        """The current contents: the latest committed version (not above ``at_most``)."""
        version = self.current_version(at_most)
        own = self._read_version(version)
        if version == 0 and self.seed is not None:
            return self.seed.unionByName(own) if own is not None else self.seed
        if own is None:
            if self.schema is None:
                raise FileNotFoundError(f"table at {self.path} has no data and no schema")
            return self.spark.createDataFrame([], self.schema)
        return own

    # -- writing ----------------------------------------------------------
    def _prepare(self, df: DataFrame) -> DataFrame:
        for name, expr in self.derived.items():
            if name not in df.columns:
                df = df.withColumn(name, expr)
        if self.schema is None:
            self.schema = df.schema
        return conform(df, self.schema)

    def _write(self, df: DataFrame, version: int, segment: str, unique: bool = True) -> None:
        """Write one segment into a folder that does not exist yet."""
        folder = f"{self._dir(version)}/segment={segment}"
        if unique or self._exists(folder):
            folder = f"{folder}-{uuid.uuid4().hex}"
        rows = self._prepare(df)
        if self.partition_by:  # a few files for each folder, not one from every task
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_by])
        writer = rows.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(folder)

    def _has_committed(self, version: int, segment: str) -> bool:
        """Whether some attempt of a named segment committed (first attempt checked directly)."""
        first = f"{self._dir(version)}/segment={segment}"
        if self._exists(f"{first}/_SUCCESS"):
            return True
        return self._exists(first) and bool(self._segments(version, f"{segment}-"))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version; it becomes current once committed.

        Writes happen even when ``df`` is empty, so an empty result clears
        the table. Earlier versions stay on disk. With an explicit
        ``version`` (such as a micro-batch id + 1) a version that already
        committed is left as it is, so a replayed batch writes nothing twice.
        """
        v = self.current_version() + 1 if version is None else version
        if version is None or not self._has_committed(v, "base"):
            self._write(df, v, "base", unique=False)
        return self.read()

    def compact(self) -> DataFrame:
        """Rewrite the current contents as a new version of one segment.

        Tables fed by many micro-batches or appends gather many small
        segments; compacting keeps reads fast. The old version stays on disk.
        """
        return self.replace(self.read())

    def append(self, df: DataFrame) -> None:
        """Add rows to the current version as a new segment."""
        self._write(df, self.current_version(), "append")

    def drop_version(self, version: int) -> None:
        """Delete one version folder; callers pass only versions they wrote in this run."""
        fs, p = _fs(self.spark, self._dir(version))
        if fs.exists(p):
            fs.delete(p, True)

    # -- id high-water mark -------------------------------------------------
    def _high_water_path(self) -> str:
        return f"{self.path}/_id_high_water"

    def id_high_water(self) -> int | None:
        """The largest id ever given to appended rows or micro-batches, if recorded."""
        marks = self._glob(f"{self._high_water_path()}/mark=*")
        return max((int(m.getPath().getName()[5:].split("_")[0]) for m in marks), default=None)

    def _record_high_water(self, top: int | None) -> None:
        if top is not None:
            fs, p = _fs(self.spark, f"{self._high_water_path()}/mark={top}_{uuid.uuid4().hex}")
            fs.create(p).close()

    def _top_id(self, id_column: str) -> int:
        top = self.id_high_water()
        return self.read().agg(F.coalesce(F.max(id_column), F.lit(-1))).first()[0] if top is None else top

    def append_with_ids(self, rows: DataFrame, id_column: str = "id") -> int:
        """Append rows with fresh ids above every id in the table.

        The next id comes from a recorded high-water mark; only the first
        append scans the table for its largest id. The new mark is observed
        while the rows are written, so they are not read twice, and recorded
        in the name of an empty file. Ids come from ``monotonically_increasing_id``:
        unique, and the same on a retried task because the input is split
        the same way. Returns the largest id before the append: every
        appended row has a larger one.
        """
        top = self._top_id(id_column)
        obs = Observation(f"high_water_{uuid.uuid4().hex}")
        fresh = rows.withColumn(id_column, F.lit(top) + F.lit(1) + F.monotonically_increasing_id())
        self.append(fresh.observe(obs, F.max(id_column).alias("top")))
        self._record_high_water(obs.get.get("top"))
        return int(top)

    def write_batch_with_ids(self, rows: DataFrame, batch_id: int, id_column: str = "id") -> int:
        """Write one micro-batch once, with fresh ids like ``append_with_ids``; return its number of rows.

        A replay after a committed attempt writes nothing: it takes the number
        of rows and the largest id from what that attempt stored.
        """
        version, name = self.current_version(), f"batch-{batch_id:012d}"
        found = [F.count(F.lit(1)).alias("rows"), F.max(id_column).alias("top")]
        if self._has_committed(version, name):
            written = self.spark.read.schema(self.schema).parquet(*self._segments(version, name)).agg(*found).first().asDict()
        else:
            obs = Observation(f"batch_{uuid.uuid4().hex}")
            fresh = rows.withColumn(id_column, F.lit(self._top_id(id_column)) + F.lit(1) + F.monotonically_increasing_id())
            self._write(fresh.observe(obs, *found), version, name, unique=False)
            written = obs.get
        self._record_high_water(written.get("top"))
        return int(written.get("rows", 0))

    def write_batch(self, df: DataFrame, batch_id: int, version: int | None = None) -> None:
        """Write one micro-batch once: a replay after a committed attempt writes nothing.

        Batches go to the current version. A stream appending to a table
        and a job replacing it must not run at the same time: a batch
        replayed after the replace would land in the new version again.
        """
        v = self.current_version() if version is None else version
        name = f"batch-{batch_id:012d}"
        if not self._has_committed(v, name):
            self._write(df, v, name, unique=False)


def _switch(path: str, name: str) -> str:
    return f"{path.rpartition('/')[0]}/_together/{name}"


def replace_together(new: list[tuple[ParquetTable, DataFrame]]) -> list[DataFrame]:
    """Replace several tables of one folder in a single step, and read them back.

    Each new version stays hidden until all are complete. Creating one empty file then
    makes them current, so whenever the job stops, all tables are old or all are new.
    """
    if len({table.path.rpartition("/")[0] for table, _ in new}) != 1:
        raise ValueError("tables that change together must lie in one folder")
    name = uuid.uuid4().hex
    for table, rows in new:
        table._write(rows, table.current_version() + 1, f"base-with-{name}", unique=False)
    first = new[0][0]
    fs, p = _fs(first.spark, _switch(first.path, name))
    fs.create(p).close()
    return [table.read() for table, _ in new]


def register_current_views(spark: SparkSession, tables: dict[str, ParquetTable]) -> list[str]:
    """Expose each versioned table's current version to SQL as a temporary view."""
    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
    return list(tables)


def declare_catalog_tables(spark: SparkSession, root: str, database: str | None = None,
                           tables: dict[str, T.StructType] | None = None) -> list[str]:
    """Declare the event, metrics and alert tables in the Spark catalog if missing.

    Each becomes an external Parquet table at ``<root>/<name>`` with its
    fixed schema, for deployments that keep plain Parquet folders (written
    with ``insertInto`` or by other tools) and query them by name. Versioned
    tables are exposed with ``register_current_views`` instead. Existing
    tables are left as they are. Returns the qualified table names.
    """
    from ridewatch.schemas import TRIP_ALERTS, TRIP_EVENTS, TRIP_METRICS
    tables = tables or {"trip_events": TRIP_EVENTS, "trip_metrics": TRIP_METRICS,
                        "trip_alerts": TRIP_ALERTS}
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in tables.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{root.rstrip('/')}/{name}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}`{name}` ({columns}) USING parquet "
                  f"LOCATION '{location}'")
        names.append(f"{prefix}`{name}`")
    return names


def store_bucketed_events(events: DataFrame, table_name: str, buckets: int = 4096) -> DataFrame:
    """Store events as a new catalog table bucketed and sorted by trip_id; return it.

    Jobs reading this table pair starts with ends and aggregate per trip
    without shuffling: the daily metrics need one shuffle (the final per-group
    sums) instead of four, the fraud rules three instead of six. Rows are
    first grouped into one task per bucket so each bucket is one file per
    write. A single trip holding a large share of all rows makes its bucket
    a straggler; there the unbucketed layout, whose shuffles AQE can split,
    is the better choice.
    """
    (events.repartition(buckets, "trip_id")
     .write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, "trip_id").sortBy("trip_id")
     .saveAsTable(table_name))
    return events.sparkSession.table(table_name)
