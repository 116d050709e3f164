"""Relational database tables as sources and sinks (JDBC).

Reads split the table into id ranges (see ``idranges``). Writes keep the
table's own definition: a replace truncates and refills instead of dropping
and recreating the table, so declared column types and keys survive.
``DatabaseTable`` offers what jobs and streams need of a table, so they write to
a database as they do to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.sources.idranges import read_jdbc_by_id_ranges

ROWS_IN_RANGE = 1_000_000


def _writer(df: DataFrame, url: str, table: str, properties: dict | None, batch_size: int):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        w = w.option(key, value)
    return w


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = 10_000) -> None:
    """Replace the rows of an existing table, keeping its definition (truncate + insert).

    Writes even when ``df`` is empty, so an empty result clears the table.
    Not atomic: readers may see the table empty while it refills.
    """
    _writer(df, url, table, properties, batch_size).option("truncate", "true") \
        .mode("overwrite").save()


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      batch_size: int = 10_000) -> None:
    """Insert rows (one transaction per partition; at-least-once under retries)."""
    _writer(df, url, table, properties, batch_size).mode("append").save()


def is_database(place: str) -> bool:
    """Whether tables are kept in a database (a JDBC URL) and not in a folder."""
    return place.startswith("jdbc:")


class DatabaseTable:
    """A table of a relational database.

    ``options`` are those of Spark's JDBC source, such as ``user``, ``driver`` or
    ``numPartitions``, which limits how many connections write at once.
    """

    def __init__(self, spark: SparkSession, url: str, name: str, options: dict | None = None):
        self.spark, self.url, self.name = spark, url, name
        self.options = {k: str(v) for k, v in (options or {}).items()}

    def _query(self, text: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).option("url", self.url).option("query", text).load()

    def read(self) -> DataFrame:
        """All rows; a table with an ``id`` is read in parallel, about a million ids at a time."""
        if "id" not in self._query(f"SELECT * FROM {self.name} WHERE 1 = 0").columns:
            return self._query(f"SELECT * FROM {self.name}")
        low, high = self._query(f"SELECT MIN(id) AS low, MAX(id) AS high FROM {self.name}").first()
        low, high = int(low or 0), int(high or 0)
        return read_jdbc_by_id_ranges(self.spark, self.url, self.name, (high - low) // ROWS_IN_RANGE + 1, low, high + 1, self.options)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace all rows and read them back. ``df`` must not be read from this table."""
        replace_jdbc_table(df, self.url, self.name, self.options)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Add rows; the database gives them ids."""
        append_jdbc_table(df, self.url, self.name, self.options)

    def write_batch_with_ids(self, rows: DataFrame, batch_id: int) -> int:
        """Add a micro-batch and return its number of rows; the database gives them ids.

        A batch that is repeated after a crash can add its rows again.
        """
        rows = rows.persist()
        try:
            self.append(rows)
            return rows.count()
        finally:
            rows.unpersist()
