"""Parallel scans of the event table split into id ranges.

JDBC sources split natively (``read.jdbc`` with range predicates). For
Parquet, the same predicates become one filtered scan per range; each prunes
row groups by the id statistics, and together they return every row once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def id_range_predicates(n: int, lower: int, upper: int, column: str = "id") -> list[str]:
    """n disjoint predicates covering every value, NULL included.

    The first range also takes NULL and everything below ``lower``, the last
    everything from its start upward, so the bounds only guide the split.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1 or upper <= lower:
        return [f"{column} IS NULL OR {column} = {column}"]
    stride = max((upper - lower) // n, 1)
    cuts = [lower + stride * i for i in range(1, n)]
    cuts = sorted(set(c for c in cuts if c < upper)) or [upper]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def scan_by_id_ranges(table: DataFrame, n: int, lower: int, upper: int,
                      column: str = "id") -> DataFrame:
    """Union of ``n`` range-filtered scans of a table."""
    parts = [table.where(p) for p in id_range_predicates(n, lower, upper, column)]
    return reduce(DataFrame.unionAll, parts)


def read_jdbc_by_id_ranges(spark: SparkSession, url: str, table: str, n: int, lower: int,
                           upper: int, properties: dict | None = None,
                           column: str = "id", fetch_size: int = 10_000) -> DataFrame:
    """Read a JDBC table with ``n`` parallel range queries on ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, predicates=id_range_predicates(n, lower, upper, column),
                           properties=props)
