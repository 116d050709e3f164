"""Connected components, and those of the rider-driver graph.

Components are found with the alternating large-star / small-star edge
rewriting of Kiveris et al. ("Connected Components in MapReduce and
Beyond", SoCC 2014): every round is a neighbour-minimum aggregation and a
join, no node's neighbours are ever gathered into one list, and the number
of rounds grows with the logarithm of the graph size. Minima and edges are
written out before they are joined, so adaptive execution can split the join
partition of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.operators.pairs import trip_starts
from ridewatch.session import stored


def _neighbours(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or itself)."""
    nb = _neighbours(edges)
    m = stored(nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components")
    return (nb.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Edges have b < a."""
    m = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "components")
    linked = edges.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(m.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either the centre of its edges or the end of exactly one."""
    ends = (edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
            .groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
    return ends.where((F.col("up") > 1) | (F.col("up") + F.col("down") > 1)).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one ordered type. Returns node,
    component, one row for each node that has an edge to another node.
    """
    current = stored(edges.where(F.col("a") != F.col("b"))
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    for _ in range(max_rounds):
        if _are_stars(current):
            break
        current = stored(_small_star(stored(_large_star(current), "components")), "components")
    else:
        raise RuntimeError("components did not converge")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def rider_driver_links(events: DataFrame) -> DataFrame:
    """Edges 'r:'+rider - 'd:'+driver from start rows with both ids."""
    starts = trip_starts(events).where(F.col("rider_id").isNotNull() & F.col("driver_id").isNotNull())
    return (starts.select(F.concat(F.lit("r:"), "rider_id").alias("a"),
                          F.concat(F.lit("d:"), "driver_id").alias("b")).distinct())


def rider_driver_components(events: DataFrame) -> DataFrame:
    """Every rider and driver node with its component label and size."""
    comp = stored(connected_components(rider_driver_links(events)), "components")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(stored(sizes, "components"), "component").select("node", "component", "size")
