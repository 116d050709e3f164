"""Mix sources to target weights under a token budget.

Sources form a tree (for example domain, language, source). The budget flows
from the root: siblings share their parent's budget by weight, and what one of
them cannot fill goes to its siblings first; only what a whole subtree cannot
fill goes to the subtree's own siblings. Each leaf then gives whole epochs of
its documents and the first part of one more, in an order drawn from the seed
and the epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.llm.shards import unused
from ridewatch.session import stored

CELLS = 1 << 14


def _weight(levels: Sequence[str], weights: Mapping[tuple, float]) -> Column:
    """The weight of a node: that of its path from the root, or 1."""
    found = F.lit(None).cast("double")
    for path, weight in weights.items():
        if weight <= 0:
            raise ValueError("weights must be positive; leave a source out of the input instead")
        if len(path) == len(levels):
            here = F.lit(True)
            for level, value in zip(levels, path):
                here = here & F.col(level).eqNullSafe(F.lit(value))
            found = F.when(here, F.lit(float(weight))).otherwise(found)
    return F.coalesce(found, F.lit(1.0))


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & a[c].eqNullSafe(b[c])
    return condition


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], share: float,
            max_epochs: int) -> DataFrame:
    """Tokens that each leaf gives. ``leaves`` has the levels and the ``tokens`` of each leaf."""
    nodes = leaves.withColumn("_most", F.col("tokens").cast("double") * max_epochs)
    given = leaves.agg((F.sum("tokens") * F.lit(float(share))).alias("_given"))
    parent = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[:depth - 1])
        level = nodes.groupBy(*path).agg(F.sum("_most").alias("_most")).withColumn("_weight", _weight(path, weights))
        if parent is None:
            level = level.join(F.broadcast(given))  # one row
        else:
            level = level.join(parent, _same(level, parent, above)).select(level["*"], parent["_given"])
        by_need = Window.partitionBy(*above).orderBy(F.col("_most") / F.col("_weight"), *path)
        filled = F.coalesce(F.sum("_most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        level = level.withColumn("_rate", (F.col("_given") - filled) / open_weight)
        # Nodes that cannot fill their share come first; the rest share what is left at one rate.
        short = F.col("_most") <= F.col("_rate") * F.col("_weight")
        rate = F.max(F.when(~short, F.col("_rate"))).over(Window.partitionBy(*above))
        parent = level.withColumn("_level_rate", rate).select(
            *path, F.when(short, F.col("_most")).otherwise(F.col("_level_rate") * F.col("_weight")).alias("_given"))
    return parent.withColumnRenamed("_given", "budget")


def mix_sources(docs: DataFrame, key: str, tokens: Column, levels: Sequence[str],
                weights: Mapping[tuple, float] | None = None, share: float = 1.0, max_epochs: int = 4,
                seed: int = 0, epoch: str = "epoch") -> DataFrame:
    """Documents of a mixture of ``share`` times the input's tokens, with the epoch (from 0) of each.

    ``weights`` maps paths from the root, such as ``("web", "en")``, to weights
    among their siblings; others weigh 1. A document is repeated for every
    epoch it is in, at most ``max_epochs`` times. A leaf never gives more
    tokens than its budget. Rows with equal keys stay together; null levels are
    sources of their own; documents without tokens come with whole epochs only,
    or with the start of one. An empty input gives an empty mixture.
    """
    levels = list(levels)
    sizes = stored(docs.select(F.col(key).alias("_key"), *levels, F.coalesce(tokens, F.lit(0)).cast("bigint")
                               .alias("_tokens")), "mixture")
    leaves = sizes.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"))
    leaves = stored(leaves, "mixture")
    plan = budgets(leaves, levels, weights or {}, share, max_epochs)
    plan = leaves.join(plan, _same(leaves, plan, levels)).select(leaves["*"], "budget")
    whole = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-6) / F.col("tokens"))).otherwise(F.lit(0))
    plan = stored(plan.withColumn("_whole", whole.cast("int"))
                  .withColumn("_rest", F.floor(F.col("budget") + 1e-6).cast("bigint") - F.col("_whole") * F.col("tokens")),
                  "mixture")

    def order(key_column: str, epochs: str = "_whole") -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.col(key_column), F.lit(seed), F.col(epochs)), 1)

    # The place in the partial epoch's order at which the rest of the budget is used up: first the
    # cell of the order in which that happens, then the exact place within this cell.
    size = (1 << 63) // CELLS
    placed = (sizes.join(plan.drop("tokens"), _same(sizes, plan, levels))
              .select(*[sizes[c] for c in levels], "_rest", "_tokens", order("_key").alias("_order"))
              .withColumn("_cell", F.floor(F.col("_order") / F.lit(size))))
    so_far = Window.partitionBy(*levels).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = (placed.groupBy(*levels, "_rest", "_cell").agg(F.sum("_tokens").alias("_in_cell"))
             .withColumn("_total", F.sum("_in_cell").over(so_far)))
    cells = stored(cells.where((F.col("_total") > F.col("_rest")) & (F.col("_total") - F.col("_in_cell") <= F.col("_rest")))
                   .select(*levels, "_cell", (F.col("_total") - F.col("_in_cell")).alias("_before")), "mixture")
    edge = (placed.join(cells, _same(placed, cells, [*levels, "_cell"]))
            .select(*[placed[c] for c in [*levels, "_rest", "_order", "_tokens"]], "_before")
            .groupBy(*levels, "_rest", "_before", "_order").agg(F.sum("_tokens").alias("_tokens")))
    so_far = Window.partitionBy(*levels).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    ends = (edge.withColumn("_total", F.col("_before") + F.sum("_tokens").over(so_far))
            .where(F.col("_total") > F.col("_rest")).groupBy(*levels).agg(F.min("_order").alias("_end")))
    plan = stored(plan.join(ends, _same(plan, ends, levels), "left").select(*[plan[c] for c in levels], "_whole", "_end"),
                  "mixture")
    own = docs.drop(epoch)
    whole, end, copies = unused(own.columns, "_whole", "_end", "_copies")
    taken = own.join(plan, _same(own, plan, levels)).select(own["*"], plan["_whole"].alias(whole), plan["_end"].alias(end))
    partial = order(key, whole) < F.col(end)
    return (taken.withColumn(copies, F.col(whole) + F.when(partial, 1).otherwise(0)).where(F.col(copies) > 0)
            .select(*own.columns, F.explode(F.sequence(F.lit(0), F.col(copies) - 1)).alias(epoch)))
