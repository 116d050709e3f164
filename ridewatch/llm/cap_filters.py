"""Link vectors with a high cosine through spherical-cap filters.

Filters are the words of a random product code: the space is turned and cut
into a few blocks, each with its own random directions, and every combination
of one direction from each block is a filter. A vector is listed under all
filters whose inner product with it exceeds a threshold (lower for a vector that
lies far from all filters); the combinations are found from the blocks' partial
sums without trying them all. Near vectors share
filters almost surely. Vectors with a filter in common are compared exactly,
each pair under the first filter that it shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value
from ridewatch.operators.graph import connected_components
from ridewatch.session import stored

BLOCKS = 4
#: Directions of each block: at least, and at most (so that a filter's number fits 32 bits).
FEWEST_DIRECTIONS, MOST_DIRECTIONS = 32, 215
FILTERS_PER_VECTOR = 16
FEWEST_FILTERS = 12
ROWS_IN_CELL = 1000


class ProductCode:
    """Random directions for every block, and the threshold that lists a vector under so many filters on average."""

    def __init__(self, width: int, directions: int = FEWEST_DIRECTIONS, seed: int = 0, per_vector: float = FILTERS_PER_VECTOR):
        random = np.random.default_rng(seed)
        self.padded = -(-width // BLOCKS) * BLOCKS
        self.turn = np.linalg.qr(random.standard_normal((self.padded, self.padded)))[0][:width]
        # Finer codes would tell near vectors of few components apart.
        directions = min(directions, max(self.padded, self.padded ** 2 // 16))
        if self.padded == BLOCKS:  # a line has two directions only
            code = np.tile([[1.0], [-1.0]], (BLOCKS, 1, 1))
        else:
            code = random.standard_normal((BLOCKS, directions, self.padded // BLOCKS))
        self.fewest = min(FEWEST_FILTERS, code.shape[1] ** BLOCKS // 3)
        self.rows = max(1, (1 << 20) // code.shape[1] ** 2)  # vectors at a time, for bounded memory
        self.code = code / np.linalg.norm(code, axis=2, keepdims=True) / np.sqrt(BLOCKS)
        sample = random.standard_normal((128, width))
        first, second = self._halves(sample / np.linalg.norm(sample, axis=1, keepdims=True))
        second.sort(axis=1)
        low, high = 0.0, 1.0
        for _ in range(24):
            self.threshold = (low + high) / 2
            listed = sum(b.size - np.searchsorted(b, self.threshold - a).mean() for a, b in zip(first, second))
            if listed * first.shape[1] > per_vector * len(sample):
                low = self.threshold
            else:
                high = self.threshold

    def _halves(self, units: np.ndarray) -> list[np.ndarray]:
        """Inner products with all combinations of the first two blocks, and of the last two."""
        parts = (units @ self.turn).reshape(len(units), BLOCKS, -1)
        scores = np.einsum("nbd,bkd->bnk", parts, self.code)
        return [(scores[i][:, :, None] + scores[i + 1][:, None, :]).reshape(len(units), -1) for i in (0, 2)]

    def filters(self, units: np.ndarray) -> list[np.ndarray]:
        """All filters of each unit vector; one that exceeds the threshold of few filters lowers it."""
        out = []
        for start in range(0, len(units), self.rows):
            first, second = self._halves(units[start:start + self.rows])
            for a, b, threshold in zip(first, second, self._thresholds(first, second)):
                i = np.flatnonzero(a > threshold - b.max())
                j = np.flatnonzero(b > threshold - a.max())
                x, y = np.nonzero(a[i][:, None] + b[j] > threshold)
                out.append(np.sort(i[x] * len(b) + j[y]))
        return out

    def _thresholds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The threshold of each vector: lowered in steps until enough filters exceed it."""
        most = min(self.fewest, first.shape[1])  # the highest sums are made of the highest parts
        a, b = (np.partition(x, -most, axis=1)[:, -most:].copy() for x in (first, second))
        sums = (a[:, :, None] + b[:, None, :]).reshape(len(a), -1)
        last = np.partition(sums, -self.fewest, axis=1)[:, -self.fewest]
        steps = np.subtract.accumulate(np.append(self.threshold, np.full(250, 0.01)))
        return steps[(steps < last[:, None]).argmax(axis=1)]


def _units(column: pa.Array) -> np.ndarray:
    rows = np.stack([x.values.to_numpy(zero_copy_only=False) for x in column]).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions_for(vectors: int) -> int:
    """Directions of each block for so many vectors. The number of filters grows as they do, so lists keep their length."""
    return int(min(max(np.ceil(vectors ** (1 / BLOCKS)), FEWEST_DIRECTIONS), MOST_DIRECTIONS))


def _list(directions: int, seed: int):
    def run(batches):
        codes = {}
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                units = _units(part.column("v"))
                code = codes.get(units.shape[1]) or ProductCode(units.shape[1], directions, seed)
                codes[units.shape[1]] = code
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"),
                                                  pa.array([f.tolist() for f in code.filters(units)], pa.list_(pa.int32()))],
                                                 ["id", "label", "filters"])
    return run


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists of a column, and where each list starts and the last one ends."""
    sizes = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), np.append(0, np.cumsum(sizes, dtype=np.int64))


def _compare(least: float, rows: dict[str, np.ndarray], a: int, b: int) -> tuple[np.ndarray, ...] | None:
    """Links among the rows a to b, one cell of a filter: ids, numbers of vectors linked, smallest linked id."""
    (items, starts), (filters, ends) = rows["v"], rows["filters"]
    if len(set(np.diff(starts[a:b + 1]))) > 1:
        raise ValueError("vectors of one label have different lengths")
    units = items[starts[a]:starts[b]].reshape(b - a, -1).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    ids, part, copies = (rows[c][a:b] for c in ("id", "part", "copies"))
    if rows["low"][a] != rows["high"][a]:
        linked &= part[:, None] != part
    if not linked.any():
        return None
    before = [x[x < rows["filter"][a]] for x in (filters[ends[i]:ends[i + 1]] for i in range(a, b))]
    names, place = np.unique(np.concatenate(before), return_inverse=True)
    shared = np.zeros((len(ids), len(names)), np.float32)
    shared[np.repeat(np.arange(len(ids)), [len(x) for x in before]), place] = 1
    linked &= shared @ shared.T == 0
    if not linked.any():
        return None
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    some = linked.any(axis=1)
    return ids[some], (linked * copies).sum(axis=1)[some], root[some]


def _compare_cells(least: float):
    keys = ["label", "filter", "low", "high"]

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            edges = _edges(held, keys)
            yield from _links(held, edges, least)
            held = held.slice(edges[-1])
        if held is not None:
            yield from _links(held, [*_edges(held, keys), held.num_rows], least)
    return run


def _edges(table: pa.Table, keys: list[str]) -> list[int]:
    """Where each cell of sorted rows starts."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = table[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new).tolist()


def _links(table: pa.Table, edges: list[int], least: float):
    rows = {c: _lists(table[c]) if c in ("v", "filters") else table[c].to_numpy() for c in table.column_names if c != "label"}
    found = [r for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 and (r := _compare(least, rows, a, b))]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)],
                                         ["id", "links", "root"])


def near_vectors(vectors: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", seed: int = 0) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group what links connect.

    Returns key, n_links (other vectors linked directly), component_id (smallest
    key that links reach) and kept (whether that is the row's own). Vectors that
    are null, empty, zero or hold null or non-finite components, and rows without
    a label, link with nothing. Keys are integers and should be unique. Equal
    vectors are compared as one; links between others are found with a
    probability that the number of filters sets, and checked in double precision.
    """
    own = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    valid = own.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()).where(good)
    same = ["label", "h1", "h2"]
    valid = valid.withColumn("h1", F.xxhash64("v")).withColumn("h2", F.xxhash64(F.lit(1), "v"))
    classes = stored(valid.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    copies = stored(valid.select("id", *same).join(classes, same).select("id", "first", "copies"), "vectors")
    single = valid.join(copies.where("id = first").select("id", "copies"), "id").select("id", "label", "v", "copies")

    type_of = single.schema["label"].dataType.simpleString()
    listed = stored(single.select("id", "label", "v").mapInArrow(_list(directions_for(classes.count()), seed), f"id long, label {type_of}, filters array<int>"),
                    "vectors")
    entries = listed.select("id", "label", F.explode("filters").alias("filter"))
    shared = stored(entries.groupBy("label", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "vectors")
    # Long lists are compared in cells of two parts each.
    parts = F.ceil(F.col("n") / ROWS_IN_CELL).cast("int")
    entries = (entries.join(shared, ["label", "filter"]).withColumn("parts", parts)
               .withColumn("part", F.pmod(F.xxhash64("id", F.lit(3)), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("id", "label", "filter", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    cell = ["label", "filter", "low", "high"]
    found = stored(entries.join(single.drop("label"), "id").join(listed.select("id", "filters"), "id")
                   .repartition(*cell).sortWithinPartitions(*cell)
                   .mapInArrow(_compare_cells(least), "id long, links long, root long"), "vectors")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = stored(found.groupBy("id").agg(F.sum("links").alias("links"))
                   .join(components.withColumnRenamed("node", "id"), "id", "full"), "vectors")
    grouped = (copies.join(links.withColumnRenamed("id", "first"), "first", "left")
               .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    return (own.select("id").join(grouped, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


ship_by_value(__name__)
