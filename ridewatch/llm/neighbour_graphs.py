"""Find near neighbours with a hierarchical small-world graph for each shard of the vectors.

1. Equal vectors are one node with the few smallest keys that a result can
   hold, and nodes are dealt to shards by a hash.
2. One task builds the graph of a shard: layers that each hold a sixteenth of the
   one below, as flat arrays of neighbour numbers. Vectors are added a batch at a
   time; a batch finds its neighbours in the graph so far and among itself.
3. All queries pass through every shard, a batch at a time, from the top layer
   down. The best partners of all shards are merged for each query.

Vectors of any length get one more component, so that the largest inner product
is the nearest direction. Scores are computed from the vectors as given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value

LINKS = 16
BEAM = 160
BATCH = 512
#: Bytes of the table of visited nodes, which bounds the queries searched at once.
VISITED_BYTES = 1 << 25
#: Vectors of a shard: a share of the table, so that building and searching grow alike, within bounds.
SHARE, LEAST_ROWS, MOST_ROWS = 60, 8192, 500_000


class Graph:
    """Layers of neighbour numbers over the rows of a matrix of double-precision vectors.

    Rows come in random order, so the first of them form the upper layers.
    """

    def __init__(self, vectors: np.ndarray):
        scaled = vectors / np.abs(vectors).max()
        squares = np.einsum("ij,ij->i", scaled, scaled)
        rest = np.sqrt(np.maximum(1 - squares / squares.max(), 0))
        self.vectors = vectors
        self.points = np.column_stack([scaled / np.sqrt(squares.max()), rest]).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._build(size)

    def _build(self, size: int) -> None:
        links = np.full((size, 2 * LINKS), -1, np.int32)
        first = 0
        while first < size:
            last = min(size, first + min(BATCH, max(first, 4 * LINKS)))
            new = np.arange(first, last)
            near = self.points[new] @ self.points[new].T
            np.fill_diagonal(near, -np.inf)
            best = np.argsort(-near, axis=1)[:, :LINKS]
            found, scores = new[best], np.take_along_axis(near, best, axis=1)
            found = np.where(np.isfinite(scores), found, -1)
            if first:
                seen, their = self._beam(links[:first], self.points[new], self._enter(self.points[new], first), BEAM // 2)
                found, scores = np.concatenate([seen, found], axis=1), np.concatenate([their, scores], axis=1)
            links[new, :LINKS] = self._choose(found, scores, LINKS)
            self._link_back(links, new)
            first = last
        self.layers.append(links)

    def _choose(self, found: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours of each row: first those that are nearer to it than to one chosen before."""
        order = np.argsort(-scores, axis=1, kind="stable")
        found, scores = np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)
        points = self.points[found]
        mutual = points @ points.transpose(0, 2, 1)
        nearest = np.full(scores.shape, -np.inf, np.float32)
        chosen = np.zeros(scores.shape, bool)
        for i in range(found.shape[1]):
            chosen[:, i] = (found[:, i] >= 0) & (scores[:, i] > nearest[:, i])
            nearest = np.where(chosen[:, i, None], np.maximum(nearest, mutual[:, i]), nearest)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        best = np.full((len(found), most), -1, np.int32)
        best[:, :order.shape[1]] = np.take_along_axis(found, order, axis=1)
        return best

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        target, source = links[new, :LINKS].ravel(), np.repeat(new, LINKS)
        source, target = source[target >= 0], target[target >= 0]
        known = (links[target] == source[:, None]).any(axis=1)
        source, target = source[~known], target[~known]
        near = np.einsum("ij,ij->i", self.points[source], self.points[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        who, start, times = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, times)
        fits = place < 2 * LINKS
        more = np.full((len(who), 2 * LINKS), -1, np.int32)
        more[np.repeat(np.arange(len(who)), times)[fits], place[fits]] = source[fits]
        for a in range(0, len(who), BATCH):
            rows, both = who[a:a + BATCH], np.concatenate([links[who[a:a + BATCH]], more[a:a + BATCH]], axis=1)
            scores = np.einsum("ij,ikj->ik", self.points[rows], self.points[both])
            links[rows] = self._choose(both, np.where(both >= 0, scores, -np.inf), 2 * LINKS)

    def _enter(self, queries: np.ndarray, below: int) -> np.ndarray:
        """Where to enter the next layer: the nearest node of the layers so far, among the first ``below``."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            entry = self._beam(links, queries, entry, LINKS)[0]
        return np.where(entry < below, entry, 0)[:, :1]

    def _beam(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` nodes that each query reaches, best first, and their scores; -1 where there are fewer."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(links) + 1), bool)  # the last column is for missing neighbours
        visited[:, -1] = True
        found = np.full((len(queries), width), -1, np.int64)
        scores = np.full((len(queries), width), -np.inf, np.float32)
        done = np.ones((len(queries), width), bool)
        entry = entry[:, :1]
        found[:, 0], done[:, 0] = entry[:, 0], False
        scores[:, 0] = np.einsum("ij,ij->i", queries, self.points[entry[:, 0]])
        visited[rows, entry] = True
        active = np.arange(len(queries))
        while len(active):
            waiting = np.where(done[active], -np.inf, scores[active])
            steps = np.argsort(-waiting, axis=1)[:, :4]  # the best few at once
            real = np.isfinite(np.take_along_axis(waiting, steps, axis=1))
            active, steps, real = active[real[:, 0]], steps[real[:, 0]], real[real[:, 0]]
            if not len(active):
                break
            own = active[:, None]
            done[own, steps] |= real
            near = np.where(real[:, :, None], links[found[own, steps]], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[visited[own, near]] = -1
            visited[own, near] = True
            keep = np.sort(near, axis=1)[:, ::-1][:, :max(int((near >= 0).sum(axis=1).max()), 1)]
            score = np.einsum("ij,ikj->ik", queries[active], self.points[keep])
            score = np.where(keep >= 0, score, -np.inf).astype(np.float32)
            all_found, all_scores = np.concatenate([found[active], keep], axis=1), np.concatenate([scores[active], score], axis=1)
            all_done = np.concatenate([done[active], keep < 0], axis=1)
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
            found[active], scores[active] = np.take_along_axis(all_found, order, 1), np.take_along_axis(all_scores, order, 1)
            done[active] = np.take_along_axis(all_done, order, 1)
        return found, scores

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nodes with the largest inner products found for each query, best first, and these products."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        size = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
        points = np.column_stack([scaled / size[:, None], np.zeros(len(queries))]).astype(np.float32)
        found = self._beam(self.layers[-1], points, self._enter(points, len(self.vectors)), max(BEAM, 2 * k))[0]
        scores = np.einsum("ij,ikj->ik", queries, self.vectors[found])
        scores = np.where(found >= 0, scores, -np.inf)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _answers(graph: Graph, keys: list[np.ndarray], asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The k best rows of the shard for each query, without the query itself."""
    ids, queries = asked.column("id").to_numpy(), _matrix(asked.column("v"))
    found, scores = graph.nearest(queries, k + 1)
    out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    for one, nodes, score in zip(ids, found, scores):
        nodes, score = nodes[nodes >= 0], score[nodes >= 0]
        own = [keys[i] for i in nodes]
        partner, score = np.concatenate(own), np.repeat(score, [len(x) for x in own])
        partner, score = partner[partner != one], score[partner != one]
        best = np.lexsort((partner, -score))[:k]
        for column, values in zip(out, (np.full(len(best), one), partner[best], score[best])):
            column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query_id", "id", "score"])


def _search(k: int):
    """Shards one after the other: first their vectors, then the queries."""
    def run(batches):
        shard, graph, held = None, None, []
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(shards) | np.diff(asks.astype(int))) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                if shards[a] != shard:
                    shard, graph, held = shards[a], None, []
                part = batch.slice(a, b - a)
                if not asks[a]:
                    held.append((part.column("ids").to_pylist(), _matrix(part.column("v"))))
                    continue
                if graph is None and held:
                    keys = [np.array(x) for ids, _ in held for x in ids]
                    graph = Graph(np.concatenate([v for _, v in held]))
                    held = []
                if graph is not None:
                    step = max(1, min(2 * BATCH, VISITED_BYTES // len(keys)))
                    for i in range(0, part.num_rows, step):
                        yield _answers(graph, keys, part.slice(i, step), k)
    return run


def near_neighbours(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows found with the largest inner products for every row that ``is_query`` selects.

    Every row is indexed; the search is approximate. Returns query_id, rank
    (from 1), the key and the score of each partner, computed in double
    precision; ties go to the smaller key and a row is never its own partner.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do rows without a key. All vectors must have one length.
    """
    whole = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), is_query.alias("asks"), F.transform(vector, lambda x: x.cast("double")).alias("v"))
    whole = whole.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
                        & F.exists("v", lambda x: x != 0))
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))  # no result holds more of one vector
    nodes = (whole.select("id", "v").withColumn("first", first).where(F.col("first") <= k + 1)
             .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    n = whole.count()
    shards = max(1, -(-n // min(max(n // SHARE, LEAST_ROWS), MOST_ROWS)))
    held = nodes.select(F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"),
                        F.col("ids")[0].alias("id"), "ids", "v")
    asked = whole.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asks", "id",
                                       F.lit(None).cast("array<bigint>").alias("ids"), "v")
    both = held.unionByName(asked).repartitionById(shards, F.col("shard"))
    both = both.sortWithinPartitions("shard", "asks", F.xxhash64("id"))
    best = both.mapInArrow(_search(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


ship_by_value(__name__)
