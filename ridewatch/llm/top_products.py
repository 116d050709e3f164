"""Exact top-k by inner product with the threshold algorithm (Fagin).

Candidates are dealt into blocks. A block keeps one list for every dimension,
sorted by that component. A query reads its lists from the end where its
products are largest, scores the rows it meets, and stops once the best score
that an unread row could reach is below its kth best. Batches of a list grow;
queries that have not stopped after a share of the block read all the rest at
once. Each block gives k rows for every query, and the best of these remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value

CANDIDATES_IN_BLOCK = 16384
QUERIES_IN_BLOCK = 2048


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def threshold_top(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query, the ids and scores of its k best rows other than itself."""
    n, width = rows.shape
    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    found: list = [None] * len(queries)
    waiting = np.arange(len(queries))
    depth = 4 * k
    while len(waiting) and depth * width < n:
        # An unread row is at most at this depth in every list.
        bound = np.maximum(queries[waiting], 0) @ values[n - 1 - depth] + np.minimum(queries[waiting], 0) @ values[depth]
        left = []
        for i, limit in zip(waiting, bound):
            up = queries[i] > 0
            read = np.unique(np.concatenate([order[n - depth:, up].ravel(), order[:depth, queries[i] < 0].ravel()]))
            read = read[ids[read] != query_ids[i]]
            scores = rows[read] @ queries[i]
            best = _best(ids[read], scores, k)
            if len(best) == k and scores[best[-1]] > limit:
                found[i] = ids[read][best], scores[best]
            else:
                left.append(i)
        waiting = np.array(left, np.int64)
        depth *= 8
    for at in range(0, len(waiting), 128):
        some = waiting[at:at + 128]
        for i, scores in zip(some, queries[some] @ rows.T):
            other = ids != query_ids[i]
            best = _best(ids[other], scores[other], k)
            found[i] = ids[other][best], scores[other][best]
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _search(k: int):
    def run(block: pa.Table) -> pa.Table:
        asked = block.filter(block["is_query"])
        held = block.filter(pa.compute.invert(block["is_query"]))
        out = []
        if asked.num_rows and held.num_rows:
            width = len(held["v"][0])
            query_ids = asked["id"].to_numpy()
            rows, queries = _matrix(held["v"], width), _matrix(asked["v"], width)
            if width * float(np.abs(rows).max()) * float(np.abs(queries).max()) < 1 << 53:  # exact, and faster, as doubles
                rows, queries = rows.astype(np.float64), queries.astype(np.float64)
            found = threshold_top(held["id"].to_numpy(), rows, query_ids, queries, k)
            out = [(q, i, s) for q, (ids, scores) in zip(query_ids, found) for i, s in zip(ids, scores)]
        return pa.table({"query_id": pa.array([int(r[0]) for r in out], pa.int64()),
                         "id": pa.array([int(r[1]) for r in out], pa.int64()),
                         "score": pa.array([int(r[2]) for r in out], pa.int64())})
    return run


def top_products(vectors: DataFrame, is_query, k: int, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 256) -> DataFrame:
    """The k rows with the highest inner products for every row that ``is_query`` selects.

    Components are first turned into the integers floor(scale * x), so scores are
    exact as long as they fit in 64 bits. Returns query_id, rank (from 1), the key and score of each partner; ties
    go to the smaller key and a row is never its own partner. Vectors that are
    null, empty or hold null or non-finite components take no part, nor do rows
    without a key. All vectors must have one length.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(good)
    whole = valid.select(F.col(key).cast("bigint").alias("id"), is_query.alias("asks"),
                         F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("v"))
    n, asking = whole.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, parts = -(-max(n, 1) // CANDIDATES_IN_BLOCK), -(-max(asking, 1) // QUERIES_IN_BLOCK)

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int, salt: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")

    held = whole.select("id", "v", F.lit(False).alias("is_query"), dealt(blocks, 1).alias("block"), every(parts).alias("part"))
    asked = whole.where("asks").select("id", "v", F.lit(True).alias("is_query"), every(blocks).alias("block"),
                                       dealt(parts, 2).alias("part"))
    best = (held.unionByName(asked).groupBy("block", "part")
            .applyInArrow(_search(k), "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


ship_by_value(__name__)
