"""Exact top-k search by inner product with M-trees.

Vectors are dealt into pages of bounded size. Each page is an M-tree: its vectors hang on
nodes with a centre, a covering radius, the centre's distance to the page's root, and each
vector's distance to its centre. For the distances, every vector of a page is lifted by one
coordinate to the page's largest norm; the nearest vectors are then those with the greatest
inner product. A query opens nodes best first. The stored distances and the triangle
inequality rule out nodes and vectors before any distance to them is computed.

Blocks of queries meet every page, and a query's best rows of all pages are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.session import stored

PAGE_VECTORS = 4096
NODE_VECTORS = 128
QUERY_BLOCK = 512
NODE = "page long, dim int, root binary, centre binary, parent_distance double, radius double, norm double, ids binary, vectors binary, distances binary"


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) without null keys and without vectors that are null, empty or hold a null or non-finite number.

    If a key repeats, the vector that sorts first stands for it.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where((F.size(vector) > 0) & ~bad)
    return good.groupBy(F.col(key).alias("vec_id")).agg(F.min(vector).alias("vector"))


def scale_to_integers(vector: str, factor: int = 1024):
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(factor)))


def build_tree(page: int, ids: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    """Nodes of one page's tree over vectors of equal length."""
    real = vectors.astype(np.float64)
    square = (real * real).sum(axis=1)
    norm = float(square.max())
    lift = np.sqrt(np.maximum(norm - square, 0.0))
    full = np.column_stack([real, lift])
    step = max(1, len(ids) // max(1, len(ids) // NODE_VECTORS))
    centres = full[np.argsort(ids, kind="stable")[::step]]
    gaps = np.sqrt(np.maximum(2 * norm - 2 * full @ centres.T, 0.0))
    nearest = gaps.argmin(axis=1)
    root, nodes = full[0], []
    for i, centre in enumerate(centres):
        own = np.flatnonzero(nearest == i)
        if len(own):
            apart = gaps[own, i]
            nodes.append((page, vectors.shape[1], root.tobytes(), centre.tobytes(), float(np.sqrt(max(0.0, 2 * norm - 2 * float(root @ centre)))),
                          float(apart.max()), norm, ids[own].tobytes(), vectors[own].tobytes(), apart.tobytes()))
    return nodes


class Page:
    """One page's tree, ready for best-first search."""

    def __init__(self, nodes: pd.DataFrame):
        self.norm = float(nodes["norm"].iloc[0])
        self.root = np.frombuffer(nodes["root"].iloc[0])
        self.centres = [np.frombuffer(c) for c in nodes["centre"]]
        self.parent, self.radius = nodes["parent_distance"].to_numpy(), nodes["radius"].to_numpy()
        self.ids = [np.frombuffer(i, np.int64) for i in nodes["ids"]]
        self.apart = [np.frombuffer(d) for d in nodes["distances"]]
        dim = int(nodes["dim"].iloc[0])
        self.vectors = [np.frombuffer(v, np.int64).reshape(-1, dim) for v in nodes["vectors"]]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, the query's own id left out, ties to smaller ids."""
        real = query.astype(np.float64)
        base = float(real @ real) + self.norm
        slack = 1e-6 * (1.0 + np.sqrt(base))
        exact = np.float64 if base < 2 ** 52 else np.int64  # sums of products stay whole numbers
        lifted = np.append(real, 0.0)
        distance = lambda point: float(np.sqrt(max(0.0, base - 2 * float(lifted @ point))))
        hidden = np.abs(distance(self.root) - self.parent) - self.radius
        queue = [(max(0.0, b), i, -1.0) for i, b in enumerate(hidden.tolist())]
        heapq.heapify(queue)
        ids, scores, reach = np.empty(0, np.int64), np.empty(0, np.int64), np.inf
        while queue:
            bound, i, gap = heapq.heappop(queue)
            if bound > reach:
                break
            if gap < 0:
                gap = distance(self.centres[i])
                heapq.heappush(queue, (max(bound, gap - self.radius[i]), i, gap))
                continue
            near = (np.abs(gap - self.apart[i]) <= reach) & (self.ids[i] != query_id)
            if near.any():
                found = (self.vectors[i][near].astype(exact) @ query.astype(exact)).astype(np.int64)
                ids, scores = np.append(ids, self.ids[i][near]), np.append(scores, found)
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    reach = float(np.sqrt(max(0.0, base - 2.0 * float(scores[-1])))) + slack
        return ids, scores


def build_index(vectors: DataFrame) -> DataFrame:
    """Stored tree nodes of every row of ``vectors`` (vec_id long, vector array<long>)."""
    pages = vectors.count() // PAGE_VECTORS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = []
        for _, same in rows.groupby(rows["vector"].map(len)):
            nodes += build_tree(int(rows["page"].iloc[0]), same["vec_id"].to_numpy(np.int64), np.stack(same["vector"].to_list()).astype(np.int64))
        return pd.DataFrame(nodes, columns=[c.split()[0] for c in NODE.split(", ")])

    dealt = vectors.withColumn("page", F.pmod(F.xxhash64("vec_id"), F.lit(pages)))
    return stored(dealt.groupBy("page").applyInPandas(build, NODE), "metric-tree")


def search_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best indexed vectors of each query (vec_id, vector).

    Vectors are compared with vectors of the same length. A query's own id is left out; with
    fewer than k others, all are returned.
    """
    blocks = queries.count() // QUERY_BLOCK + 1
    pages = index.agg(F.max("page")).first()[0] or 0
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long")))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "vector").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .withColumn("page", every(pages)))
    nodes = index.withColumn("block", every(blocks - 1))

    def search(queries: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        trees, found = {dim: Page(same) for dim, same in nodes.groupby("dim")}, []
        for query_id, vector in zip(queries["query_id"], queries["vector"], strict=True):
            if len(vector) in trees:
                ids, scores = trees[len(vector)].search(query_id, np.asarray(vector, np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = asked.groupBy("page", "block").cogroup(nodes.groupBy("page", "block")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.expr("cast(row_number() over (partition by query_id order by score desc, vec_id) as int)")
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
