"""Exact search for the vectors with the highest inner products.

Vectors are dealt into blocks.  Each pair of a block of queries and a block of
candidates is searched by two cover trees, one over each side: a pair of nodes is
passed over when no candidate below can beat the worst kth score among the
queries below, as their centres and covering radii show.  The best of each
block are then merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
BALLS = 16
RESULT = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Points within ``radius`` of a centre; a leaf has no children."""

    points: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray) -> Node:
    """Cover the points by balls of half the radius, and so on down to small leaves.

    Where ``BALLS`` of them don't cover a node, as with vectors far from each other in many
    dimensions, the other points go to the nearest centre.  Radii are measured, so bounds hold
    for such balls too.
    """
    def ball(of: np.ndarray) -> tuple[Node, np.ndarray]:
        distance = np.linalg.norm(vectors[of] - vectors[of[0]], axis=1)
        return Node(of, vectors[of[0]], float(distance.max())), distance

    root = ball(points)
    open_nodes = [root]
    while open_nodes:
        node, distance = open_nodes.pop()
        if len(node.points) <= LEAF or not node.radius:
            continue
        left, groups = node.points[np.argsort(distance, kind="stable")], []
        while len(left) and len(groups) < BALLS:
            near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= node.radius / 2
            groups.append(left[near])
            left = left[~near]
        if len(left):
            centers = vectors[[x[0] for x in groups]]
            # Half the squared distance, but for what is the same for all centres.
            nearest = ((centers * centers).sum(axis=1) / 2 - vectors[left] @ centers.T).argmin(axis=1)
            groups = [np.concatenate([x, left[nearest == i]]) for i, x in enumerate(groups)]
        children = [ball(x) for x in groups]
        node.children = [x for x, _ in children]
        open_nodes += children
    return root[0]


class Best:
    """The k best candidates of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.worst = np.full(queries, -np.inf)
        self.rows = np.zeros((0, 3))  # query, score, id

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.isin(self.rows[:, 0], query)
        rows = np.concatenate([self.rows[touched], np.column_stack([query, score, ids])])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        first = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
        place = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
        full = place == self.k - 1
        self.worst[rows[full, 0].astype(int)] = rows[full, 1]
        self.rows = np.concatenate([self.rows[~touched], rows[place < self.k]])


def products(queries: np.ndarray, q: Node, vectors: np.ndarray, c: Node) -> np.ndarray:
    """Inner products of the points of two leaves."""
    return queries[q.points] @ vectors[c.points].T


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> np.ndarray:
    """Rows of query position, score and candidate id: the k best for each query."""
    best, order = Best(len(queries), k), count()

    def bound(q: Node, c: Node) -> float:
        return (q.center @ c.center + np.linalg.norm(q.center) * c.radius
                + np.linalg.norm(c.center) * q.radius + q.radius * c.radius)

    tree = cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(len(vectors)))
    pairs = [(-bound(*tree), next(order), *tree)]
    while pairs:
        highest, _, q, c = heapq.heappop(pairs)
        # The margin covers rounding in the bound.
        if -highest * (1 + 1e-9) + 1e-6 < best.worst[q.points].min():
            continue
        if q.children or c.children:
            split = c.children and (not q.children or c.radius >= q.radius)
            for pair in ([(q, x) for x in c.children] if split else [(x, c) for x in q.children]):
                heapq.heappush(pairs, (-bound(*pair), next(order), *pair))
            continue
        scores = products(queries, q, vectors, c)
        scores[query_ids[q.points][:, None] == ids[c.points]] = -np.inf
        least = best.worst[q.points]
        if len(c.points) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if len(row):
            best.add(q.points[row], scores[row, column], ids[c.points][column])
    return best.rows


def _first_copies(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` smallest ids of each distinct vector.

    No further copy can be among the best: that many with the same score precede it.
    """
    keys = pd.Series(list(map(bytes, np.ascontiguousarray(vectors))))
    order = np.argsort(ids, kind="stable")
    return order[(keys.iloc[order].groupby(keys.iloc[order]).cumcount() < most).to_numpy()]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null, infinite or missing number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 5,
                 block: int = 16_384) -> DataFrame:
    """The k candidates (vec_id, vector) with the highest inner product, for each query.

    Vectors hold integers, so scores are exact below 2**53.  A query's own id is no
    candidate; ties go to the smaller id; unusable vectors and those without an id take no
    part, and only vectors of one length are compared.  Of repeated query ids one is used.
    """
    fit = F.col("vec_id").isNotNull() & usable(F.col("vector"))
    candidates = candidates.select("vec_id", "vector").where(fit)
    queries = queries.select("vec_id", "vector").where(fit).dropDuplicates(["vec_id"])
    rows, asked = (max(1, -(-x.count() // block)) for x in (candidates, queries))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .withColumn("dims", F.size("vector")))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        wanted, vectors = (np.stack(x["vector"].to_list()).astype(float) for x in (left, right))
        ids = right["vec_id"].to_numpy()
        kept = _first_copies(vectors, ids, k + 1)
        asked_ids = left["vec_id"].to_numpy()
        # The search knows ids by their place in order, as it keeps them with the scores as floats.
        known, place = np.unique(ids[kept], return_inverse=True)
        own = np.searchsorted(known, asked_ids).clip(max=len(known) - 1)
        found = search(wanted, np.where(known[own] == asked_ids, own, -1), vectors[kept], place, k)
        return pd.DataFrame({"query_id": asked_ids[found[:, 0].astype(int)],
                             "vec_id": known[found[:, 2].astype(int)], "score": found[:, 1].astype(int)})

    keys = ["rows_block", "asked_block", "dims"]
    found = (dealt(queries, "asked_block", asked, "rows_block", rows).groupBy(*keys)
             .cogroup(dealt(candidates, "rows_block", rows, "asked_block", asked).groupBy(*keys))
             .applyInPandas(pair, RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
