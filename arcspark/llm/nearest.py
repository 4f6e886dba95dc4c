"""Exact search for the rows with the highest inner products, by two cover trees.

Queries and rows of a block are both held in cover trees: each node has a centre
and a covering radius, and its children's centres lie apart from each other. Pairs
of nodes are taken in order of the highest score that centres and radii allow. A
pair is passed over, with all below it, once every query in it has ``k`` better rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.llm.vectors import BLOCK_ROWS, against_blocks, best, exact_type, lengths, matrix, prepared

#: Nodes of up to so many vectors are not divided.
LEAF = 512
#: Most children of a node and most levels; where they don't suffice, leaves are larger.
CHILDREN, LEVELS = 16, 12
#: Rows that one matrix product scores.
PIECE = 4096
#: Score of a place that no row has taken.
NONE = np.iinfo(np.int64).min + 1


@dataclass
class Node:
    """The vectors ``start`` to ``stop`` of the tree's order, all within ``radius`` of ``centre``."""

    start: int
    stop: int
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, Node]:
    """An order of the vectors, and the root of a cover tree whose nodes are ranges of it.

    A node's children are a net: each next centre is the vector farthest from those
    chosen, until all lie within half the node's radius of one.
    """
    order = np.arange(len(vectors))
    squares = lengths(vectors) ** 2

    def distance(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(squares[rows] - 2 * (vectors[rows] @ vectors[centre]) + squares[centre], 0))

    def node(start: int, stop: int, centre: int, level: int) -> Node:
        rows = order[start:stop].copy()
        near = distance(rows, centre)
        made = Node(start, stop, vectors[centre], float(np.sqrt(squares[centre])), float(near.max()))
        if stop - start > leaf and made.radius > 0 and level < LEVELS:
            centres, owner = [centre], np.zeros(len(rows), np.int64)
            while len(centres) < CHILDREN and near.max() > made.radius / 2:
                centres.append(int(rows[near.argmax()]))
                away = distance(rows, centres[-1])
                owner[away < near] = len(centres) - 1
                near = np.minimum(near, away)
            by_owner = np.argsort(owner, kind="stable")
            order[start:stop] = rows[by_owner]
            cuts = start + np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
            made.children = [node(int(a), int(b), c, level + 1) for a, b, c in zip(cuts, cuts[1:], centres) if a < b]
        return made

    return order, node(0, len(vectors), 0, 0)


class Best:
    """The ``k`` best rows of each query so far: highest scores first, then smallest ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, start: int, stop: int) -> int:
        """The lowest ``k``-th score of these queries."""
        return self.scores[start:stop, -1].min()

    def add(self, start: int, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rows found for the queries at ``start + query``."""
        used, query = np.unique(query, return_inverse=True)
        at = start + used
        owner = np.concatenate((np.repeat(np.arange(len(used)), self.k), query))
        scores, ids = np.concatenate((self.scores[at].ravel(), scores)), np.concatenate((self.ids[at].ravel(), ids))
        order = np.lexsort((ids, -scores, owner))
        first = order[np.searchsorted(owner[order], np.arange(len(used)))[:, None] + np.arange(self.k)]
        self.scores[at], self.ids[at] = scores[first], ids[first]


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, leaf: int = LEAF) -> tuple[Best, np.ndarray]:
    """The best rows with another id than the query's, and the order of the queries in that result."""
    order, top = cover_tree(queries.astype(np.float64), leaf)
    row_order, row_top = cover_tree(rows.astype(np.float64), leaf)
    longest = lengths(queries).max() * lengths(rows).max()
    kind = exact_type(longest)
    queries, query_ids, rows, ids = queries[order].astype(kind), query_ids[order], rows[row_order].astype(kind), ids[row_order]
    found = Best(len(queries), k)
    slack = 0.5 + 1e-6 * longest  # of distances, which are not whole numbers

    def bound(q: Node, r: Node) -> float:
        return float(q.centre @ r.centre) + q.radius * r.length + (q.length + q.radius) * r.radius + slack

    def score(q: Node, r: Node) -> None:
        for start in range(r.start, r.stop, PIECE):
            stop = min(start + PIECE, r.stop)
            scores = queries[q.start:q.stop] @ rows[start:stop].T
            scores[query_ids[q.start:q.stop, None] == ids[None, start:stop]] = NONE if kind is np.int64 else -np.inf
            least = found.scores[q.start:q.stop, -1].astype(kind)
            if found.worst(q.start, q.stop) == NONE and stop - start > k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            query, row = np.nonzero(scores >= np.maximum(least, NONE)[:, None])
            if len(query):
                found.add(q.start, query, scores[query, row].astype(np.int64), ids[start + row])

    turn = count()
    pairs = [(-bound(top, row_top), next(turn), top, row_top)]
    while pairs:
        highest, _, q, r = heapq.heappop(pairs)
        if -highest < found.worst(q.start, q.stop):
            continue
        if not q.children and not r.children:
            score(q, r)
        elif q.children and (not r.children or q.radius > r.radius):
            for child in q.children:
                heapq.heappush(pairs, (-bound(child, r), next(turn), child, r))
        else:
            for child in r.children:
                heapq.heappush(pairs, (-bound(q, child), next(turn), q, child))
    return found, order


def highest_products(rows: DataFrame, asks: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding", k: int = 5, block_rows: int = BLOCK_ROWS, leaf: int = LEAF) -> DataFrame:
    """For each row whose key ``asks`` holds for, the ``k`` other rows of highest score: ``query_id, rank, <key>, score``.

    The score is the inner product of the vectors in whole numbers (it must fit in
    64 bits); ties go to the smaller key. Rows without a key and vectors that are null
    or hold a null or non-finite component take no part. Rows that repeat a key are
    candidates each, but one query, by the smallest of their vectors, and never find each other.
    """
    usable, n = prepared(rows, key, vector)
    queries = usable.where(asks(F.col("id"))).groupBy("id").agg(F.min("v").alias("v"))

    def find(asking: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = asking["id"].to_numpy()
        found, order = search(matrix(asking), query_ids, matrix(block), block["id"].to_numpy(), k, leaf)
        some = found.scores != NONE
        return pa.table({"query_id": np.repeat(query_ids[order], some.sum(axis=1)), "vec_id": found.ids[some], "score": found.scores[some]})

    found = against_blocks(usable.select("id", "v"), n, queries, find, "query_id long, vec_id long, score long", block_rows)
    return best(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", F.col("vec_id").alias(key), "score")


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    return highest_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), lambda key: key % 50 == 0)
