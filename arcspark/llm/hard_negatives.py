"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

An inverted multi-index finds both. Each half of the vectors has a codebook; a row's
cell is the pair of its halves' nearest codewords. No row of a cell can score
higher with an anchor than its two half-scores allow: that with the codeword, and
that with the farthest member's distance from it. A heap visits cells in order of
the sum of both bounds, until no later cell can change the answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.llm.vectors import BLOCK_ROWS, against_blocks, best, exact_type, lengths, matrix, prepared

#: Rows that the codebooks are fitted to; every row is indexed.
SAMPLE_ROWS = 10_000
CODEWORDS = 12
ROUNDS = 8
#: Rows that are scored together before the search asks whether it may stop.
BATCH = 2048


def fit_codebook(halves: np.ndarray, codewords: int = CODEWORDS) -> np.ndarray:
    """Centres of the vectors' clusters by Lloyd's method, starting from distinct vectors."""
    distinct = np.unique(halves, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(codewords, len(distinct))).astype(int)]
    for _ in range(ROUNDS):
        own = nearest_codeword(halves, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, halves)
        times = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(times > 0, sums / np.maximum(times, 1), centres)
    return centres


def nearest_codeword(halves: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """The index of each vector's nearest codeword."""
    return np.argmin((codebook ** 2).sum(axis=1) - 2 * halves @ codebook.T, axis=1)


def by_summed_bounds(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs ``(i, j)`` with ``first[i] + second[j]``, highest sums first, each made when it is asked for."""
    a, b = np.argsort(-first), np.argsort(-second)
    one, other = first[a].tolist(), second[b].tolist()
    heap = [(-one[0] - other[0], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-one[i] - other[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-one[i + 1] - other[0], i + 1, 0))


class MultiIndex:
    """Rows of a block by their cell."""

    def __init__(self, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], longest_anchor: float) -> None:
        longest = lengths(vectors).max() * longest_anchor
        self.kind, self.slack = exact_type(longest), 0.5 + 1e-6 * longest
        self.cut, self.codebooks = codebooks[0].shape[1], codebooks
        halves = (vectors[:, :self.cut].astype(np.float64), vectors[:, self.cut:].astype(np.float64))
        codes = [nearest_codeword(half, book) for half, book in zip(halves, codebooks)]
        self.radii = []
        for half, book, code in zip(halves, codebooks, codes):
            radii = np.full(len(book), -np.inf)
            np.maximum.at(radii, code, lengths(half - book[code]))
            self.radii.append(radii)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()
        self.vectors = vectors[self.order].astype(self.kind)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows and their scores, a batch of cells at a time, with the highest score that later rows can have."""
        bounds = []
        for half, book, radii in zip((anchor[:self.cut], anchor[self.cut:]), self.codebooks, self.radii):
            half = half.astype(np.float64)
            reach = np.sqrt(half @ half) * np.maximum(radii, 0)
            bounds.append(np.where(radii >= 0, book @ half + reach, -np.inf))
        anchor = anchor.astype(self.kind)
        cells, n = [], 0
        for bound, i, j in by_summed_bounds(*bounds):
            if n >= BATCH or bound == -np.inf:
                if n:
                    yield *self._scores(cells, anchor), bound + self.slack
                cells, n = [], 0
            if bound == -np.inf:
                return
            cell = i * len(self.codebooks[1]) + j
            start, stop = self.starts[cell], self.starts[cell + 1]
            if start < stop:
                cells.append(np.arange(start, stop))
                n += stop - start
        if n:
            yield *self._scores(cells, anchor), -np.inf

    def _scores(self, cells: list[np.ndarray], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.concatenate(cells)
        return self.order[at], (self.vectors[at] @ anchor).astype(np.int64)


class Window:
    """The ``k`` best rows with scores from ``low`` to ``high``; certified once no later row can enter."""

    def __init__(self, k: int, low: float, high: float) -> None:
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        scores, ids = np.concatenate((self.scores, scores[fit])), np.concatenate((self.ids, ids[fit]))
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.k:
            self.low = self.scores[-1]

    def certified(self, bound: float) -> bool:
        return bound < self.low


def fit_codebooks(rows: DataFrame, codewords: int = CODEWORDS, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks of both halves, fitted to the ``sample_rows`` rows whose ids have the smallest hashes."""
    sample = rows.orderBy(F.xxhash64("id"), "v").limit(sample_rows).select("v").toArrow()
    vectors = matrix(sample, np.float64) if len(sample) else np.zeros((1, 2))
    cut = vectors.shape[1] // 2
    return fit_codebook(vectors[:, :cut], codewords), fit_codebook(vectors[:, cut:], codewords)


def hard_negatives(rows: DataFrame, asks: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score from ``percent`` percent of the positive up to it.

    Anchors are the rows whose key ``asks`` holds for. An anchor's positives are the
    rows of its label with the highest scores, its negatives rows of other labels;
    scores are inner products in whole numbers (of at most 64 bits), ties go to the smaller key.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without a key or label, and vectors that are null or hold a null or non-finite
    component, take no part. Rows that repeat a key are candidates each, but one
    anchor, by the smallest of their labels and vectors, and are never its own matches.
    """
    usable, n = prepared(rows, key, vector, label)
    anchors = usable.where(asks(F.col("id"))).groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.label", "a.v")
    books = rows.sparkSession.sparkContext.broadcast(fit_codebooks(usable))

    def index(asking: pa.Table, block: pa.Table) -> tuple[np.ndarray, MultiIndex]:
        vectors = matrix(asking)
        return vectors, MultiIndex(matrix(block), books.value, lengths(vectors).max())

    def found(parts: list[tuple], names: tuple[str, ...]) -> pa.Table:
        return pa.table([pa.array(np.concatenate(column) if column else [], pa.int64()) for column in (zip(*parts) if parts else [()] * len(names))], names=list(names))

    def find_positives(asking: pa.Table, block: pa.Table) -> pa.Table:
        vectors, cells = index(asking, block)
        ids, labels, parts = block["id"].to_numpy(), block["label"].to_numpy(), []
        for own, own_label, anchor in zip(asking["id"].to_pylist(), asking["label"].to_pylist(), vectors):
            window = Window(positives, -np.inf, np.inf)
            for at, scores, bound in cells.visit(anchor):
                same = (labels[at] == own_label) & (ids[at] != own)
                window.add(scores[same], ids[at[same]])
                if window.certified(bound):
                    break
            parts.append((np.full(len(window.ids), own), window.ids, window.scores))
        return found(parts, ("anchor_id", "positive_id", "positive_score"))

    def find_negatives(asking: pa.Table, block: pa.Table) -> pa.Table:
        vectors, cells = index(asking, block)
        ids, labels, parts = block["id"].to_numpy(), block["label"].to_numpy(), []
        for own, own_label, wanted, anchor in zip(*(asking[c].to_pylist() for c in ("id", "label", "positives")), vectors):
            windows = [Window(negatives, -(-percent * p["positive_score"] // 100), p["positive_score"]) for p in wanted]
            for at, scores, bound in cells.visit(anchor):
                other = (labels[at] != own_label) & (ids[at] != own) & (scores >= min(w.low for w in windows))
                for window in windows:
                    window.add(scores[other], ids[at[other]])
                if all(w.certified(bound) for w in windows):
                    break
            for p, w in zip(wanted, windows):
                parts.append((np.full(len(w.ids), own), np.full(len(w.ids), p["positive_id"]), w.ids, np.full(len(w.ids), p["positive_score"]), w.scores))
        return found(parts, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))

    near = against_blocks(usable, n, anchors, find_positives, "anchor_id long, positive_id long, positive_score long", block_rows)
    chosen = best(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    sought = anchors.join(chosen, "id").checkpoint()
    mined = against_blocks(usable, n, sought, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", block_rows)
    return best(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
