"""Searches of vectors against brute force, on small clustered rows that the tests make."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcspark.llm import hard_negatives, nearest, vectors


def _rows(spark, n=400, size=6, scale=1.0):
    """Vectors in tight clusters with many equal ones, and rows that can't take part."""
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(9, size)) * scale
    made = centres[chance.integers(0, 9, n)] + chance.normal(size=(n, size)) * 0.02 * scale * (chance.random(n) < 0.7)[:, None]
    rows = [(k, [float(x) for x in v], int(k * 7 % 4), "x") for k, v in enumerate(made.astype(np.float32))]
    odd = [(1000, None, 1, "x"), (1010, [1.0, None] * (size // 2), 1, "x"), (1020, [float("nan")] * size, 1, "x"), (None, [1.0] * size, 1, "x"), (1030, [2.0 * scale] * (size - 2), None, "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, id string")


def _usable(df, labelled):
    rows = {}
    for r in df.collect():
        v = r["embedding"]
        if r["vec_id"] is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and not (labelled and r["label"] is None):
            rows[r["vec_id"]] = ([int(np.floor(256 * float(x))) for x in v], r["label"])
    return rows


def _score(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("scale, block_rows, leaf", [(1.0, 60, 8), (1.0, 10_000, 512), (3e4, 100, 16), (3e6, 10_000, 30)])
def test_highest_products_equal_brute_force(spark, scale, block_rows, leaf):
    df = _rows(spark, scale=scale)
    rows = _usable(df, False)
    want = []
    for q in (k for k in rows if k % 10 == 0):
        others = sorted((-_score(rows[q][0], v), k) for k, (v, _) in rows.items() if k != q)[:5]
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(others, 1)]
    got = nearest.highest_products(df, lambda key: key % 10 == 0, block_rows=block_rows, leaf=leaf)
    assert sorted(map(tuple, got.collect())) == want


def test_search_passes_over_distant_clusters():
    chance = np.random.default_rng(1)
    centres = np.eye(8, dtype=np.int64) * 1000
    rows = np.repeat(centres, 200, axis=0) + chance.integers(-3, 4, (1600, 8))
    order, top = nearest.cover_tree(rows.astype(float), leaf=50)
    nodes, leaves = [top], []
    while nodes:
        node = nodes.pop()
        inside = rows[order[node.start:node.stop]]
        assert np.sqrt(((inside - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-6
        nodes += node.children
        leaves += [] if node.children else [node]
    assert sorted(order) == list(range(1600)) and sum(n.stop - n.start for n in leaves) == 1600
    found, _ = nearest.search(rows[:5], np.arange(5), rows, np.arange(1600), 5, leaf=50)
    assert (found.ids < 200).all()


@pytest.mark.parametrize("block_rows", [70, 10_000])
def test_hard_negatives_equal_brute_force(spark, block_rows):
    df = _rows(spark)
    rows = _usable(df, True)
    want = []
    for a in (k for k in rows if k % 20 == 0):
        ranked = sorted((-_score(rows[a][0], v), k) for k, (v, _) in rows.items() if k != a)
        positives = [(k, -s) for s, k in ranked if rows[k][1] == rows[a][1]][:5]
        for p, high in positives:
            fit = [(k, -s) for s, k in ranked if rows[k][1] != rows[a][1] and 80 * high <= -100 * s <= 100 * high][:5]
            want += [(a, p, rank, k, high, s) for rank, (k, s) in enumerate(fit, 1)]
    got = hard_negatives.hard_negatives(df, lambda key: key % 20 == 0, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 50


def test_cells_come_in_order_of_their_bounds_and_end_the_search_early():
    chance = np.random.default_rng(2)
    sums = [s for s, _, _ in hard_negatives.by_summed_bounds(chance.random(7), chance.random(5))]
    assert len(sums) == 35 and sums == sorted(sums, reverse=True)
    rows = np.repeat(np.eye(8, dtype=np.int64) * 1000, 1000, axis=0) + chance.integers(-3, 4, (8000, 8))
    books = tuple(hard_negatives.fit_codebook(half.astype(float)) for half in (rows[:, :4], rows[:, 4:]))
    visited = []
    for at, scores, bound in hard_negatives.MultiIndex(rows, books, 1100.0).visit(rows[0]):
        visited += list(at)
        assert (scores == rows[at] @ rows[0]).all()
        if np.sort(scores)[-5] > bound:
            break
    assert len(visited) < 5000


def test_tables_without_usable_rows_give_nothing(spark):
    df = _rows(spark)
    for rows in (df.limit(0), df.where("embedding is null")):
        assert nearest.highest_products(rows, lambda key: key >= 0).count() == 0
        assert hard_negatives.hard_negatives(rows, lambda key: key >= 0).count() == 0


def test_repeated_keys_are_one_query_and_never_match_themselves(spark):
    df = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [0.25])], "vec_id long, embedding array<float>")
    got = nearest.highest_products(df, lambda key: key == 1)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 2, 256 * 128), (1, 2, 2, 256 * 64)]


def test_components_are_rounded_down(spark):
    df = spark.createDataFrame([([-0.001, 0.999],), ([float("inf")],), (None,)], "v array<double>")
    assert [r[0] for r in df.select(vectors.whole_numbers(F.col("v"))).collect()] == [[-1, 255], None, None]
