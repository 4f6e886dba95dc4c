"""Merkle manifests against a plain recursive tree, on small rows that the tests make."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from arcspark.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root of the nodes, and for each the siblings to its left and right by level."""
    proofs, level = [[] for _ in nodes], [(node, [k]) for k, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 3):
            run = level[start:start + 3]
            for k, (_, leaves) in enumerate(run):
                for i in leaves:
                    proofs[i].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1:])))
            above.append((_hash(*[n for n, _ in run]), [i for _, leaves in run for i in leaves]))
        level = above
    return level[0][0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "a": 40, "b": 3, "é": 28, "Z": 10}
    rows = [(100 * g + k, name, f"text {k}\n" if k % 5 else None, "x") for g, (name, n) in enumerate(sizes.items()) for k in range(n)]
    # a repeated row, a key with two texts, and a row without a key
    rows += [rows[5], (rows[6][0], "a", "other", "x"), (None, "a", "no key", "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, position string")
    df = df.withColumn("leaf", merkle.leaf(F.col("doc_id"), F.col("text")))
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted(((r[0] is not None, r[0] or 0, _leaf(r[0], r[2])) for r in rows if r[1] == s)) for s in names}
    trees = {s: _tree([node for *_, node in groups[s]]) for s in names}
    root, above = _tree([trees[s][0] for s in names])
    want = sorted((node, trees[s][0], root, own + top) for s, top in zip(names, above) for (*_, node), own in zip(groups[s], trees[s][1]))
    found = merkle.manifest(df, "doc_id", "source", "leaf", levels)
    assert found.columns == [*df.columns, "merkle"]
    got = sorted((r["leaf"], r["merkle"]["subroot"], r["merkle"]["root"], [tuple(p) for p in r["merkle"]["proof"]]) for r in found.collect())
    assert got == want
    assert found.where(merkle.folded(F.col("leaf"), F.col("merkle.proof")) != F.col("merkle.root")).count() == 0


def test_an_altered_text_is_found(spark):
    df = spark.createDataFrame([(k, "s", f"line {k}\n", k == 7) for k in range(30)], "doc_id long, source string, text string, altered boolean")
    text = F.when(F.col("altered"), F.trim(F.regexp_replace("text", "\n", ""))).otherwise(F.col("text"))
    df = df.select("doc_id", "source", merkle.leaf(F.col("text")).alias("leaf"), merkle.leaf(text).alias("found"))
    got = {r["doc_id"]: r["verified"] for r in merkle.verified(df, "doc_id", "source", "leaf", "found").collect()}
    assert got == {k: k != 7 for k in range(30)}


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, None, "abc")], "doc_id long, source string, leaf string")
    row = merkle.manifest(df, "doc_id", "source", "leaf").first()["merkle"]
    assert (row["subroot"], row["root"], row["proof"]) == ("abc", "abc", [])
    assert merkle.manifest(df.limit(0), "doc_id", "source", "leaf").count() == 0
