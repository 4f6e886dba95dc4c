"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcspark.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``); a component is named by its smallest node.

    Each round merges every node into the lowest of its neighbours and itself
    and keeps the links between merged nodes. Lowest means the smallest id at
    first, which settles stars at once, and then a random priority, which
    shrinks long chains by a constant share per round. Rounds are cut by
    reliable checkpoints. A busy node's links are combined before the shuffle,
    and joins have one row per node on one side. Nulls and self-links are
    dropped; an empty graph gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels, round_no = None, 0
    while labels is None or not links.isEmpty():
        priority = (lambda c: F.lit(0).cast("long")) if round_no < 2 else (lambda c, salt=round_no: F.xxhash64(F.col(c), F.lit(salt)))
        ranked = lambda c: F.struct(priority(c).alias("rank"), F.col(c).alias("node"))
        ends = links.select(F.col("a").alias("node"), ranked("b").alias("near")).union(links.select(F.col("b").alias("node"), ranked("a").alias("near")))
        merged = ends.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least(ranked("node"), "near")["node"].alias("into")).checkpoint()
        if labels is None:
            labels = merged.select("node", F.col("into").alias("root"))
        else:
            labels = labels.join(merged.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        links = (
            links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("a2")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("b2")), "b")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        round_no += 1
    labels = labels.checkpoint()
    names = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(names, "root").select("node", "component")
