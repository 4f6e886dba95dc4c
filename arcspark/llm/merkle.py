"""Merkle manifest of a dataset: a digest per row, one root, and a proof for each row.

Rows are leaves, ordered by key within their group. Every ``ARITY`` consecutive
nodes are hashed to their parent until one is left; the groups' roots are combined
in the same way. Whoever holds a row and its proof can recompute the root and so see
whether the row has changed, without the other rows.

The nodes of a level stand on the rows of their first leaves, so siblings are a fixed
number of rows apart: lag and lead columns read them, and each first child hashes its
parent. This is done in blocks of ``ARITY ** LEVELS`` leaves, however large a group
is; the blocks' roots are then leaves of the next, much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcspark.session import checkpoint_root

ARITY = 3
#: Levels that are hashed within a block of rows.
LEVELS = 6


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: Column) -> Column:
    """Digest of a row: each value as its number of bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts])


def folded(leaf_digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings, level by level."""
    return F.aggregate(proof, leaf_digest, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from left to right and from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their group, and the group's ``size``.

    Rows are dealt out in ranges and counted there, so a large group is many tasks' work.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = ranges.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    counts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    of_group = Window.partitionBy(group)
    before = F.sum("n").over(of_group.orderBy("_part")) - F.col("n")
    starts = counts.select(group, "_part", (before - F.col("first")).alias("_shift"), F.sum("n").over(of_group).alias("size"))
    return placed.join(starts, [group, "_part"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def with_proofs(nodes: DataFrame, largest: int, levels: int = LEVELS) -> DataFrame:
    """``nodes`` with their group's ``top`` and their ``proof``: the siblings to the left and right at each level.

    Nodes have ``group, position, size`` and ``node``, a digest; ``largest`` is the
    size of the largest group. A group of one node is its own top.
    """
    width = ARITY ** levels
    rows = nodes.withColumn("block", F.floor(F.col("position") / width))
    order = Window.partitionBy("group", "block").orderBy("position")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_0", F.col("node"))
    proof = []
    for level in range(levels):
        step, node = ARITY ** level, F.col(f"_{level}")
        slot = F.floor(F.col("position") / step) % ARITY
        many = F.col("size") > step  # the level has more than one node
        near = lambda side, n: F.coalesce(side(node, n * step).over(order), F.lit(""))
        left = F.concat(*[F.when(slot >= n, near(F.lag, n)).otherwise("") for n in range(ARITY - 1, 0, -1)])
        right = F.concat(*[F.when(slot < ARITY - n, near(F.lead, n)).otherwise("") for n in range(1, ARITY)])
        stands = F.col("position") % step == 0
        rows = rows.withColumn("_siblings", F.when(stands & many, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(many, digest(node, F.col("_siblings.right"))).otherwise(node)
        rows = rows.withColumn(f"_{level + 1}", F.when(F.col("position") % (step * ARITY) == 0, parent))
        rows = rows.withColumnRenamed("_siblings", f"_siblings{level}")
        proof.append(F.when(many, F.last(f"_siblings{level}", ignorenulls=True).over(so_far)))
    rows = rows.withColumn("_proof", F.filter(F.array(*proof), lambda level: level.isNotNull()))
    named = [F.col(c) for c in nodes.columns]
    if largest <= width:
        return rows.select(*named, F.first(f"_{levels}").over(so_far).alias("top"), F.col("_proof").alias("proof"))
    blocks = rows.where(F.col("position") % width == 0).select(
        "group", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"), F.col(f"_{levels}").alias("node"))
    above = with_proofs(blocks.checkpoint(), -(-largest // width), levels).select("group", F.col("position").alias("block"), "top", F.col("proof").alias("_above"))
    return rows.join(above, ["group", "block"]).select(*named, "top", F.concat("_proof", "_above").alias("proof"))


def manifest(rows: DataFrame, key: str, group: str, leaf_column: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with a struct column ``merkle``: ``subroot`` of their group, ``root`` of all, and ``proof``.

    Leaves ascend by key, rows that repeat a key by leaf; null keys come first. Groups
    ascend as UTF-8 text, null first. A column of the input that is named ``merkle`` is replaced.
    """
    checkpoint_root(rows.sparkSession)
    # text that orders as the group does, with null first
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), F.col(key).alias("key"), F.col(leaf_column).alias("node"), F.struct(*[c for c in rows.columns if c != "merkle"]).alias("row")).checkpoint()
    leaves = numbered(leaves, "group", "key", "node")
    sizes = leaves.where("position = 0").select("group", "size")
    largest, groups = sizes.agg(F.max("size"), F.count(F.lit(1))).first()
    proved = with_proofs(leaves, largest or 0, levels)
    tops = proved.where("position = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("node")).checkpoint()
    over = with_proofs(numbered(tops, "group", "name"), groups, levels).select(F.col("name").alias("group"), F.col("top").alias("root"), F.col("proof").alias("above"))
    merkle = F.struct(F.col("top").alias("subroot"), "root", F.concat("proof", "above").alias("proof"))
    return proved.join(over, "group").select("row.*", merkle.alias("merkle"))


def verified(rows: DataFrame, key: str, group: str, leaf_column: str, found_leaf: str) -> DataFrame:
    """Manifest entries of ``rows``, checked against the leaves found later: ``folded_root`` and ``verified``."""
    entries = manifest(rows, key, group, leaf_column).withColumn("folded_root", folded(F.col(found_leaf), F.col("merkle.proof")))
    return entries.select(
        key, F.col(leaf_column).alias("leaf"), "merkle.subroot", "merkle.root", proof_digest(F.col("merkle.proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("merkle.root")).alias("verified"),
    )
