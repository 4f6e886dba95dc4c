"""Vectors of whole numbers, and searches of a query set against all rows in blocks.

Components are multiplied and rounded down to whole numbers, so inner products
are exact and equal on every machine. A search deals the rows into blocks of
bounded size and meets each block with the queries; what a block finds is
merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcspark.session import checkpoint_root

FACTOR = 256
#: Most rows, and most queries, that meet in one task.
BLOCK_ROWS = 65_536
#: Blocks per core at least, so that small tables are shared out too.
BLOCKS_PER_CORE = 3


def whole_numbers(vector: Column) -> Column:
    """``floor(256 * x)`` of each component; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * FACTOR)))


def prepared(rows: DataFrame, key: str, vector: str, label: str | None = None) -> tuple[DataFrame, int]:
    """``id, label, v`` of the rows that can be compared, and their number.

    Components take the smallest type that holds them all; shorter vectors are
    filled up with zeros.
    """
    checkpoint_root(rows.sparkSession)
    named = rows.select(F.col(key).alias("id"), (F.col(label) if label else F.lit(0)).alias("label"), whole_numbers(F.col(vector)).alias("v"))
    kept = named.where("id is not null and label is not null and v is not null").checkpoint()
    n, size, low, high = kept.agg(F.count(F.lit(1)), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    largest = max(-(low or 0), high or 0)
    kind = next((name for name, bits in (("smallint", 15), ("int", 31)) if largest < 1 << bits), "bigint")
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(max(size or 0, 1)) - F.size("v")))
    return kept.withColumn("v", filled.cast(f"array<{kind}>")), n


def matrix(table: pa.Table, dtype: type = np.int64) -> np.ndarray:
    """The vectors ``v`` of a table as the rows of a matrix."""
    return table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(table), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean length of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def exact_type(longest_product: float) -> type:
    """The fastest type in which inner products up to this size stay exact whole numbers."""
    return np.float32 if longest_product < 1 << 24 else np.float64 if longest_product < 1 << 53 else np.int64


def against_blocks(rows: DataFrame, n_rows: int, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """What ``search(queries, rows)`` finds in each block of rows, for all queries.

    Both tables have ``id``. Rows and queries are dealt out by their ids' hashes in
    even blocks of about ``block_rows``, and every two of these meet in one task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n_rows // block_rows), min(BLOCKS_PER_CORE * cores, n_rows), 1)
    query_blocks = max(-(-queries.count() // block_rows), 1)
    dealt = lambda df, own, n_own, other, n_other: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
    # queries are often made from the rows: under names of their own, Spark can't take a column of one for the other's
    asking = dealt(queries, "_queries", query_blocks, "_rows", row_blocks).withColumnsRenamed({c: f"asking_{c}" for c in queries.columns})
    left = asking.groupBy("_queries", "_rows")
    right = dealt(rows, "_rows", row_blocks, "_queries", query_blocks).groupBy("_queries", "_rows")
    empty = pa.schema([(f.split()[0], pa.int64()) for f in schema.split(", ")]).empty_table()
    return left.cogroup(right).applyInArrow(lambda q, r: search(q.rename_columns([c.removeprefix("asking_") for c in q.column_names]), r) if len(q) and len(r) else empty, schema)


def best(found: DataFrame, groups: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each group with their ``rank``; ties go to the smaller ``tie``."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
