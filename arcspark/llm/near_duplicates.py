"""Near-duplicate texts by min-max hashing.

Under each of ``permutations`` random permutations of the shingle hashes both
the smallest and the largest value are kept: two signature values for one hash
evaluation per shingle. Bands of the signature are the buckets in which similar
texts meet. Equal shingle sets are one node from the start, so copies cost
nothing later.

Within a bucket, nodes are compared with one leader, not with each other; the
links that full shingle sets confirm give components. Only buckets that still
hold several components are searched further, in blocks, so that no link
between different texts is lost and no group is ever expanded into all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.llm.components import connected_components
from arcspark.llm.text_arrays import (
    ascii_lower, bound_batches, distinct_in_rows, mix, per_row, row_blocks, shingles, span_hashes, text_bytes, word_bytes, word_spans,
)
from arcspark.session import checkpoint_root

BANDS, ROWS = 25, 5
PERMUTATIONS = 64
#: A block of a large bucket holds about this many texts, of this many shingles on average at most.
BLOCK, BLOCK_SHINGLES = 1000, 600
#: Words are runs of anything but blanks and the control characters from tab to carriage return.
WORD_BYTES = word_bytes([(9, 13), (32, 32)])


def _sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds, WORD_BYTES)
    return distinct_in_rows(*shingles(span_hashes(data, starts, ends, ascii_lower()), first, shingle))


def sketch(text: Column, shingle: int) -> Column:
    """Struct per text: ``n_shingles``, ``set_id`` (equal for equal sets) and ``bands``."""
    factors = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
    multiply, add = factors[::2] | np.uint32(1), factors[1::2]

    def sketches(texts: pa.Array) -> pa.Array:
        counts, ids, keys = [], [], []
        for a, b in row_blocks(texts):
            hashes, bounds, _ = _sets(texts[a:b], shingle)
            sums = np.stack([per_row(np.add, mix(hashes + np.uint64(salt)), bounds, 0) for salt in (0, 1)], axis=1)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            values = np.empty((b - a, 2 * PERMUTATIONS), np.uint32)
            for k in range(PERMUTATIONS):
                moved = short * multiply[k] + add[k]
                values[:, k] = per_row(np.minimum, moved, bounds, 0)
                values[:, PERMUTATIONS + k] = per_row(np.maximum, moved, bounds, 0)
            band = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], b - a, axis=0)
            for row in range(ROWS):
                band = mix(band + values[:, row * BANDS:(row + 1) * BANDS])
            counts.append(np.diff(bounds))
            ids += [x.tobytes() for x in sums]
            keys.append(band.view(np.int64).ravel())
        n = len(texts)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(counts) if n else [], pa.int64()), pa.array(ids, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(np.concatenate(keys) if n else [], pa.int64())),
            ],
            names=["n_shingles", "set_id", "bands"],
        )

    return F.arrow_udf(sketches, "struct<n_shingles: long, set_id: binary, bands: array<long>>")(text)


def similar(text_a: Column, text_b: Column, shingle: int, percent: int) -> Column:
    """True where the full shingle sets of two texts share at least ``percent`` percent of their union."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left), bool)
        for a, b in row_blocks(left, right):
            (_, bounds_a, keys_a), (_, bounds_b, keys_b) = _sets(left[a:b], shingle), _sets(right[a:b], shingle)
            row = np.repeat(np.arange(b - a), np.diff(bounds_a))
            both = np.bincount(row[np.isin(keys_a, keys_b, assume_unique=True)], minlength=b - a)
            union = np.diff(bounds_a) + np.diff(bounds_b) - both
            out[a:b] = (100 * both >= percent * union) & (both > 0)
        return pa.array(out)

    return F.arrow_udf(compare, "boolean")(text_a, text_b)


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    side = lambda end: texts.select(F.col("id").alias(end), F.col("body").alias(f"text_{end}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(similar(F.col("text_a"), F.col("text_b"), shingle, percent)).select("a", "b")


def _dealt(members: DataFrame, percent: int, block: int) -> DataFrame:
    """``bucket, i, j, own, id, component``: each member once for every pair of blocks ``i, j`` that it takes part in.

    ``members`` have ``bucket, id, component, n_shingles``. A bucket that fits in one
    block is one. In larger ones, blocks hold sets of one size class, and a class
    meets only itself and its neighbours, since sets of other sizes can't overlap by
    ``percent``. Members of the bucket's largest component, usually most of it, are
    not paired with each other: they are linked already.
    """
    count = F.struct(F.count(F.lit(1)).alias("n"), "component", F.sum("n_shingles").alias("size"))
    largest = members.groupBy("bucket", "component").agg(count.alias("c")).groupBy("bucket").agg(
        F.max("c")["component"].alias("largest"), F.sum("c.n").alias("n"), F.sum("c.size").alias("size"))
    size_class = F.floor(F.log("n_shingles") / max(math.log(100 / percent), 1e-6) / (1 + 1e-9))
    fits = (F.col("n") <= block) & (F.col("size") <= block * BLOCK_SHINGLES)
    # even kinds are paired with themselves too, odd ones are the largest component
    kind = F.when(fits, 0).otherwise(2 * size_class + (F.col("component") == F.col("largest")).cast("long"))
    placed = members.join(largest, "bucket").select("bucket", "id", "component", "n_shingles", kind.cast("long").alias("kind")).checkpoint()
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("n_shingles") / (block * BLOCK_SHINGLES))).cast("long")
    layout = placed.groupBy("bucket", "kind").agg(parts.alias("parts")).groupBy("bucket").agg(F.collect_list(F.struct("kind", "parts")).alias("layout"))

    name = lambda k, part: F.shiftleft(k, 32) + part
    near = lambda k: (F.abs(F.shiftright(k["kind"], 1) - F.shiftright("kind", 1)) <= 1) & (k["kind"] % 2 + F.col("kind") % 2 < 2)
    blocks = F.flatten(F.transform(F.filter("layout", near), lambda k: F.transform(F.sequence(F.lit(0).cast("long"), k["parts"] - 1), lambda part: name(k["kind"], part))))
    own_parts = F.filter("layout", lambda k: k["kind"] == F.col("kind"))[0]["parts"]
    own = name(F.col("kind"), F.pmod(F.xxhash64("id"), own_parts))
    return placed.join(layout, "bucket").select("bucket", "id", "component", own.alias("own"), F.explode(blocks).alias("other")).select(
        "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "component")


def _links_across(members: DataFrame, texts: DataFrame, shingle: int, percent: int, block: int) -> DataFrame:
    """Links between different components that share a bucket, at least one for every two that are linked.

    Each pair of blocks (see :func:`_dealt`) is one small group, whose exact overlaps
    are one product of its text-by-shingle matrix; shingles of a single text can't
    overlap and are left out. A group returns the links that join its components,
    not all similar pairs.
    """
    dealt = _dealt(members, percent, block).join(texts, "id").select("bucket", "i", "j", "own", "id", "component", "body")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, component, own_block = (group[c].to_numpy() for c in ("id", "component", "own"))
        hashes, bounds, _ = _sets(pa.array(group["body"], pa.string()), shingle)
        size = np.diff(bounds)
        _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        column = np.unique(column[shared], return_inverse=True)[1]
        row = np.repeat(np.arange(len(ids)), size)[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        left, right = (np.flatnonzero(own_block == group[c].iat[0]) for c in ("i", "j"))
        both = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, (start, start + 4096)))
            matrix = np.zeros((len(ids), 4096), np.float32)
            matrix[row[part], column[part] - start] = 1
            both += matrix[left] @ matrix[right].T
        linked = 100 * both >= percent * (size[left][:, None] + size[right][None] - both)
        x, y = np.nonzero(linked & (component[left][:, None] != component[right][None]))
        x, y = left[x], right[y]
        ends = np.sort(np.stack([component[x], component[y]], axis=1), axis=1)
        _, one = np.unique(ends, axis=0, return_index=True)
        joined: dict[int, int] = {}

        def root(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        links = []
        for k in one:
            a, b = root(ends[k, 0]), root(ends[k, 1])
            if a != b:
                joined[max(a, b)] = min(a, b)
                links.append((ids[x[k]], ids[y[k]]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs overlap by ``percent`` percent or more.

    The key is an integer column. Returns one row per input row: the key, ``n_shingles``, ``component_id``
    (smallest key that links lead to) and ``kept`` (true for that document).
    Texts that are null or without words have no shingles and stand alone. Rows
    that share a key are one document. A row without a key can't be named in a
    link: it takes the component of equal texts, or none, and is kept in the latter case.
    ``block`` is the number of texts that one group compares at once; it doesn't change the result.
    """
    bound_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    sketched = texts.select("id", sketch(F.col("body"), shingle).alias("s")).select("id", "s.*").checkpoint()
    nodes = sketched.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n_shingles"))
    banded = nodes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    shared = banded.join(leaders, "bucket").select("bucket", "id", "n_shingles", "leader").checkpoint()

    stars = shared.where("id > leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _confirmed(stars, texts, shingle, percent).checkpoint()
    found = connected_components(links)

    # buckets in which several components are left
    labelled = shared.join(found.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    more = _links_across(labelled.join(split, "bucket"), texts, shingle, percent, block).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.union(more))

    # equal sets that don't share a node yet follow their set's smallest document
    sets = nodes.select("set_id", F.col("id").alias("node")).join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    result = sketched.select("id", "n_shingles", "set_id").join(sets, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all columns; the one with the smallest key stays.

    Of rows that repeat a key one stays. Rows without a key can't be told apart by
    it and stay once per text.
    """
    kept = near_duplicates(docs, key, text, shingle, percent).where(F.col("kept") & F.col(key).isNotNull()).select(key).distinct()
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns).union(docs.where(F.col(key).isNull()).dropDuplicates([text]))


def duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, percent=85)
