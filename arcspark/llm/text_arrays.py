"""Vectorised words and shingles of Arrow text columns, for use inside Spark tasks.

Texts are handled as one byte array with row bounds, so a batch costs a few
NumPy passes whatever its number of rows. Long columns are cut into row blocks
of bounded bytes (:func:`row_blocks`); a single text is never cut.
Hashes are 64 bits wide and the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 4 << 20
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def bound_batches(spark: SparkSession, rows: int = 2000, megabytes: int = 8) -> None:
    """Bound the Arrow batches that Python workers receive, by rows and by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (all input bits reach all output bits)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _BASE)


def ascii_lower() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_bytes(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Byte table: true for bytes that belong to words, false within the ``excluded`` ranges (inclusive)."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, bounds)`` of a text column; row i is ``bytes[bounds[i]:bounds[i + 1]]``, a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_blocks(*columns: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes over all columns, or one row."""
    sizes = sum(np.diff(text_bytes(c)[1]) for c in columns)
    start, total = 0, 0
    for i, size in enumerate(np.asarray(sizes).tolist()):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, _U)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _powers[name] = have
    return have


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)`` of all words; the words of row i are ``first[i]`` up to ``first[i + 1]``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of byte spans; ``fold`` maps bytes first (such as :func:`ascii_lower`)."""
    codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(codes[data] * _power("up", _BASE, len(data))[:len(data)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(_U) * _U(0xD6E8FEB86659FD93))


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)`` of all runs of ``k`` words per row; a row of fewer words, but not none, is one run."""
    n = np.diff(first)
    count = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(count)))
    row = np.repeat(np.arange(len(n)), count)
    begin = np.arange(bounds[-1]) - bounds[row] + first[row]
    length = np.minimum(n, k)[row]
    out = np.zeros(len(begin), _U)
    top = max(len(words) - 1, 0)
    for j in range(k):
        there = j < length
        step = words[np.minimum(begin + j, top)] if len(words) else out
        out = np.where(there, mix(out * _BASE + step + _U(j + 1)), out)
    return out, bounds


def distinct_in_rows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each row: ``(hashes, bounds, keys)``; ``keys`` are the values salted by row number."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = mix(hashes + mix(row.astype(_U) + _U(1)))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    keep = np.zeros(len(keys), bool)
    if len(keys):
        keep[order[np.concatenate(([True], ordered[1:] != ordered[:-1]))]] = True
    counts = np.bincount(row[keep], minlength=len(bounds) - 1)
    return hashes[keep], np.concatenate(([0], np.cumsum(counts))), keys[keep]


def per_row(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``ufunc.reduce`` of each row's values; ``empty`` for rows without any."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = ufunc.reduceat(values, bounds[:-1][full])
    return out
