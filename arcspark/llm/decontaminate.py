"""Find benchmark passages in training texts with suffix arrays.

Every batch of documents is a shard with its own suffix array: the positions
from which a match can start, sorted by the words that follow. Every suffix of
every benchmark item is looked up in it by binary search, which gives all
places where its first ``window`` words occur. From those where the words before differ,
the longest verbatim match is read off: elsewhere a longer one begins earlier, so long
repetitive texts cost no more than others.

Only positions followed by ``window`` words of the benchmark's vocabulary are
sorted: no other can match, so the result is that of the full array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.session import checkpoint_root
from arcspark.llm.text_arrays import ascii_lower, bound_batches, row_blocks, span_hashes, text_bytes, word_bytes, word_spans

#: Words are runs of letters, digits and bytes outside ASCII; letters count in lower case.
WORD_BYTES = word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 20_000_000
SPANS = "array<struct<start: long, stop: long>>"
MATCHES = "array<struct<item: string, words: long, item_word: long, doc_word: long>>"
_LAST = np.iinfo(np.uint32).max
FOUND = f"struct<n_words: long, hits: {SPANS}, longest: {MATCHES}>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds, WORD_BYTES)
    return span_hashes(data, starts, ends, ascii_lower()), first


def _with_stops(values: np.ndarray, first: np.ndarray, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows' values with a ``stop`` after each row, and where each row begins."""
    return np.insert(values, first[1:], stop), first + np.arange(len(first))


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of some benchmark items: ``words`` are ranks in ``vocabulary``, row after row."""

    vocabulary: np.ndarray
    words: np.ndarray
    names: list[str | None]
    begin: np.ndarray
    item: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def suffixes(names: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    """Suffixes of at least ``window`` words, or the whole item if it is shorter but not empty."""
    hashes, first = _words(pa.array(texts, pa.string()))
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    words, begin = _with_stops(ranks.astype(np.uint32) + 1, first, _LAST)
    n = np.diff(first)
    item = np.repeat(np.arange(len(n)), np.where(n >= window, n - window + 1, np.minimum(n, 1)))
    starts = begin[item] + np.arange(len(item)) - np.searchsorted(item, item)
    return Suffixes(vocabulary if len(vocabulary) else np.zeros(1, np.uint64), words, names, begin, item, starts, np.minimum(n, window)[item])


def _keys(ranks: np.ndarray, starts: np.ndarray, length: int, before: int | None = None) -> np.ndarray:
    """The ``length`` words from each start and then the word before it, as byte strings that sort as the words do.

    ``before`` stands in for the word before. Texts begin after a stop, which
    differs from every word and from the stops of the other side.
    """
    words = ranks[starts[:, None] + np.append(np.arange(length), -1)]
    if before is not None:
        words[:, -1] = before
    rows = np.ascontiguousarray(words.astype(">u4"))
    return rows.view(f"S{4 * (length + 1)}").ravel()


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its stop, one range after the other."""
    times = stops - starts
    return np.arange(times.sum()) + np.repeat(starts - np.cumsum(times) + times, times)


def _search(texts: pa.Array, known: pa.Array, tests: Suffixes) -> pa.Array:
    hashes, first = _words(texts)
    near = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    ranks, begin = _with_stops(np.where(tests.vocabulary[near] == hashes, near + 1, 0).astype(np.uint32), first, 0)
    place = np.arange(len(ranks))
    # number of words from each place on that are all in the vocabulary
    run = np.minimum.accumulate(np.where(ranks == 0, place, len(ranks))[::-1])[::-1] - place

    places, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    covered = np.zeros(len(ranks) + 1, np.int64)
    for length in np.unique(tests.lengths):
        array = np.flatnonzero(run >= length)
        keys = _keys(ranks, array, length)
        order = np.argsort(keys, kind="stable")
        array, keys = array[order], keys[order]
        test = np.flatnonzero(tests.lengths == length)
        low, high = (np.searchsorted(keys, _keys(tests.words, tests.starts[test], length, last), side=side) for last, side in ((0, "left"), (_LAST, "right")))
        test, low, high = (x[low < high] for x in (test, low, high))
        # each window counts once, however many items have it
        begins, one = np.unique(low, return_index=True)
        at = array[_ranges(begins, high[one])]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + length, -1)
        # places with the same word before are passed over: the range around theirs
        same = _keys(tests.words, tests.starts[test], length)
        left, right = np.searchsorted(keys, same, side="left"), np.searchsorted(keys, same, side="right")
        for a, b in ((low, left), (right, high)):
            places.append(array[_ranges(a, b)])
            found.append(np.repeat(test, b - a))
    at, test = np.concatenate(places), np.concatenate(found)

    earlier = known.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(known.offsets.to_numpy()))
    for name, step in (("start", 1), ("stop", -1)):
        np.add.at(covered, begin[row] + earlier.field(name).to_numpy(), step)
    inside = np.concatenate(([False], np.cumsum(covered) > 0))
    start, stop = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    owner = np.searchsorted(begin, start, side="right") - 1

    # longest match: go on while both texts agree; stops end it
    words = tests.lengths[test].astype(np.int64)
    more = np.arange(len(at))
    while len(more):
        more = more[ranks[at[more] + words[more]] == tests.words[tests.starts[test[more]] + words[more]]]
        words[more] += 1
    doc, item = np.searchsorted(begin, at, side="right") - 1, tests.item[test]
    order = np.lexsort((at, test, -words, item, doc))
    best = order[np.unique(doc[order] * max(len(tests.names), 1) + item[order], return_index=True)[1]]

    lists = lambda rows, values, names: pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for v in values], names=names)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(first), pa.int64()),
            lists(owner, [start - begin[owner], stop - begin[owner]], ["start", "stop"]),
            lists(doc[best], [
                pa.array(tests.names, pa.string()).take(pa.array(item[best])), words[best],
                tests.starts[test[best]] - tests.begin[item[best]], at[best] - begin[doc[best]],
            ], ["item", "words", "item_word", "doc_word"]),
        ],
        names=["n_words", "hits", "longest"],
    )


def _find(text: Column, known: Column, tests) -> Column:
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [_search(texts[a:b], spans[a:b], tests.value) for a, b in row_blocks(texts)]
        return pa.chunked_array(parts).combine_chunks() if parts else pa.array([], _search(texts, spans, tests.value).type)

    return F.arrow_udf(search, FOUND)(text, known)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with a struct column ``benchmark_match`` (in place of any that it has): its words, the hit word spans, and matches by item.

    A word is hit if it lies in any occurrence of ``window`` consecutive words of
    an item (of the whole item, if shorter). ``longest`` holds, for each item found,
    its longest verbatim match and where that starts in both texts, in words.
    Null and empty texts have no words and match nothing; an empty benchmark hits
    nothing; items without an id are searched for and reported without a name.

    The benchmark travels to the tasks in passes of ``PASS_CHARS`` characters (a
    longer item alone), so neither the driver nor a task holds more than that; what one
    pass found is stored before the next. Documents are not shuffled.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("body"))
    passes = -(-(items.agg(F.sum(F.length("body"))).first()[0] or 1) // PASS_CHARS)
    work = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(None).cast(FOUND).alias("match"), F.array().cast(MATCHES).alias("longest"))
    for k in range(passes):
        work = work.checkpoint() if k else work
        part = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(passes)) == k).orderBy("name", "body").collect()
        tests = spark.sparkContext.broadcast(suffixes([r["name"] for r in part], [r["body"] for r in part], window))
        hits = F.coalesce("match.hits", F.array().cast(SPANS))
        work = work.select("row", "text", _find(F.col("text"), hits, tests).alias("match"), "longest").withColumn("longest", F.concat("longest", "match.longest"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "benchmark_match"]
    return work.select(*kept, F.struct("match.n_words", "match.hits", "longest").alias("benchmark_match"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark passage of ``window`` words occurs."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return benchmark_matches(rows, benchmark, window=window).where(F.size("benchmark_match.hits") == 0).select("row.*")


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and which benchmark items they come from."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    match = F.col("benchmark_match")
    n_hit = F.aggregate(match["hits"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    items = F.array_sort(F.array_distinct(F.filter(match["longest"]["item"], lambda x: x.isNotNull())))
    return benchmark_matches(read("documents").select("doc_id", "text"), read("benchmark")).select("doc_id", match["n_words"].alias("n_words"), n_hit.alias("n_hit"), items.alias("items"), match["longest"].alias("longest")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest",
    )
