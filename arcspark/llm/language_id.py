"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus ones; one binary classifier
per code position, over hashed letter trigrams, predicts that position's sign.
A text's language is the codeword with the least total loss, each position
weighing as much as its classifier is sure, so some wrong positions are
outvoted. When the two best codewords are nearly as good, the text is ambiguous.

One codeword always comes out best, also for letter noise and for languages the
model never saw. So each text also gets a fit: how usual its trigrams are in the
language found, 1 for that language's own texts and 0 for evenly drawn letters.

The classifiers are log-odds of smoothed trigram rates. The rates come from one
count over all labelled texts: each task adds up its own table first, and the
tables that meet in the shuffle have ``languages x buckets`` rows at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.llm.text_arrays import ascii_lower, bound_batches, per_row, row_blocks, text_bytes

UNDETERMINED = "und"
RESULT = "struct<language: string, score: double, ambiguous: boolean, fit: double>"


@dataclass(frozen=True)
class LanguageModel:
    """``codewords``: languages x positions of +-1; ``weights``: positions x buckets of log-odds; ``usual``: languages x buckets, what a trigram adds to the fit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    usual: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Codewords for ``n`` languages, any two of which differ in half of the positions (Hadamard rows).

    Positions on which all languages agree teach nothing and are left out.
    """
    size = 1 << int(n).bit_length()
    table = np.array([[1 - 2 * ((i & j).bit_count() & 1) for j in range(1, size)] for i in range(1, n + 1)], np.int8).reshape(n, size - 1)
    return table[:, np.abs(table.sum(axis=0)) < n]


def _letters() -> np.ndarray:
    """Bytes as trigrams see them: letters in lower case, all else a blank."""
    table = ascii_lower()
    table[:128] = [b if 97 <= b <= 122 else 32 for b in table[:128]]
    return table


def _trigrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every trigram and the bounds of the rows; blanks surround each text."""
    data, bounds = text_bytes(pc.binary_join_element_wise(" ", texts.fill_null(""), " ", ""))
    low = _letters()[data].astype(np.uint32)
    code = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
    keep = (code != 0x202020)
    for back in (1, 2):  # trigrams that would reach into the next text
        at = bounds[1:-1] - back
        keep[at[at < len(keep)]] = False
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - (buckets.bit_length() - 1))
    seen = np.concatenate(([0], np.cumsum(keep)))
    return bucket[keep], seen[np.minimum(bounds, len(keep))]


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", buckets: int = 1 << 14) -> LanguageModel:
    """Learn from all rows of ``labelled`` that have both a text and a label.

    ``buckets`` (a power of two) is the number of trigram classes. Without any
    labelled row the model knows no language and answers ``und`` throughout.
    """
    bound_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in row_blocks(batch.column(0)):
                part = batch.slice(a, b - a)
                bucket, bounds = _trigrams(part.column(0), buckets)
                names = part.column(1).dictionary_encode()
                row = np.repeat(names.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(bounds))
                table = np.bincount(row * buckets + bucket, minlength=len(names.dictionary) * buckets).reshape(-1, buckets)
                for name, counts in zip(names.dictionary.to_pylist(), table):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                names=["label", "bucket", "n"],
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    table = rows.mapInArrow(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["label"].unique()))
    counts = np.zeros((len(languages), buckets))
    counts[np.searchsorted(languages, table["label"]) if len(table) else [], table["bucket"].astype(int)] = table["n"]
    rates = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * buckets)
    code = codewords(len(languages))
    weights = [np.log(rates[sign > 0].mean(axis=0)) - np.log(rates[sign < 0].mean(axis=0)) for sign in code.T]
    heights = np.log(rates)
    even, own = heights.mean(axis=1, keepdims=True), (rates * heights).sum(axis=1, keepdims=True)
    return LanguageModel(languages, code, np.array(weights, np.float32).reshape(code.shape[1], buckets), ((heights - even) / (own - even)).astype(np.float32))


def identify(text: Column, model: LanguageModel, tie: float = 0.05) -> Column:
    """Struct of ``language``, ``score`` (0 to 1), ``ambiguous`` and ``fit`` for a text column.

    Null texts and texts without a letter are ``und`` with score and fit 0. A text is
    ambiguous when the second-best codeword's share is within ``tie`` of the best.
    """
    names = pa.array(model.languages, pa.string())
    buckets = model.weights.shape[1]

    def decode(texts: pa.Array) -> pa.Array:
        loss, fits = np.zeros((len(texts), len(names))), np.zeros(len(texts))
        for a, b in row_blocks(texts):
            bucket, bounds = _trigrams(texts[a:b], buckets)
            # evidence grows with the root of the length, as neighbouring trigrams are not independent
            length = np.maximum(np.diff(bounds), 1)
            margins = np.zeros((b - a, len(model.weights)))
            for k, weights in enumerate(model.weights):
                margins[:, k] = per_row(np.add, weights[bucket], bounds, 0) / np.sqrt(length)
            loss[a:b] = np.stack([np.logaddexp(0, -margins * word).sum(axis=1) for word in model.codewords], axis=1)
            best = np.repeat(loss[a:b].argmin(axis=1), np.diff(bounds))
            fits[a:b] = per_row(np.add, model.usual[best, bucket], bounds, 0) / length
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        close = ranked[:, -1] - ranked[:, -2] < tie if share.shape[1] > 1 else np.zeros(len(share), bool)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(loss.argmin(axis=1))), pa.array(share.max(axis=1)), pa.array(close), pa.array(fits)],
            names=["language", "score", "ambiguous", "fit"],
        )

    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"), F.lit(0.0).alias("fit"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(decode, RESULT)(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_known_language(docs: DataFrame, text: str = "text", label: str = "lang", least_fit: float = 0.6) -> DataFrame:
    """The documents whose language can be told. Learns from the labels at hand.

    Texts without a letter go, and so do those that are ambiguous or whose fit is
    under ``least_fit``: letter noise and languages that no label names. Where no
    document is labelled, nothing can be told apart and only texts without letters go.
    """
    model = fit(docs, text, label)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = identify(F.col(text), model)
    return docs.where((found["language"] != UNDETERMINED) & ~found["ambiguous"] & (found["fit"] >= least_fit))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predict every document's language from its text; a quarter is held out from learning.

    One row per document: ``doc_id, held_out, lang_pred, score, ambiguous``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    bound_batches(spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.ambiguous").alias("ambiguous")
    )
