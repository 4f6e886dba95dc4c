"""From raw documents to token ids: known languages, no near-duplicates, no benchmark passages, no personal data.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arcspark.llm import decontaminate, language_id, near_duplicates, personal_data, tokens
from arcspark.session import work_dir


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.with_known_language(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and what discloses it; every document stays."""
    return personal_data.sanitise(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's token ids; the model is the one in ``TOKENIZER_DIR``."""
    return tokens.tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", language),
    ("near-duplicates", deduplicate),
    ("benchmark", remove_benchmark),
    ("personal data", remove_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
