"""Near-duplicates in buckets of many texts, which are compared block by block."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arcspark.llm import near_duplicates


def _variants(count: int) -> list[str]:
    """Made-up texts from one page template: some differ in a word or two, others in a whole passage or in length."""
    chance = random.Random(5)
    base = chance.choices([f"w{k}" for k in range(500)], k=120)
    texts = []
    for _ in range(count):
        words = list(base[:chance.choice((120, 110, 95, 80))])
        at = chance.randrange(60)
        words[at:at + chance.choice((1, 3, 8, 16))] = [f"n{chance.randrange(10**6)}" for _ in range(chance.choice((1, 3, 8, 16)))]
        texts.append(" ".join(words))
    return texts


def _components(texts: list[str], percent: int) -> list[int]:
    sets = [{tuple(t.split()[k:k + 3]) for k in range(len(t.split()) - 2)} for t in texts]
    component = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if component[a] != component[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component


@pytest.mark.parametrize("block", [7, 1000])
def test_blocks_lose_no_link(spark, block):
    texts = _variants(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, shingle=3, percent=85, block=block).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == _components(texts, 85)


def test_a_large_component_is_not_compared_with_itself(spark):
    members = spark.range(1000).select(
        F.lit(1).cast("long").alias("bucket"), "id", F.when(F.col("id") < 990, 0).otherwise(F.col("id")).cast("long").alias("component"),
        (100 + F.col("id") % 3).alias("n_shingles"))
    copies = near_duplicates._dealt(members, 85, 10).groupBy("id").count()
    assert copies.where("id < 990").agg(F.max("count")).first()[0] <= 2
