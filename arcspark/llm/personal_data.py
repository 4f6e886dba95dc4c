"""Personal data in texts: direct identifiers, and the terms that give them away.

Direct identifiers (e-mail addresses, IP addresses, card and phone numbers) are
found by pattern. What surrounds them may reveal them too: a name that keeps
appearing next to one address still tells whose it was once the address is gone.
How much a term discloses about an identifier is estimated from the corpus as
the share of the identifier's information that the term carries,

    PMI(term, identifier) / IC(identifier) = 1 - log p(identifier | term) / log p(identifier),

which is 1 if the term occurs nowhere else. Terms over a threshold are
generalised to their initial, or removed where the initial discloses too much,
wherever they stand in a text that holds the identifier.

All of it is DataFrame expressions; positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.session import checkpoint_root

SPAN = "struct<start: int, stop: int, value: string>"
KINDS = ("email", "ip", "card", "phone")
#: Patterns that start a search only where a match can start, and never step back into what they have read.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}
#: Words of letters; parts of addresses and of other tokens are none.
TERM = r"""(?<![^\s("'\[])\p{L}[\p{L}\p{M}'-]*+(?=[,.;:!?)"'\]]*(?:\s|\z))"""
#: Words on each side of an identifier that count as its context.
CONTEXT_WORDS = 5
_CHUNK = 256


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as ``start, stop, value``, in order.

    The text between the matches gives the positions. They are summed up chunk
    by chunk, so that the cost stays linear for texts with very many matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda value, gap: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["gap"]
        stop = start + F.length(step["value"])
        return F.struct(stop.alias("at"), F.concat(acc["spans"], F.array(F.struct(start.alias("start"), stop.alias("stop"), step["value"].alias("value")))).alias("spans"))

    def chunk(acc: Column, k: Column) -> Column:
        return F.aggregate(
            F.slice(steps, k * _CHUNK + 1, F.lit(_CHUNK)),
            F.struct(acc["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
            add,
            lambda done: F.struct(done["at"].alias("at"), F.concat(acc["chunks"], F.array(done["spans"])).alias("chunks")),
        )

    all_chunks = F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _CHUNK).cast("int")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("chunks")),
        chunk, lambda done: F.flatten(done["chunks"]),
    )
    return F.when(F.size(found) > 0, all_chunks).otherwise(F.array().cast(f"array<{SPAN}>"))


def identifiers(text: Column, kind: str) -> Column:
    """The direct identifiers of one kind in a text; a null text has none."""
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.isNotNull())
    return F.when(possible, F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(f"array<{SPAN}>"))


def _labelled(kind: str) -> Callable[[Column], Column]:
    return lambda value: F.when(_valid(kind, value), F.lit(LABELS[kind])).otherwise(value)


def masked(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with every direct identifier in ``text`` replaced by the name of its kind, one kind after the other."""
    for kind in ("email", "phone", "card", "ip"):
        pattern, body = PATTERNS[kind], F.col(text)
        shown = F.transform(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)), _labelled(kind))
        rebuilt = F.array_join(F.zip_with(F.split(body, pattern, -1), F.concat(shown, F.array(F.lit(""))), lambda gap, value: F.concat(gap, value)), "")
        docs = docs.withColumn(text, F.when(body.rlike(pattern), rebuilt).otherwise(body))
    return docs


def _near_terms(holding: DataFrame) -> DataFrame:
    """Terms within ``CONTEXT_WORDS`` words of each identifier in ``spans``, with their positions in ``body``."""
    words = rf"^(?:\s*+\S++){{0,{CONTEXT_WORDS}}}+"
    spans = holding.select("id", "text_hash", "body", F.explode("spans").alias("span"))
    sides = spans.select(
        "id", "text_hash", F.lower("span.value").alias("identifier"), "span.start", "span.stop",
        F.reverse(F.regexp_extract(F.reverse(F.expr("left(body, span.start)")), words, 0)).alias("before"),
        F.regexp_extract(F.expr("substring(body, span.stop + 1)"), words, 0).alias("after"),
    )
    found = sides.select("*", F.xxhash64("before", "after").alias("context"), matches(F.col("before"), TERM).alias("terms_before"), matches(F.col("after"), TERM).alias("terms_after"))
    moved = lambda name, by: F.transform(name, lambda s: F.struct((s["start"] + by).alias("start"), (s["stop"] + by).alias("stop"), F.lower(s["value"]).alias("term")))
    terms = F.concat(moved("terms_before", F.col("start") - F.length("before")), moved("terms_after", F.col("stop")))
    return found.select("id", "text_hash", "identifier", "context", F.explode(terms).alias("t")).select("id", "text_hash", "identifier", "context", "t.*")


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each term occurs in all texts; tokens are counted as they stand and read as terms afterwards."""
    tokens = docs.select(F.explode(F.split(F.col(text), r"\s+")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return tokens.select(F.lower(F.regexp_extract("token", TERM, 0)).alias("term"), "n").where("term <> ''").groupBy("term").agg(F.sum("n").alias("n"))


def _places(found: DataFrame, near: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Every place of a disclosing term in the texts that hold its identifier: ``id, text_hash, start, stop, shown``.

    Only texts with such a pair are searched. Terms that touch an identifier are
    no words of the whole text; their places are those in ``near``.
    """
    texts = found.where("body is not null")
    held = texts.select("id", "text_hash", F.explode(F.array_distinct(F.transform(F.concat(*KINDS), lambda s: F.lower(s["value"])))).alias("identifier"))
    terms = held.join(disclosing, "identifier").groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash"), "term").agg(F.min("shown").alias("shown")).checkpoint()
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    lists = terms.groupBy("of_id", "of_hash").agg(F.map_from_entries(F.collect_list(F.struct("term", "shown"))).alias("terms"))
    words = texts.select("id", "text_hash", "body").join(lists, same).withColumn("words", matches(F.col("body"), TERM))
    hits = words.select("id", "text_hash", "terms", F.explode(F.filter("words", lambda s: F.map_contains_key("terms", F.lower(s["value"])))).alias("s"))
    anywhere = hits.select("id", "text_hash", "s.start", "s.stop", F.element_at("terms", F.lower("s.value")).alias("shown"))
    touching = near.withColumnRenamed("term", "near_term").join(terms, same & (F.col("near_term") == F.col("term")))
    return anywhere.union(touching.select("id", "text_hash", "start", "stop", "shown")).distinct()


def find(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Direct identifiers per row: ``id``, ``text_hash``, one array of spans per kind, and ``body`` where there are any.

    Stored by a checkpoint, so that texts are searched once.
    """
    checkpoint_root(docs.sparkSession)
    body = F.col(text)
    found = docs.select(F.col(key).alias("id"), F.xxhash64(body).alias("text_hash"), *[identifiers(body, kind).alias(kind) for kind in KINDS], body.alias("body"))
    return found.withColumn("body", F.when(F.greatest(*[F.size(kind) for kind in KINDS]) > 0, F.col("body"))).checkpoint()


def disclosing_terms(docs: DataFrame, found: DataFrame, text: str = "text", threshold: float = 0.8, contexts: int = 3) -> DataFrame:
    """Places of terms that disclose an identifier of ``found`` in the same text: ``id, text_hash, start, stop, shown``.

    A term counts if it stands near the same identifier in at least ``contexts``
    different contexts (copies of a text are one) and carries at least
    ``threshold`` of the identifier's information. ``shown`` is its initial, or
    empty where the initial itself is over the threshold.

    The counts cover every word of every text. They are combined per task before
    the shuffle; only terms that stand near identifiers go further.
    """
    near = _near_terms(found.where("body is not null").withColumn("spans", F.concat(*KINDS))).checkpoint()
    pairs = near.groupBy("identifier", "term").agg(F.count(F.lit(1)).alias("together"), F.count_distinct("context").alias("contexts"))
    wanted = pairs.where(F.col("contexts") >= contexts).checkpoint()
    if wanted.isEmpty():
        return near.select("id", "text_hash", "start", "stop", F.lit("").alias("shown")).limit(0)

    counts = _word_counts(docs, text).checkpoint()
    initial = F.substring("term", 1, 1)
    initials = counts.groupBy(initial.alias("initial")).agg(F.sum("n").alias("n_initial")).checkpoint()
    total = initials.agg(F.sum("n_initial")).first()[0]
    known = wanted.join(counts, "term").withColumn("initial", initial).join(initials, "initial")
    around = near.groupBy("identifier").agg(F.count(F.lit(1)).alias("around"))
    by_initial = near.groupBy("identifier", initial.alias("initial")).agg(F.count(F.lit(1)).alias("together_initial"))
    share = lambda together, n: 1 - F.log(F.least(together / n, F.lit(1.0))) / F.log(F.col("around") / (total + 1))
    disclosing = (
        known.join(around, "identifier").join(by_initial, ["identifier", "initial"])
        .where(share(F.col("together"), F.col("n")) >= threshold)
        .select("identifier", "term", F.when(share(F.col("together_initial"), F.col("n_initial")) < threshold, F.concat(F.upper("initial"), F.lit("."))).otherwise("").alias("shown"))
    )
    return _places(found, near, disclosing).checkpoint()


def _shown(label: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(label).alias("shown"))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, contexts: int = 3) -> DataFrame:
    """``docs`` with identifiers masked and disclosing terms generalised or removed; all rows and columns stay.

    A null text stays null. Repeated rows are changed alike. Identifiers and terms are
    found in the text as it was and replaced together, so that removing a term never
    hides an identifier; what looks like one only afterwards is masked too.
    """
    found = find(docs, key, text)
    terms = disclosing_terms(docs, found, text, threshold, contexts)
    columns = docs.columns
    if terms.isEmpty():
        return masked(docs, text)
    cuts = terms.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.collect_list(F.struct("start", "stop", "shown")).alias("cuts"))
    labels = F.concat(*[F.transform(kind, _shown(LABELS[kind])) for kind in KINDS])
    held = found.where("body is not null").dropDuplicates(["id", "text_hash"])
    spans = held.join(cuts, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))).select("id", "text_hash", F.array_sort(F.concat("cuts", labels)).alias("spans"))
    body = F.col("row")[text]

    def cut(acc: Column, s: Column) -> Column:
        done = F.concat(acc["out"], F.substring(body, acc["at"] + 1, s["start"] - acc["at"]), s["shown"])
        return F.struct(F.greatest(s["stop"], acc["at"]).alias("at"), F.when(s["start"] >= acc["at"], done).otherwise(acc["out"]).alias("out"))

    edited = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda acc: F.concat(acc["out"], F.substring(body, acc["at"] + 1, F.length(body))))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(spans, F.col("row")[key].eqNullSafe(F.col("id")) & (F.xxhash64(body) == F.col("text_hash")), "left")
    changed = F.when(F.col("spans").isNotNull(), edited).otherwise(body)
    return masked(joined.select(*[changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in columns]), text)


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions of identifiers, and the terms that disclose them.

    ``spans`` lists ``kind:start:end``; the kind ``term`` marks disclosing terms.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    base = find(docs, "doc_id", "text")
    terms = disclosing_terms(docs, base).groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "stop")).alias("terms"))
    span = lambda k, name: F.transform(name, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["stop"].alias("stop")))
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")
    own = F.concat(*[span(k, name) for k, name in enumerate(KINDS)])
    joined = base.withColumn("own", own).join(terms.withColumnRenamed("id", "term_id"), F.col("id").eqNullSafe(F.col("term_id")) & (base["text_hash"] == terms["text_hash"]), "left")
    return joined.select(
        F.col("id").alias("doc_id"), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("own")), 256).alias("base_sha256"),
        listed(F.when(F.col("terms").isNull(), F.col("own")).otherwise(F.concat("own", "terms"))).alias("spans"),
    )
