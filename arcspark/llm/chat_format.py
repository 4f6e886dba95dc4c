"""Conversations as one training text each, with a loss mask that can be read back.

A turn is a list of typed parts. Text parts are written as they are; images,
audio and documents become placeholders such as ``<|image:1|>``, numbered within their
turn, and their references and expanded token counts are kept beside the text.

Markers open with ``<|``. Inside texts, after neighbouring parts are joined, every control string (the template's own
and those of other common templates) gets a backslash after its first character,
or one more if it has some; taking one away restores the text exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, ref: string, tokens: int>"
#: Strings that templates give a meaning.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


_FIRST, _REST = r"(?<=[<\[])", "(?=" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*+)" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*+)" + _REST, "$1")


def text_part(text: Column) -> Column:
    """A turn's parts when it is plain text; a null text is empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has a row per turn, with an array of parts (type ``text``, ``image``,
    ``audio`` or ``document``; ``ref`` and ``tokens`` of attachments). Turns are
    ordered by number, then role and content, so ties and repeated rows have one
    result and all stay. Null parts or texts are empty, a null role is an empty
    one, and rows without a conversation form one of their own. Any other type than
    ``text`` is an attachment of that type. ``loss_spans`` (start, length in code
    points) cover what is to be learned: the texts of the role ``learn``, without placeholders.
    """
    part_list = F.filter(F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    kept = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), part_list.alias("parts"))
    is_text = lambda p: p["type"].eqNullSafe(F.lit("text"))
    others = F.filter("parts", lambda p: ~is_text(p))
    # texts between two attachments are one run; there is one run more than attachments
    cuts = F.filter(F.transform("parts", lambda p, k: F.when(~is_text(p), k)), lambda k: k.isNotNull())
    starts, stops = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda k: k + 1)), F.concat(cuts, F.array(F.size("parts")))
    run = lambda a, b: escape(F.array_join(F.transform(F.slice("parts", a + 1, b - a), lambda p: F.coalesce(p["text"], F.lit(""))), ""))
    kind = lambda p: F.regexp_replace(F.coalesce(p["type"], F.lit("unknown")), "[^A-Za-z0-9_-]", "_")
    placeholders = F.transform(others, lambda p, k: F.concat(F.lit("<|"), kind(p), F.lit(":"), (k + 1).cast("string"), F.lit("|>")))
    pieces = F.zip_with(F.zip_with(starts, stops, run), F.concat(placeholders, F.array(F.lit(""))), lambda text, after: F.struct(text.alias("text"), after.alias("after")))
    rows = kept.select(
        "conversation",
        F.struct(
            "turn", "role", pieces.alias("pieces"),
            F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))).alias("attachments"),
        ).alias("t"),
    )
    ordered = rows.groupBy("conversation").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
    body = lambda t: F.array_join(F.transform(t["pieces"], lambda p: F.concat(p["text"], p["after"])), "")
    pieces = ordered.select(
        "conversation", "turns",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), body(t), F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            F.length(head(t)).alias("head"), (t["role"] == learn).alias("learn"),
            F.transform(t["pieces"], lambda p: F.struct(F.length(p["text"]).alias("text"), F.length(p["after"]).alias("after"))).alias("pieces"),
        )).alias("sizes"),
    )

    def add_turn(acc: Column, size: Column) -> Column:
        inner = F.struct((acc["at"] + size["head"]).alias("at"), acc["spans"].alias("spans"))
        return F.aggregate(size["pieces"], inner, lambda a, p: add_piece(a, p, size["learn"]), lambda a: F.struct((a["at"] + len(END)).alias("at"), a["spans"].alias("spans")))

    def add_piece(acc: Column, piece: Column, learned: Column) -> Column:
        span = F.array(F.struct(acc["at"].alias("start"), piece["text"].alias("length")))
        return F.struct((acc["at"] + piece["text"] + piece["after"]).alias("at"), F.when(learned & (piece["text"] > 0), F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate("sizes", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")), add_turn, lambda acc: acc["spans"])
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return pieces.select(
        F.col("conversation").alias(conversation), "formatted", spans.alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, re.escape(TURN)), lambda t: t != "")
    cut = F.transform(turns, lambda t: F.split(t, re.escape(TEXT), 2))
    return F.transform(cut, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(F.regexp_replace(t[1], re.escape(END) + r"\z", "")).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what can be read back from the output.

    Per conversation: its turns, a digest of roles and texts, length and digest
    of the text under the loss mask, and the length of the formatted text.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
