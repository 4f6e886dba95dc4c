"""The training-data operators against plain-Python versions, on small rows made up for these tests."""

from __future__ import annotations

import gzip
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from arcspark.llm import chat_format, decontaminate, language_id, licences, near_duplicates, personal_data, tokens, url_filter, warc_archive

WORDS = "river stone cloud amber field night paper glass honey tower wheel grain ocean lemon tiger maple".split()


def _text(start: int, n: int) -> str:
    return " ".join(f"{WORDS[(start * 7 + k * k) % 16]}{(start + k) % 23}" for k in range(n))


def _letters(n: int) -> list[str]:
    """Made-up words of few different letters, in which very many pieces overlap."""
    chance = random.Random(5)
    return ["".join(chance.choices("aeinorst", k=60)) for _ in range(n)]


def _docs(spark, texts):
    """Made-up documents with repeated rows, nulls and columns whose names operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "doc_id long, text string, id string, body int")


def test_near_duplicates_match_all_pairs(spark):
    base = _text(1, 60).split()
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 60, 6)] + [_text(2, 60), _text(2, 60).upper(), "one", "one", "", "  "]
    docs = _docs(spark, texts)
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, shingle=3, percent=85).collect()}
    assert [(got[k]["n_shingles"], got[k]["component_id"]) for k in range(len(texts))] == [(len(s), c) for s, c in zip(sets, component)]
    left = near_duplicates.without_duplicates(docs, shingle=3, percent=85)
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted(set(component))
    assert left.columns == docs.columns


def test_benchmark_words_and_longest_match(spark):
    item = _text(5, 14)
    docs = _docs(spark, [f"before {item} after", f"{' '.join(item.split()[2:12])}", " ".join(item.split()[:9]), "tiny item", ""])
    bench = spark.createDataFrame([(1, item), (2, "Tiny, item!"), (3, None), (None, "")], "item_id long, text string")
    got = {r["doc_id"]: r["benchmark_match"] for r in decontaminate.benchmark_matches(docs, bench).collect()}
    spans = {k: [(h["start"], h["stop"]) for h in m["hits"]] for k, m in got.items()}
    assert spans == {0: [(1, 15)], 1: [(0, 10)], 2: [], 3: [(0, 2)], 4: [], None: []}
    assert [(m["item"], m["words"], m["item_word"], m["doc_word"]) for m in got[0]["longest"]] == [("1", 14, 0, 1)]
    assert decontaminate.without_benchmark(docs, bench.limit(0)).count() == docs.count()


def test_personal_data_and_what_discloses_it(spark):
    greetings = ["Hello", "Dear", "Thanks", "Regards"]
    texts = [f"{g} Marta Quill wrote from marta.q@mail.example {'abcd'[k] * 5}" for k, g in enumerate(greetings)] + [_text(3, 300), "call +49 (0)30 123456789 or 1.2.3.4, not 1.2.3.999", "moon mill many " * 60, "they wrote from home " * 60]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert got[0] == "Hello M.  wrote from [EMAIL] aaaaa"
    assert got[4] == texts[4] and got[None] is None
    assert got[5] == "call [PHONE] or [IP], not 1.2.3.999"


def test_disclosing_terms_go_from_the_whole_text(spark):
    # made-up names and addresses
    address, far = "marta.q@mail.example", "one two three four five six seven"
    texts = [f"{g} Marta wrote from {address} {'abcd'[k] * 5}" for k, g in enumerate(["Hello", "Dear", "Thanks", "Regards"])]
    texts += [f"{texts[0]} {far} and Marta, again", f"Marta said {far} {address}", f"Marta said {far}", "moon mill many " * 3000, "they wrote from home " * 60]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert got[4] == f"Hello M. wrote from [EMAIL] aaaaa {far} and M., again"
    assert got[5] == f"M. said {far} [EMAIL]"
    assert got[6] == texts[6]


def test_identifier_positions_match_plain_patterns(spark):
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 é 9.9.9.9", "4539 1488 0343 6467 4539148803436467 1", "@@a@b.com.x@y.z"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    rows = _docs(spark, texts).where("doc_id is not null").select("text", *[personal_data.identifiers(F.col("text"), k).alias(k) for k in plain]).collect()
    for r in rows:
        for kind, pattern in plain.items():
            assert [(s["start"], s["stop"]) for s in r[kind]] == [m.span() for m in re.finditer(pattern, r["text"])]


def test_languages_of_held_out_texts(spark):
    made = {"aa": "lorem ipsum dolor sit amet", "bb": "kweq zzyx vrrp qwop jjik", "cc": "ona muna tolo keli sewi"}
    rows = [(k, " ".join(made[lang].split()[(k + j) % 5] for j in range(6)), lang) for k in range(30) for lang in made]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 20"))
    told = docs.where("doc_id >= 20").select("lang", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert all(r["f"]["language"] == r["lang"] for r in told)
    odd = _docs(spark, ["123 !", ""]).select(language_id.identify(F.col("text"), model)["language"]).collect()
    assert {r[0] for r in odd} == {"und"}
    assert language_id.with_known_language(docs.limit(0)).count() == 0


def test_only_texts_in_a_known_language_stay(spark):
    made = {"aa": "lorem ipsum dolor sit amet", "bb": "kweq zzyx vrrp qwop jjik", "cc": "ona muna tolo keli sewi"}
    said = lambda lang, k: " ".join(made[lang].split()[(k + j * j) % 5] for j in range(6))
    labelled = [(k, said(lang, k), lang) for k in range(30) for lang in made]
    # clean texts without a label, then made-up ones in no known language, of letter noise, and without letters
    clean = [(100 + k, said(lang, k + 3) + ".", None) for k, lang in enumerate(made)]
    odd = ["hyvää huomenta ystävä, tänään paistaa", "xkcd fjgh bnvm tyru ghfj dkslw", "Это другой язык", "12 !"]
    docs = spark.createDataFrame([*labelled, *clean, *[(200 + k, t, None) for k, t in enumerate(odd)]], "doc_id long, text string, lang string")
    left = [r["doc_id"] for r in language_id.with_known_language(docs).where("lang is null").collect()]
    assert sorted(left) == [100, 101, 102]


def test_tokens_are_the_models_and_decode_exactly(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Hello  world", " a\n\nb\tc  ", "é ü😀", "", "ab" * 500 + " 漢字かな" * 50, _text(4, 200), "a" * 700, "    " * 9 + "==" * 40, *_letters(40)]
    table = spark.sparkContext.broadcast(tokens.load_pieces(path))
    rows = tokens.tokenise(_docs(spark, [*texts, "a ▁ b"]), path).withColumn("back", tokens.decode(F.col("token_ids"), table)).collect()
    for r in rows:
        assert r["back"] == (r["text"] or "")
        if r["doc_id"] is not None and r["doc_id"] < len(texts):
            assert r["token_ids"] == model.encode(r["text"])


def test_chat_turns_and_loss_are_read_back(spark):
    control = "</s>[INST] ok [/INST] <|end|> <\\|x"
    parts = "array<struct<type: string, text: string, ref: string, tokens: int>>"
    turns = spark.createDataFrame(
        [(1, 1, "assistant", [("text", control, None, None)]), (1, 0, "user", [("text", control, None, None), ("image", None, "a.png", 7)]), (None, 0, None, None)],
        f"conv_id int, turn int, role string, parts {parts}",
    )
    out = chat_format.format_conversations(turns)
    got = {r["conv_id"]: r for r in out.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", control + "<|image:1|>"), ("assistant", control)]
    assert got[1]["loss"] == control and got[1]["attachment_tokens"] == 7
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]


def test_url_rules_and_tainted_domains(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.net/x", ""), (2, "https://b.example.net/en/1", None), (3, "none", None), (4, None, None), (5, "http://fan.test/", '<a href="http://a.net/x">x</a>'), (6, "http://clean.test/?q", "")],
        "page_id long, url string, html string",
    )
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages).collect()}
    assert got[1] == ("a.net", "/x", "net/", "block") and got[2] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][3] == "block" and got[6] == ("clean.test", "/", None, "allow")


def test_distrust_reaches_hosts_many_links_away(spark):
    chain = [(k, f"http://h{k}.test/", f'<a href="http://h{k - 1}.test/">x</a>' if k else '<a href="http://a.net/">x</a>') for k in range(14)]
    pages = spark.createDataFrame([*chain, (99, "http://a.net/", "")], "page_id long, url string, html string")
    assert {r["verdict"] for r in url_filter.judge(pages).collect()} == {"block"}


def test_licence_rules_take_the_most_specific(spark):
    bsd = " ".join(licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))
    got = {r["doc_id"]: r["licences"] for r in licences.scan(_docs(spark, [bsd, "text\nReleased under the MIT License.\nmore", "no licence"])).collect()}
    assert got == {0: ["BSD-3-Clause"], 1: ["MIT"], 2: [], None: []}


@pytest.mark.parametrize("holder", ["the University", "Example Inc.", "the Institute of Rivers,\n   its departments", "東京"])
def test_the_endorsement_clause_may_name_anyone(spark, holder):
    bsd = [licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    text = "\n* ".join(bsd).replace("the copyright holder", holder)
    got = {r["doc_id"]: r["licences"] for r in licences.scan(_docs(spark, [text, "\n".join(bsd[:3]) + "\nNeither the name of the river nor the sea."])).collect()}
    assert got == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], None: []}


def test_every_licence_sentence_is_found(spark):
    known = [(name, one) for name, sentences in licences.SENTENCES.items() for one in sentences]
    texts = [f"Some words before. {one} Some words after." if one[-1] in ".:;" else f"Some words before\n{one}\nSome words after" for _, one in known]
    wrapped = "# Copyright (C) A. Person\n# This program is free software: you can\n# " + licences.SENTENCES["gpl-3-name"][2].split("you can ")[1].replace(" the ", "\n# the ")
    got = {r["doc_id"]: (r["sentences"], r["licences"]) for r in licences.scan(_docs(spark, [*texts, wrapped, "This program is free software: read on."])).collect()}
    assert [got[k][0] for k in range(len(known))] == [[name] for name, _ in known]
    assert got[len(known)][1] == ["GPL-3.0"] and got[len(known) + 1] == ([], [])


@pytest.mark.parametrize("range_bytes", [300, 1 << 20])
def test_archives_read_in_ranges(spark, tmp_path, range_bytes):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame([(1, "http://a/", long), (2, "http://b/", long), (3, None, None), (4, "http://c/", "short"), (5, "http://d/", "short")], "page_id long, url string, html string")
    files = warc_archive.write_pages(pages, str(tmp_path))
    got = {r["record_id"][-1]: r for r in warc_archive.read_records(files, range_bytes).collect()}
    assert {k: r["type"] for k, r in got.items()} == {"1": "response", "2": "revisit", "3": "response", "4": "response", "5": "response"}
    assert bytes(got["1"]["payload"]).decode() == long and got["2"]["refers_to"].endswith(":1")
    assert got["2"]["payload_length"] == len(long.encode()) and got["3"]["payload_length"] == 0


@pytest.mark.parametrize("range_bytes", [50_000, 1 << 20])
def test_members_of_several_records(spark, tmp_path, range_bytes):
    record = lambda k, block: f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{k}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    blocks = [b"one\r\n\r\nWARC/1.1 in a text", b"", random.Random(3).randbytes(200_000), b"four"]
    path = tmp_path / "several.warc.gz"
    path.write_bytes(gzip.compress(b"".join(record(k, b) for k, b in enumerate(blocks[:3]))) + gzip.compress(record(3, blocks[3])))
    files = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, bytes long")
    got = {r["record_id"]: bytes(r["payload"]) for r in warc_archive.read_records(files, range_bytes).collect()}
    assert got == {str(k): b for k, b in enumerate(blocks)}
