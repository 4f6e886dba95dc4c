"""Licences by the titles of their texts, by notices and by SPDX lines, and with rules of the user's own."""

from __future__ import annotations

from arcspark.llm import licences

APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
GPL = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
TEXTS = [
    (APACHE, ["Apache-2.0"]), (GPL, ["GPL-3.0"]), ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", ["MPL-2.0"]),
    (GPL.replace("GENERAL", "AFFERO GENERAL").replace("29 June", "19 November").replace("General", "Affero General"), ["AGPL-3.0"]),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;", ["LGPL-2.1"]), ("# SPDX-License-Identifier: MIT", ["MIT"]),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free", ["Unlicense"]),
    ("SPDX-License-Identifier: none of these", []), ("They compared the Apache License, version 2.0, with others.", []), (None, []), ("", []),
]


def test_titles_notices_and_spdx_lines(spark):
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(TEXTS)], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in licences.scan(docs).collect()} == {k: want for k, (_, want) in enumerate(TEXTS)}


def test_every_known_sentence_is_found(spark):
    sentences, _ = licences.with_spdx(licences.SENTENCES, licences.RULES)
    forms = [(one, name) for name, known in sentences.items() for one in known]
    rows = licences.scan(spark.createDataFrame([(k, f"Intro.\n{one}\nMore.") for k, (one, _) in enumerate(forms)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["sentences"] for r in rows} == {k: [name] for k, (_, name) in enumerate(forms)}


def test_own_rules(spark):
    """Own sentences may come in forms that differ in punctuation alone, also where sessions refuse repeated map keys."""
    docs = spark.createDataFrame([(1, "The House License applies.\nPay first."), (2, "MIT License")], "doc_id long, text string")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "EXCEPTION")
    own = licences.scan(docs, sentences={"house": ["The House License applies.", "The House License applies!"], "pay": ["Pay first."]}, rules=[("House", ("house", "pay"))])
    try:
        assert {r["doc_id"]: r["licences"] for r in own.collect()} == {1: ["House"], 2: []}
    finally:
        spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
