"""Recognise licences in texts by their sentences.

Texts are normalised to words and the places where sentences or lines end. Known
licence sentences, each of which has an identifier, are found from one such
place to another; a colon or an abbreviation within them may look like an end too. Ordered rules then read the sequence of identifiers:
the first rule that finds its sequence names the licence and uses it up, so a
longer licence is not reported again as a shorter one that it contains. The texts
of long licences are known by their titles. Sentences and rules of your own can be
given in place of those below; SPDX lines are known for every licence in the rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences as they are published; letter case, punctuation and line breaks don't matter.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
        "to do so, subject to the following conditions:"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorse": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    ],
    "apache-2-title": ["Apache License Version 2.0, January 2004"],
    "apache-2-name": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");', "Released under the Apache License, Version 2.0."],
    "agpl-3-title": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "agpl-3-name": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "lgpl-3-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl-3-name": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "lgpl-2.1-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl-2.1-name": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "gpl-3-title": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl-2-title": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl-3-name": [
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "gpl-2-name": [
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "mpl-2-title": ["Mozilla Public License Version 2.0"],
    "epl-2-name": ["Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "boost-name": ["Boost Software License - Version 1.0 - August 17th, 2003", "Distributed under the Boost Software License, Version 1.0."],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "cc0-name": ["CC0 1.0 Universal", "Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0."],
    "mpl-2-name": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-nc-4-name": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa-4-name": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-4-name": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
#: Stands for any name in the known sentences, as publishers put their own there.
HOLDER = "the copyright holder"
#: Licences by the sequence of sentences that makes them, most specific first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-name", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("Apache-2.0", ("apache-2-name",)),
    ("AGPL-3.0", ("agpl-3-title",)),
    ("AGPL-3.0", ("agpl-3-name",)),
    ("LGPL-3.0", ("lgpl-3-title",)),
    ("LGPL-3.0", ("lgpl-3-name",)),
    ("LGPL-2.1", ("lgpl-2.1-title",)),
    ("LGPL-2.1", ("lgpl-2.1-name",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("GPL-3.0", ("gpl-3-name",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-2.0", ("gpl-2-name",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2-name",)),
    ("EPL-2.0", ("epl-2-name",)),
    ("BSL-1.0", ("boost-name",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-name",)),
    ("CC-BY-4.0", ("cc-by-4-name",)),
)
#: Words without which no known sentence exists.
HINT = "(?i)licen[sc]e|permission|redistribution|copyright|public domain|CC0"
#: What may follow a licence's name in an SPDX line.
SPDX_ENDINGS = ("", "-only", "-or-later")
#: Sentences end at a full stop, colon, semicolon or the like before a blank, and at empty lines.
_BREAK = r"(?<=[.:;!?])\s+|\n\s*\n"


def _normal(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _pattern(sentences: list[str]) -> str:
    """Matches whole sentences in a text of words, with a line end wherever a sentence or a line may end."""
    # a name ends before the sentence could begin again, so that repeated beginnings are read once
    name = "(?:(?!neither[ \\n]the)[a-z0-9 \\n])*?"
    known = "|".join(_normal(s).replace(f" {HOLDER} ", " HOLDER ").replace(" ", "[ \\n]").replace("HOLDER[ \\n]", name) for s in sentences)
    return f"(?<![^\\n])(?:{known})(?![^\\n])"


Sentences = Mapping[str, Sequence[str]]
Rules = Sequence[tuple[str, Sequence[str]]]


def with_spdx(sentences: Sentences, rules: Rules) -> tuple[Sentences, Rules]:
    """The sentences and rules, and an SPDX line for each licence that the rules name."""
    lines = {f"spdx-{name}": [f"SPDX-License-Identifier: {name}{end}" for end in SPDX_ENDINGS] for name, _ in rules}
    return {**sentences, **lines}, [*rules, *((line.removeprefix("spdx-"), (line,)) for line in lines)]


def sentence_ids(text: Column, sentences: Sentences = SENTENCES) -> Column:
    """Identifiers of the known licence sentences in a text, in order.

    Single lines count as sentences too, as notices often stand without a full stop.
    """
    known = {one: name for name, forms in sentences.items() for one in forms}
    # sentences that differ in punctuation alone are one
    table = F.create_map(*[F.lit(x) for pair in {_normal(one): name for one, name in known.items()}.items() for x in pair])
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _BREAK, "\n"), "[^a-z0-9\n]+", " ")
    lines = F.trim(F.regexp_replace(words, " ?\n[ \n]*", "\n"))
    found = F.regexp_extract_all(lines, F.lit(_pattern(sorted(known, key=len, reverse=True))), F.lit(0))
    named = [(_pattern([one]), name) for one, name in known.items() if HOLDER in one]
    read = F.transform(found, lambda s: F.coalesce(F.element_at(table, F.translate(s, "\n", " ")), *[F.when(s.rlike(pattern), name) for pattern, name in named]))
    return F.when(text.rlike(HINT), read).otherwise(F.array().cast("array<string>"))


def licences(ids: Column, rules: Rules = RULES) -> Column:
    """Licence names that the rules find in a sequence of sentence identifiers, by the order of the rules."""
    state = F.struct(F.concat(F.lit(","), F.array_join(ids, ",,"), F.lit(",")).alias("left"), F.array().cast("array<string>").alias("names"))
    ordered = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f",{s}," for s in ids_)).alias("ids")) for name, ids_ in rules])

    def apply(acc: Column, rule: Column) -> Column:
        used = F.struct(F.replace(acc["left"], rule["ids"], F.lit("|")).alias("left"), F.array_union(acc["names"], F.array(rule["name"])).alias("names"))
        return F.when(F.contains(acc["left"], rule["ids"]), used).otherwise(acc)

    return F.when(F.size(ids) > 0, F.aggregate(ordered, state, apply, lambda acc: acc["names"])).otherwise(F.array().cast("array<string>"))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", sentences: Sentences = SENTENCES, rules: Rules = RULES) -> DataFrame:
    """One row per document: the key, ``licences`` and ``sentences`` (identifiers in order); both are empty for null texts.

    A text is searched only if it holds a word of ``HINT``; sentences of your own need one too.
    """
    sentences, rules = with_spdx(sentences, rules)
    found = docs.select(F.col(key), sentence_ids(F.coalesce(F.col(text), F.lit("")), sentences).alias("sentences"))
    return found.select(key, licences(F.col("sentences"), rules).alias("licences"), "sentences")


def document_licences(spark, tables_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
