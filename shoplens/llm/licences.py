"""Licence recognition by known sentences and ordered rules.

A text is reduced to its lower-case words and searched for the sentences that
licences and their notices are made of, also where they are wrapped over lines.
The identifiers found, in the order of the text, are matched against rules; a
rule names a licence and the sentences that express it, in order. Rules with
more sentences go first and use up what they match, so a full licence text is
not reported once more by each of its parts.

Short statements stand inside other sentences: "released under the MIT license",
"SPDX-License-Identifier: MIT OR Apache-2.0", "License: MIT". They are found by
their openings, and what follows is looked up among the names of licences.
Everything happens within the row.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that licences are called by in notices such as "licensed under the MIT license", in lower-case words.
NAMES = {
    "MIT": ["mit license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license v3 0"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3 0"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
    "CC-BY-4.0": ["cc by 4 0"],
    "CC-BY-NC-4.0": ["cc by nc 4 0"],
    "CC-BY-SA-4.0": ["cc by sa 4 0"],
}
#: What comes before a licence's name in a statement, unless it is denied.
OPENING = (r"(?<!\bnot )(?<!\bnever )(?<!\blonger )\b(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?"
           r"(?:conditions of (?:the )?)?")
#: Words in the longest name.
NAME_WORDS = 12
#: Licences of the GNU family: the words between "gnu" and "public license", version, and the date in the title of the full text.
GNU = {"GPL-2.0": ("general", "2", "june 1991"), "GPL-3.0": ("general", "3", "29 june 2007"),
       "LGPL-2.0": ("library general", "2", "june 1991"), "LGPL-2.1": ("lesser general", "2 1", "february 1999"),
       "LGPL-3.0": ("lesser general", "3", "29 june 2007"), "AGPL-3.0": ("affero general", "3", "19 november 2007")}

#: Identifier -> sentence, reduced to lower-case words; ``*`` stands for one to twelve words, such as a name.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation "
                 "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                 "permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the software",
    "apache-licensed-long": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-title": "apache license version 2 0 january 2004",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
               "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement",
    "bsd-endorse": "neither the name of * nor the names of its contributors may be used to endorse or promote products derived "
                   "from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-old": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
                     "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title": "mozilla public license version 2 0",
    "cc0-title": "cc0 1 0 universal",
    "cc0-waived": "to the extent possible under law * waived all copyright and related or neighboring rights to *",
    "gpl-redistribute": "* is free software you can redistribute it and or modify it under the terms of the gnu "
                        "general public license as published by the free software foundation either version 3 of the license "
                        "or at your option any later version",
    "gpl2-linux": "* is free software you can redistribute it and or modify it under the terms of the gnu general public license "
                  "version 2 as published by the free software foundation",
    "gpl-hope": "* is distributed in the hope that it will be useful but without any warranty without even the "
                "implied warranty of merchantability or fitness for a particular purpose",
    "all-rights": "all rights reserved",
}
#: Licence and the sentences that express it, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant"]),
    ("Apache-2.0", ["apache-licensed-long", "apache-comply"]),
    ("Apache-2.0", ["apache-licensed-long"]),
    ("Apache-2.0", ["apache-title"]),
    ("BSD-4-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-old"]),
    ("MPL-2.0", ["mpl-subject"]),
    ("MPL-2.0", ["mpl-title"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waived"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-2.0", ["gpl2-linux"]),
    ("all-rights-reserved", ["all-rights"]),
]


def _add(licence: str, name: str, sentence: str) -> None:
    """A sentence that states a licence by itself, unless it is known already."""
    if sentence not in SENTENCES.values():
        SENTENCES[name] = sentence
        RULES.append((licence, [name]))


for _licence, (_kind, _version, _date) in GNU.items():
    _short = _licence.lower()
    _add(_licence, f"{_short}-title", f"gnu {_kind} public license version {_version} {_date}")
    _add(f"{_licence}-or-later", f"{_short}-redistribute",
         f"* is free software you can redistribute it and or modify it under the terms of the gnu {_kind} public license as "
         f"published by the free software foundation either version {_version} of the license or at your option any later version")
    _add(_licence, f"{_short}-only",
         f"* is free software you can redistribute it and or modify it under the terms of the gnu {_kind} public license as "
         f"published by the free software foundation version {_version} of the license")
    # The full text ends with a sample notice, which does not widen the licence.
    _sample = "gpl-redistribute" if _licence == "GPL-3.0" else f"{_short}-redistribute"
    RULES.append((_licence, [f"{_short}-title", _sample, "gpl-hope"]))


def licence_names() -> dict[str, str]:
    """Every name in lower-case words, with the licence that it means."""
    found = {}
    for licence in [*NAMES, *GNU]:
        short = licence.lower().translate({45: 32, 46: 32})
        for name in [short, f"{short} license", *NAMES.get(licence, [])]:
            found[name] = licence
            if licence in GNU:
                found |= {f"{name} only": licence, f"{name} or later": f"{licence}-or-later", f"{name} or any later version": f"{licence}-or-later"}
    return found


def anchors(sentences: dict[str, str]) -> list[str]:
    """A few words such that every sentence has one, so texts without them need no look. Long words are rare in other texts."""
    left, found = [set(words.split()) - {"*"} for words in sentences.values()], []
    while left:
        counts = Counter(word for words in left for word in words)
        found.append(max(counts, key=lambda word: (len(word), counts[word], word)))
        left = [words for words in left if found[-1] not in words]
    return found


def normalised(text: Column) -> Column:
    """The letters and digits of a text in lower case: single spaces between words, and line breaks between its parts.

    A part ends at a line break, or at white space after a full stop, question
    mark, exclamation mark, colon or semicolon. Comment marks and list bullets vanish.
    """
    parts = F.regexp_replace(F.lower(text), r"(?<=[.!?:;])\s+", "\n")
    words = F.regexp_replace(parts, r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(words, r" *\n[ \n]*", "\n"))


def _pattern(sentence: str) -> str:
    """A regular expression for the words of a sentence, whichever line breaks lie between them."""
    word = r"[\p{L}\p{N}]+"
    return "[ \n]".join(f"{word}(?:[ \n]{word}){{0,11}}?" if w == "*" else w for w in sentence.split())


def sentence_ids(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A known sentence begins and ends where a part of the text does, and may be
    wrapped over any number of lines, as in file headers.
    """
    longest_first = sorted(sentences, key=lambda name: -len(sentences[name]))
    patterns = {name: _pattern(sentences[name]) for name in longest_first}
    known = F.lit(r"(?<![^\n])(?:" + "|".join(patterns.values()) + r")(?![^\n])")
    name_of = lambda found: F.coalesce(*[F.when(found.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in patterns.items()])
    return F.transform(F.regexp_extract_all(normalised(text), known, F.lit(0)), name_of)


def matched_rules(ids: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Licences whose sentences follow one another in ``ids``, by name and once each."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    listed = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{i}>" for i in own)).alias("ids"))
                       for name, own in ordered])
    start = F.struct(F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(F.when(hit, F.replace(state["left"], rule["ids"], F.lit("|"))).otherwise(state["left"]).alias("left"),
                        F.when(hit, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))

    return F.array_sort(F.array_distinct(F.aggregate(listed, start, step, lambda state: state["found"])))


def stated_licences(text: Column) -> Column:
    """Licences that short statements inside the sentences of a text name."""
    names = F.create_map(*[F.lit(part) for pair in licence_names().items() for part in pair])
    parts = normalised(text)

    def longest(words: Column) -> Column:
        """The licence whose name is the longest beginning of some words, or null."""
        split = F.split(words, " ")
        beginnings = F.transform(F.sequence(F.lit(1), F.least(F.size(split), F.lit(NAME_WORDS))), lambda n: F.array_join(F.slice(split, 1, n), " "))
        known = F.filter(F.transform(beginnings, lambda name: F.try_element_at(names, name)), lambda x: x.isNotNull())
        return F.try_element_at(known, F.lit(-1))

    after = lambda where, opening: F.regexp_extract_all(where, F.lit(opening + r"([^\n]*)"), F.lit(1))
    tags = F.flatten(F.transform(after(parts, r"\bspdx license identifier[ \n]"), lambda tag: F.split(tag, r" (?:or(?! (?:any )?later)|and) ")))
    statements = F.regexp_extract_all(F.translate(parts, "\n", " "), F.lit(OPENING + rf"((?:[\p{{L}}\p{{N}}]+ ?){{1,{NAME_WORDS}}})"), F.lit(1))
    headings = after(parts, r"(?<![^\n])licen[sc]e\n")
    return F.filter(F.transform(F.concat(tags, statements, headings), longest), lambda x: x.isNotNull())


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """doc_id, sentence_ids and licences for every row of ``docs`` (doc_id, text); empty lists for null or other texts."""
    text, none = F.col("text"), F.array().cast("array<string>")
    has = lambda pattern: F.coalesce(F.lower(text).rlike(pattern), F.lit(False))
    ids = F.when(has("|".join(anchors(sentences))), sentence_ids(text, sentences)).otherwise(none)
    stated = F.when(has(r"licen[sc]e|(?:released|distributed|available|published)\s+under"), stated_licences(text)).otherwise(none)
    whole = F.when(F.size("sentence_ids") > 0, matched_rules(F.col("sentence_ids"), rules)).otherwise(none)
    return (docs.select("doc_id", ids.alias("sentence_ids"), stated.alias("stated"))
            .select("doc_id", "sentence_ids", F.array_sort(F.array_distinct(F.concat(whole, "stated"))).alias("licences")))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
