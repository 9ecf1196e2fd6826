"""Text operators on small made-up rows, including odd ones; all texts here are invented for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import lexicon, licences, lines, near, packing, quality, toxicity
from shoplens.llm.wordcodes import WordCoder

DOC = "doc_id long, text string, lang string, source string, n_chars long, score double, label string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("lan", "der", "pit", "mon", "gar", "fes", "nu")]
ODD = [None, "", "   ", "\n\n", "one", "tail  space ", "Ä̈ İx ΑΣ.", "x<|endoftext|>y", "a\x01b\x1cc", "1,000.5 km, ok.. yes", "日本語 😀", "a" * 5000]


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(10)) + "." for _ in range(n // 10))


def documents(spark, texts, ids=None, sources=None):
    rows = [(i, t, "en", s, len(t or ""), 0.5, "x") for i, t, s in
            zip(ids or range(len(texts)), texts, sources or itertools.repeat("site"))]
    return spark.createDataFrame(rows, DOC)


def test_text_statistics():
    assert quality.text_statistics(None) == (0, 0, 0, 0, 0, 0)
    assert quality.text_statistics("a b c a b c\né #|\né #|") == (10, 12, 4, 1, 6, 3)


def test_quality_keeps_prose_and_rejects_junk(spark):
    texts = [prose(i) for i in range(400)] + [prose(1).replace(" ", "### ")] + [None, "short"] + [prose(0)]
    docs = documents(spark, texts)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(400), 403}
    assert quality.judge(docs).count() == len(texts)
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_quality_rejects_junk_that_fills_much_of_a_source(spark):
    # Made-up junk: prose with symbols strewn in at varying density, on 40 of 100 pages of the source.
    rng, texts = random.Random(8), []
    for i in range(600):
        share = rng.uniform(0.5, 1) if i % 5 < 2 else 0
        texts.append("".join(c + "#|" * (c == " " and rng.random() < share) for c in prose(i)))
    kept = quality.keep_good(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 5 >= 2}


def test_toxicity_learns_words_and_combinations(spark):
    # "glorp" is an invented insult; "mild" and "group" are harmful only together.
    texts, toxic = [], []
    for i in range(600):
        extra, y = [("glorp", 1), ("mild", 0), ("group", 0), ("mild group", 1), ("", 0), ("", 0)][i % 6]
        texts.append(prose(i, 40) + " " + extra)
        toxic.append(y)
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_sample(docs, labels, toxicity.held_out_ids()))
    scored = docs.select("doc_id", toxicity.held_out_ids().alias("held"), toxicity.scorer(spark, model)("text").alias("p"))
    assert all((r.p >= 0.5) == bool(toxic[r.doc_id]) for r in scored.where("held").collect())
    odd = documents(spark, ODD)
    assert odd.select(toxicity.scorer(spark, model)("text").alias("p")).where("p >= 0.5 or p is null").count() == 0
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() == len(ODD)


def test_shared_lines_stay_in_one_document(spark):
    texts = [f"{prose(i, 20)}\nAccept all cookies\n{prose(i + 99, 20)}" for i in range(12)]
    few = [f"{prose(i + 500, 20)}\nOnly here" for i in range(12)]
    docs = documents(spark, texts + few + [None, ""], ids=[*range(24), None, 30],
                     sources=[f"s{i}" for i in range(12)] + ["one"] * 12 + [None, None])
    found = {r.doc_id: r for r in lines.remove_shared_lines(docs).collect()}
    assert len(found) == 26 and found[None].text is None and found[30].text == ""
    assert "cookies" in found[0].text and found[0].removed_lines == 0
    assert all("cookies" not in found[i].text and found[i].n_chars == len(found[i].text) for i in range(1, 12))
    assert all(found[12 + i].text == few[i] for i in range(12))


def test_long_lines_need_few_sites(spark):
    passage = prose(77, 40).replace("\n", " ")
    texts = [f"{prose(i, 20)}\n{passage}\nRead more" for i in range(6)]
    docs = documents(spark, texts, sources=["a", "b", "c", "d", "d", "d"])
    found = {r.doc_id: r.text for r in lines.remove_shared_lines(docs).collect()}
    assert found == {i: text if i == 0 else text.replace(passage + "\n", "") for i, text in enumerate(texts)}
    two_sites = documents(spark, texts[:4], sources=["a", "b", "b", "a"])
    assert lines.remove_shared_lines(two_sites).where("removed_lines > 0").count() == 0


def brute_groups(rows):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 75 * len(x | y) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for base in range(12):
        words = prose(base, rng.choice([10, 40, 120])).split()
        for _ in range(8):
            own = list(words)
            for _ in range(rng.randint(0, 6)):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            texts.append(" ".join(own))
    texts += [texts[0].upper(), texts[5], None, "", " \n", "two words", "Two  words"]
    docs = documents(spark, texts)
    assert {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()} == brute_groups(list(enumerate(texts)))
    repeated = docs.unionByName(docs.limit(30))
    kept = near.keep_one_of_each(repeated)
    assert kept.columns == docs.columns
    expected = {a for a, b in brute_groups(list(enumerate(texts))).items() if a == b}
    assert {r.doc_id for r in kept.collect()} == expected
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_word_coder_equals_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    texts = [t or "" for t in ODD] + [prose(i) for i in range(20)]
    ids, counts = WordCoder(spec).encode(texts)
    own = Tokenizer.from_str(spec)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert found.tolist() == own.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_places_each_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 50): rng.randint(0, 40) for _ in range(rng.randint(0, 20))}
    plan = packing.Plan(counts, 50)
    used: dict[int, list] = {}
    for place in plan.places:
        for i in range(place.count):
            used.setdefault(place.sequence + i // place.each, []).append((place.offset + i % place.each * place.length, place.length))
    assert sum(map(len, used.values())) == sum(counts.values()) and len(used) == plan.sequences
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 50


def test_packed_ids_restore_the_documents(spark):
    texts = ODD + [prose(i, 300) for i in range(10)]
    pieces = packing.pack(documents(spark, texts), capacity=256).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = [x for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece) for x in p.ids]
        assert ids == own.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    assert packing.pack(documents(spark, texts).limit(0)).count() == 0


def test_lexicon_round_trip(spark):
    texts = ODD + [prose(i) for i in range(20)]
    encoded = lexicon.encode_texts(documents(spark, texts))
    own = Tokenizer.from_str(lexicon.read_tokenizer())
    rows = encoded.withColumn("back", lexicon.decoder(spark)("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.back == (texts[row.doc_id] or "")
    assert lexicon.encode_texts(documents(spark, texts).limit(0)).count() == 0


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice "
           "and this permission notice shall be included in all copies or substantial portions of the Software.")
    texts = [mit, "Text.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.", "Get a license today.", None, ""]
    found = {r.doc_id: r.licences for r in licences.find_licences(documents(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0", "all-rights-reserved"], 2: [], 3: [], 4: []}


def test_licences_in_wrapped_texts_and_headers(spark):
    bsd = """Copyright (c) 2020, Example Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    endorse = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gnu = """ * This {} is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {} Public License as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version.
"""
    apache = """# Copyright 2020 Example Authors
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""
    isc = """// Permission to use, copy, modify, and/or distribute this software for any
// purpose with or without fee is hereby granted, provided that the above
// copyright notice and this permission notice appear in all copies.
"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
"""
    texts = {bsd: ["BSD-2-Clause", "all-rights-reserved"], bsd + endorse: ["BSD-3-Clause", "all-rights-reserved"],
             gnu.format("program", ":", "General", ",", "3"): ["GPL-3.0-or-later"],
             gnu.format("program", ";", "General", ";", "2"): ["GPL-2.0-or-later"],
             gnu.format("library", ";", "Lesser General", ";", "2.1"): ["LGPL-2.1-or-later"],
             gnu.format("program", ":", "Affero General", ",", "3"): ["AGPL-3.0-or-later"],
             apache: ["Apache-2.0"], isc.replace("\n", "\r\n"): ["ISC"], mpl: ["MPL-2.0"],
             "CC0 1.0 Universal": ["CC0-1.0"], "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;": ["GPL-2.0"],
             "Home\nAll rights reserved\nContact": ["all-rights-reserved"],
             "This is not licensed under the MIT license.": []}
    found = {r.doc_id: r.licences for r in licences.find_licences(documents(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_licences_in_short_statements(spark):
    texts = {"Foo is released under the MIT license.": ["MIT"],
             "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
             "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": ["Apache-2.0", "MIT"], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
             "License: MIT": ["MIT"], "## License\n\nBSD 3-Clause License": ["BSD-3-Clause"],
             "It is available under the terms of the GNU General Public\nLicense, version 3 or later.": ["GPL-3.0-or-later"],
             "It is no longer released under the MIT license.": [], "The license: ask us.": [], "Released under water.": [],
             "Licensed under CC BY 4.0.\n" + "word " * 100_000: ["CC-BY-4.0"]}
    found = {r.doc_id: r.licences for r in licences.find_licences(documents(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
    assert licences.find_licences(documents(spark, ["x"]).limit(0)).count() == 0


def test_licences_by_own_sentences(spark):
    docs = documents(spark, ["Notes.\nFree for Schools.", "Free for all."])
    found = licences.find_licences(docs, {"schools": "free for schools"}, [("School", ["schools"])])
    assert {r.doc_id: r.licences for r in found.collect()} == {0: ["School"], 1: []}


def test_exploded_keys_are_never_broadcast(spark, tmp_path):
    """A small table of classes has many times its size in keys, which one process could not hold."""
    spark.createDataFrame([(1, bytes(80)), (2, bytes(80))], "id long, signature binary").write.parquet(f"{tmp_path}/classes")
    shared = near.shared_keys(spark.read.parquet(f"{tmp_path}/classes"))
    assert "BroadcastHashJoin" not in shared._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.leader, r.n) for r in shared.collect()} == {(1, 1, 2), (2, 1, 2)}
