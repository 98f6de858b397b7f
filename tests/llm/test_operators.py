"""The operators for training data against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import fingerprints, hamming, licenses, mixture, near_duplicates, packing, passages, quality, token_counts, warc
from tagpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "su", "te", "ra"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with the operators' own."""
    rows = [(i, t, "en", (sources or {}).get(i, f"s{i % 3}"), len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 300)
    near = base.copy()
    near[100] = "changed"
    return [None, "", " \n\t", "one", " ".join(base), " ".join(near), " ".join(base), "one", " ".join(prose(2, 60) + base[50:120] + prose(3, 60)), "x" * 50_000, " ".join(prose(4, 20_000)), "Été ça va 日本語 " * 30]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts)
    for family in range(6):
        base = prose(100 + family, 140)
        for _ in range(25):
            copy = base.copy()
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(140)] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), 85).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(sets[i]), label[i], label[i] == i) for i in range(len(texts))]
    assert near_duplicates.near_duplicates(documents(spark, []), 85).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_repeated_passages_are_found_and_cut(spark, odd_texts):
    docs = documents(spark, odd_texts)
    found = {(r.doc_id, r.start_word, r.n_words, r.other_doc_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(5, 0, 300, 4), (6, 0, 300, 4), (8, 60, 70, 4)}
    left = {r.doc_id: r for r in passages.without_repeated_passages(docs).collect()}
    assert set(range(12)) - set(left) == {6} | ({5} - set(left))
    assert left[8].text.split() == prose(2, 60) + prose(3, 60) and left[8].n_chars == len(left[8].text)
    assert left[4].text == odd_texts[4] and left[9].text == odd_texts[9]
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_passages_of_lines_that_other_documents_had_before(spark):
    texts, passages_at = [], {}
    for k in range(12):
        lines = [prose(1000 + 10 * k + i, 20) for i in range(3)]
        # Documents with one line each, then with two lines, and then two with the whole passage.
        parts = [[line] for line in lines] + [lines[:2], lines[1:], lines, lines]
        for i, part in enumerate(parts):
            texts.append(" ".join(prose(5000 + 10 * k + i, 40) + sum(part, []) + prose(7000 + 10 * k + i, 40)))
        passages_at[len(texts) - 1] = (40, 60, len(texts) - 2)
    found = {r.doc_id: (r.start_word, r.n_words, r.other_doc_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == passages_at


def test_every_copy_of_a_passage_in_a_text_is_found(spark):
    passage, line = prose(61, 60), prose(62, 10)
    texts = [
        prose(63, 50) + passage + prose(64, 50),
        prose(65, 50) + passage + prose(76, 50) + passage + prose(67, 50),
        line * 8,
        prose(68, 50) + line * 8 + prose(69, 50) + line * 8,
    ]
    docs = documents(spark, [" ".join(t) for t in texts])
    found = sorted((r.doc_id, r.start_word, r.n_words, r.other_doc_id) for r in passages.repeated_passages(docs).collect())
    assert found[:2] == [(1, 50, 60, 0), (1, 160, 60, 0)] and {x[0] for x in found[2:]} == {3}
    left = {r.doc_id: r.text.split() for r in passages.without_repeated_passages(docs).collect()}
    assert left == {0: texts[0], 1: prose(65, 50) + prose(76, 50) + prose(67, 50), 2: texts[2], 3: prose(68, 50) + prose(69, 50)}


def test_quality_of_held_out_rows(spark):
    good = [" ".join(prose(i, 80)) for i in range(200)]
    bad = [" ".join(w + "%%%" for w in prose(i, 80)) for i in range(200, 300)] + ["again " * 90] * 100
    texts = good + bad + [None, ""]
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)] + [(3, None, None)], "doc_id long, quality int, toxic int")
    rows = quality.quality_scores(documents(spark, texts), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 402 and len(held) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == (r.doc_id < 200) for r in held]) > 0.95
    assert quality.quality_scores(documents(spark, texts), labels.limit(0)).where("score between 0.49 and 0.51").count() == 402


def test_mixture_meets_its_targets(spark, odd_texts):
    texts = odd_texts + [" ".join(prose(i, 5 + i)) for i in range(200)]
    docs = documents(spark, texts, {5: None, 6: None})
    rows = mixture.training_copies(docs).selectExpr("doc.source source", "size", "source_size", "target", "aggregate(copies, 0L, (t, c) -> t + c.words) taken").collect()
    by = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by.setdefault(r.source, []).append(r)
    for own in by.values():
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    total = sum(len(WORD.findall(t or "")) for t in texts)
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(WORD.findall(r.text)) for r in mixed.collect()) - 1.5 * total) <= 4


def test_packing_round_trip(spark, odd_texts):
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(documents(spark, odd_texts), path).collect()
    sequences = {}
    for i, text in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [(s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096])) for s in range(0, len(ids), 4096)]
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1]] and sum(n for _, n in own) <= 4096


def test_added_tokens_are_found_as_the_tokenizer_does(spark):
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one <|endoftext|> two", "one<|endoftext|>two", "one <|ENDOFTEXT|> two", "<|startoftext|>", "one <| endoftext |> two", "two one"]
    got = {r.doc_id: (r.length, r.ids_crc32) for r in packing.pack(documents(spark, texts).coalesce(1), path).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (len(ids), zlib.crc32(ids))


def test_different_texts_under_one_id_stay(spark):
    texts = [" ".join(prose(i, 80)) for i in range(3)]
    docs = documents(spark, [*texts, texts[0]])
    docs = docs.unionByName(docs.where("doc_id = 1")).withColumn("doc_id", F.expr("if(doc_id = 2, 1, doc_id)"))
    got = sorted((r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect())
    assert got == sorted([(0, texts[0]), (1, texts[1]), (1, texts[2])])


def test_each_code_bit_depends_on_all_numbers(spark):
    rng = np.random.default_rng(4)
    narrow, wide = rng.normal(size=64), rng.normal(size=128)
    changed = np.append(wide[:64], rng.normal(size=64))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate((narrow, wide, changed, -wide))], "i int, v array<double>")
    codes = [r[0] & (1 << 64) - 1 for r in rows.orderBy("i").select(hamming.sign_code("v")).collect()]
    assert codes[0] == int("".join("1" if x > 0 else "0" for x in narrow), 2)
    assert 5 < (codes[1] ^ codes[2]).bit_count() < 59 and (codes[1] ^ codes[3]) == (1 << 64) - 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    needs = np.random.default_rng(3).integers(1, 60, (500, 3)).astype(float)
    bins = packing.best_fit(needs, np.array([100.0, 120, 90]), np.ones(3), rule)
    for b in np.unique(bins):
        assert (needs[bins == b].sum(0) <= [100, 120, 90]).all()


def test_fingerprints_match_plain_winnowing(spark, odd_texts):
    rows = fingerprints.with_fingerprint(documents(spark, odd_texts), "text", "f").withColumn("step", fingerprints.likeness("f", "f")).collect()
    got = {r.doc_id: {x.position: x.hash for x in r.f} for r in rows}
    assert not got[0] and not got[1] and not got[2] and list(got[3]) == [0] and all(r.step == 1 for r in rows)
    assert got[4] == got[6]
    shared = set(got[4].values()) & set(got[8].values())
    assert len(shared) >= 70 // 11  # each run of 11 shared words has a shared hash
    for r in rows[8:]:
        positions, n = sorted(got[r.doc_id]), len(re.findall(fingerprints.UNIT, r.text)) - fingerprints.RUN + 1
        assert max(np.diff([-1, *positions, n])) <= fingerprints.WINDOW  # no window without a kept hash


def test_next_document_wraps_around(spark):
    docs = spark.range(0, 700, 7).selectExpr("id doc_id", "concat('t', id) text")
    got = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert got == {i: f"t{i - 7 if i else 693}" for i in range(0, 700, 7)}
    # Neighbouring ids of this size are one and the same double.
    large = spark.range(2**60, 2**60 + 200).selectExpr("id doc_id", "concat('t', id) text")
    got = {r.doc_id: r.next.text for r in fingerprints.with_next(large, ["text"]).collect()}
    assert got == {i: f"t{i - 1 if i > 2**60 else 2**60 + 199}" for i in range(2**60, 2**60 + 200)}


def test_token_counts_match_a_full_search(spark):
    scores = {"▁": -3.0, "▁ka": -2.0, "ka": -2.5, "lo": -2.5, "kalo": -3.5, "a": -4.0, "k": -4.0, "l": -4.0, "o": -4.0, "▁kalo": -9.0}
    texts = ["kalo kaka", None, "", "kal kaloka é", "K k"]

    def best(text):
        if not text:
            return 0.0, 0
        options = [(scores[text[:n]] + best(text[n:])[0], 1 + best(text[n:])[1]) for n in range(1, len(text) + 1) if text[:n] in scores]
        size = len(text[0].encode())
        return max([*options, (size * (-9.0 - 10) + best(text[1:])[0], size + best(text[1:])[1])])

    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents(spark, texts), scores).collect()}
    assert got == {i: sum(best("▁" + w)[1] for w in (t or "").split()) for i, t in enumerate(texts)}


def test_licences(spark):
    bsd = licenses.SENTENCES["bsd-source"] + " Another sentence. " + licenses.SENTENCES["bsd-binary"]
    texts = ["Some text. RELEASED under the MIT license.\nMore", None, "", bsd, licenses.SENTENCES["bsd-binary"] + " " + licenses.SENTENCES["bsd-source"], "This license is unknown."]
    assert {(r.doc_id, r.license) for r in licenses.license_matches(documents(spark, texts)).collect()} == {(0, "MIT"), (3, "BSD-2-Clause")}
    assert all(any(m in s.lower() for m in licenses.MARKERS) for s in licenses.SENTENCES.values())


NOTICES = {
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """The MIT License (MIT)
Copyright (c) the authors

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the
Software.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "BSD-2-Clause": """1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def test_usual_licence_notices(spark):
    got = {r.doc_id: r.license for r in licenses.license_matches(documents(spark, list(NOTICES.values()))).collect()}
    assert got == dict(enumerate(NOTICES))


def test_licences_within_sentences_and_whole_texts(spark):
    bsd = NOTICES["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    cases = [
        (bsd, {"BSD-3-Clause"}),
        (NOTICES["BSD-2-Clause"] + "\n\n" + bsd, {"BSD-2-Clause", "BSD-3-Clause"}),
        ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
         "in it.\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.", {"MIT"}),
        ("This code is licensed under the MIT License.", {"MIT"}),
        ("// This file may be used under the terms of the GNU\n// General Public Licence version 2, and under CC-BY 4.0 as well", {"GPL-2.0", "CC-BY-4.0"}),
        ("It is distributed under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or any later version.", {"GPL-2.0"}),
        ("# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted, provided that the above\n"
         "# copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL-2.1"}),
        ("They went under. The MIT License is short.", set()),
        ("The license office is under the bridge." * 5000, set()),
    ]
    found = {i: set() for i in range(len(cases))}
    for r in licenses.license_matches(documents(spark, [text for text, _ in cases])).collect():
        found[r.doc_id].add(r.license)
    assert found == {i: names for i, (_, names) in enumerate(cases)}
    assert licenses.license_matches(documents(spark, ["x"]).limit(0)).count() == 0


def test_own_licence_sentences_without_marker_words(spark):
    docs = documents(spark, ["Use it as you like.", "Use it.", None])
    got = licenses.license_matches(docs, {"free": "Use it as you like."}, [("Free", ["free"])]).collect()
    assert [(r.doc_id, r.license) for r in got] == [(0, "Free")]


def test_every_licence_rule_matches_its_own_sentences(spark):
    texts = [end.join(["Before.", *(licenses.SENTENCES[i] for i in ids), "After."]) for _, ids in licenses.RULES for end in ("\n", "\r\n\r\n")]
    got = {(r.doc_id, r.license, tuple(r.sentences)) for r in licenses.license_matches(documents(spark, texts)).collect()}
    assert got == {(2 * i + j, name, tuple(ids)) for i, (name, ids) in enumerate(licenses.RULES) for j in range(2)}


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(8)
    codes = rng.integers(-(1 << 63), 1 << 63, 400).tolist() + [5] * 60 + [4, None]
    rows = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    got = {}
    for r in hamming.nearest_codes(rows, rows.where("id % 50 = 0"), 10).collect():
        got.setdefault(r["query"], []).append((r["rank"], r.distance, r.neighbour))
    mask = (1 << 64) - 1
    for q in range(0, len(codes), 50):
        want = sorted((((codes[q] ^ c) & mask).bit_count(), i) for i, c in enumerate(codes) if c is not None)[:10]
        assert [x[1:] for x in sorted(got[q])] == want


def test_web_archive_round_trip(spark, scratch_dir):
    pages = [(1, "http://a", "é" * 80), (2, "http://b", "é" * 80), (3, None, None), (4, "http://c\r\nX: y", "short"), (5, "d", "short"), (6, "e", "WARC/1.1\r\n" * 30)]
    path = f"{scratch_dir}/pages"
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    archive = spark.read.format("warc").load(path)
    got = {r.record_id: r for r in archive.collect()}
    assert {k: r.record_type for k, r in got.items()} == {f"urn:page:{i}": "revisit" if i == 2 else "response" for i in range(1, 7)}
    assert got["urn:page:2"].refers_to == "urn:page:1" and got["urn:page:2"].payload is None and got["urn:page:2"].payload_length == 160
    for i, _, html in pages:
        assert got[f"urn:page:{i}"].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert i == 2 or bytes(got[f"urn:page:{i}"].payload) == (html or "").encode()
    assert [r.record_id for r in archive.where("record_type = 'revisit'").collect()] == ["urn:page:2"]
    assert spark.read.format("warc").option("payload", "false").load(path).where("payload is not null").count() == 0
