"""Phrases and their scores against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least, reported):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:reported], 1)]
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "B", "\x01b", "b\x00", "\x08", "é", "🦦", "new", "york", "c\xa0d", "long" * 50]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", "x"), ("New York, new york\x0bnew", None), ("b " * 3000, "en")]
    for _ in range(120):
        words = [rng.choice(vocabulary[:rng.randint(2, len(vocabulary))]) + rng.choice(["", "", "", ".", "\n", "\t"]) for _ in range(rng.randint(0, 60))]
        rows.append((" ".join(words), rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [("one passage that all of these texts share", "en")] * 40


@pytest.mark.parametrize("range_rows", [collocations.RANGE_ROWS, 40])
def test_phrases_match_a_plain_count(spark, monkeypatch, range_rows):
    monkeypatch.setattr(collocations, "RANGE_ROWS", range_rows)  # phrases lie across borders of small ranges
    monkeypatch.setattr(collocations, "SAMPLED_EVERY", 2)
    rows = made_up_rows(range_rows)
    docs = spark.createDataFrame([(t, l, "x", 1) for t, l in rows], "text string, lang string, phrase string, n int").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=8, reported=50).collect())
    want = plain(rows, 8, 50)
    assert len(want) > 60
    assert got == want
    assert collocations.collocations(docs.limit(0), least=8).count() == 0


def test_blocks_of_texts_add_up(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 100)
    rows = made_up_rows(5)
    docs = spark.createDataFrame([(t, l or "und") for t, l in rows], "text string, lang string").coalesce(1)
    words, counts = Counter(), {}
    for batch in collocations._count_words(docs.toArrow().to_batches()):
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words[lang, word] += n
    assert sum(words.values()) == sum(len(re.findall(r"[^ \t.,;:!?\x0A-\x0D]+", t or "")) for t, _ in rows)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**12 + 7, 10**13 + 1, 10**12 + 9, 10**12 + 11
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(F.expr(collocations.SCORE)).first()
    assert row[0] == 1000 * a * n // (l * r)


def test_prefix_partitions_match_a_plain_count():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 4, (4, 500)) * (np.arange(4)[:, None] < rng.integers(1, 5, 500))
    weights, kept = rng.integers(1, 5, 500), np.arange(500) == 77
    want = Counter()
    for column, weight in zip(keys.T.tolist(), weights.tolist(), strict=True):
        for d in range(1, 5):
            if column[d - 1]:
                want[tuple(column[:d])] += weight
    found = collocations.frequent_prefixes(keys, weights, 30, kept)
    got = {tuple(keys[:d, c].tolist()): w for c, d, w in zip(*(x.tolist() for x in found), strict=True)}
    own = tuple(keys[:, 77].tolist())
    assert got == {p: w for p, w in want.items() if w >= 30 or own[:len(p)] == p}
