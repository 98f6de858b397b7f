"""Aligned tokens against a plain search for overlaps. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tagpulse.llm import alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def letters_of_bytes():
    """The usual table from bytes to letters, written out from its definition."""
    kept = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    table, more = {}, 0
    for b in range(256):
        table[b] = chr(b) if b in kept else chr(256 + more)
        more += b not in kept
    return {c: b for b, c in table.items()}


def plain(texts, tokenizer_path, model_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, letters = Tokenizer.from_file(tokenizer_path), SentencePieceProcessor(model_file=model_path), letters_of_bytes()
    first.encode_special_tokens = True
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spell_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or b"".join(spell_a) != whole or b"".join(spell_b) != whole:
            rows.append(([], "", 0, 0, 0))
            continue
        spans = []
        for spelled in (spell_a, spell_b):
            ends = np.cumsum([len(x) for x in spelled]).tolist()
            spans.append(list(zip([0, *ends[:-1]], ends, strict=True)))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[str(i) for i, (_, e) in zip(ids, own, strict=True) if low < e <= high] for ids, own in ((a, spans[0]), (b, spans[1]))] for low, high in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest()
        rows.append((links, digest, len(a), len(b), len(groups)))
    counts = Counter(pair for links, *_ in rows for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(a, b, g, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest) for links, digest, a, b, g in rows]


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 300])
def test_alignment_matches_a_plain_search(spark, paths, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    parts = ["the", "Running", "été", "日本語", "🦦", "👩‍🚀", "  ", "\n\n", "\t", "x1234", "don't", "▁", "<0x41>", "<|endoftext|>", "<s>", "ﬁ", "é", " ", "\x00", "ab" * 40, "...", "Größe"]
    texts = [None, "", " ", "a", "  a  ", "same text", "same text", "word " * 2000, "é" * 500, "<|endoftext|>", "▁a", "\r\n"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, block int")
    want = plain(texts, *paths)
    assert sum(row[0] > 0 for row in want) > 60
    got = alignment.token_alignment(docs.repartition(3), *paths).collect()
    assert sorted(map(tuple, got)) == sorted((i // 2, *row) for i, row in enumerate(want))
    assert alignment.token_alignment(docs.limit(0), *paths).count() == 0


def test_lanes_do_not_change_links():
    rng = np.random.default_rng(2)
    a, b = (np.append(np.flatnonzero(rng.random(2999) < share) + 1, 3000) for share in (0.3, 0.25))
    want = None
    for lane_tokens in (1, 7, 10_000):
        links = alignment.lockstep_links(a, b, lane_tokens)
        got = sorted(zip(*(x.tolist() for x in links), strict=True))
        assert want is None or got == want
        want = got
    starts = [np.append(0, x[:-1]) for x in (a, b)]
    assert [(i, j) for i, j, _ in want] == [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
