"""Topic vocabulary and term matching against plain Python versions."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from tagpulse.functions import matching
from tagpulse.operators.filters import contains_any, mentions_any
from tagpulse.operators.tagging import Taxonomy, assign_tag
from tagpulse.plans import sentiment, topics
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_topic_keywords(spark, data):
    taxonomy = brute.load(data, "taxonomy")
    candidates, labels = brute.taxonomy_candidates(taxonomy), brute.topics_of(taxonomy)
    everywhere, inside = Counter(), defaultdict(Counter)
    for _, _, line in brute.split_lines(brute.load(data, "posts")):
        words = [w.strip(string.punctuation).lower() for w in line.split() if "#" not in w and "@" not in w]
        words = [w for w in words if w]
        everywhere.update(words)
        for topic in labels.get(brute.winning_tag(line, candidates), ()):
            inside[topic].update(words)
    total, expected = sum(everywhere.values()), {}
    for topic, own in inside.items():
        size = sum(own.values())
        rest, scored = total - size, []
        for word, n in own.items():
            m, q = everywhere[word] - n, everywhere[word] / total
            if n / size > m / rest:
                terms = [(n, size * q), (m, rest * q), (size - n, size * (1 - q)), (rest - m, rest * (1 - q))]
                scored.append((2 * sum(k * math.log(k / e) for k, e in terms if k), word, n))
        scored.sort(key=lambda x: (-x[0], x[1]))
        expected |= {(topic, i): (word, n, pytest.approx(score, rel=1e-9)) for i, (score, word, n) in enumerate(scored[:20], 1)}
    got = {(r.topic, r["rank"]): (r.word, r.n, r.score) for r in topics.topic_keywords(spark, data).collect()}
    assert got == expected


def test_score_matching_lines(spark, data):
    scorer = brute.Scorer(brute.load(data, "lexicon"), brute.load(data, "modifiers"))
    tags = [t["tag"] for t in brute.load(data, "taxonomy")]
    expected = Counter()
    for post, number, line in brute.split_lines(brute.load(data, "posts")):
        matches = any(t in line for t in tags)
        expected[post, number, line if matches else "#empty", *scorer.score(line if matches else "")] += 1
    got = sentiment.score_matching_lines(spark, data).select("post_id", "line_no", "key", "compound", "neg", "pos", "neu")
    assert Counter(map(tuple, got.collect())) == expected


def test_many_terms_match_like_few(spark, monkeypatch):
    rng = random.Random(1)
    terms = list(dict.fromkeys("".join(rng.choice("ab#é ") for _ in range(rng.randint(1, 5))) for _ in range(150)))
    texts = [None, "", "#", "Ab #É a"] + ["".join(rng.choice("aAb#éx ") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, None if i % 50 == 0 else [t, "ab", None]) for i, t in enumerate(texts)], "i int, line string, lines array<string>")

    def results(some):
        columns = [matching.first_match("line", some), matching.first_matches("lines", some), contains_any("line", some), mentions_any("line", some)]
        return sorted(map(str, df.select("i", *[c.alias(f"c{k}") for k, c in enumerate(columns)]).collect()))

    for some in (terms, [*terms[:30], "", *terms[30:]]):
        few = results(some)
        with monkeypatch.context() as patch:
            for module in ("tagpulse.functions.matching", "tagpulse.operators.filters"):
                patch.setattr(f"{module}.INLINE_TERMS", 0)
            assert results(some) == few


def test_taxonomy_of_a_hundred_thousand_tags(spark):
    rows = [(f"#tag{i}x", i, f"topic {i % 7}", i % 7) for i in range(100_000)]
    taxonomy = Taxonomy.from_table(spark.createDataFrame(rows, "tag string, priority int, topic string, topic_order int"))
    lines = spark.createDataFrame([("a #tag99999x and #tag5x", "#tag5x"), ("#tag99999x", "#tag99999x"), ("#tag", "#empty"), (None, "#empty")], "line string, want string")
    assert all(r.tag == r.want for r in assign_tag(lines, taxonomy).collect())
