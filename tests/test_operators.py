"""Operators on small rows built by the tests, including odd rows. All post text here is made up
for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.rounding import mean_half_up
from tagpulse.functions.sentiment import SentimentModel
from tagpulse.functions.text import shortest_decimal
from tagpulse.operators.aggregates import peak_sentiment, topic_means
from tagpulse.operators.filters import in_box, in_languages, mentions_any
from tagpulse.operators.lines import split_lines, tokenize
from tagpulse.operators.ranking import top_k, top_k_per_group
from tagpulse.operators.tagging import NO_TAG, Taxonomy, assign_tag, label_topics
from tagpulse.plans.hashtags import hashtag_counts, top_hashtags
from tagpulse.plans.watchlist import watchlist_counts_of

WATCHLIST = ["#NBA", "#Knicks", "#WeTheNorth", "#TrueToAtlanta", "#Cavs"]
# Six lines for the count jobs (made up for the tests).
COUNT_LINES = ["go #NBA #NBA #Knicks", "#NBAFinals #nba #Cavs,", "C# #  #Cavs", "#NBA\t#Cavs", "one\n#NBA", ""]


def posts_of(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id BIGINT, text STRING")


def test_split_lines_edges(spark):
    df = posts_of(spark, ["a\r\nb\rc\nd", "a\n\nb", "end\n", "", None, "tab\tand  space "])
    got = sorted(tuple(r) for r in split_lines(df).collect())
    assert got == [
        (0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (0, 4, "d"),
        (1, 1, "a"), (1, 2, ""), (1, 3, "b"),
        (2, 1, "end"), (2, 2, ""),
        (3, 1, ""),
        (5, 1, "tab\tand  space "),
    ]


def test_tokenize_keeps_empty_tokens(spark):
    lines = split_lines(posts_of(spark, [" a  b ", ""]))
    got = sorted(tuple(r) for r in tokenize(lines).collect())
    assert got == [(0, 1, 1, ""), (0, 1, 2, "a"), (0, 1, 3, ""), (0, 1, 4, "b"), (0, 1, 5, ""), (1, 1, 1, "")]


def test_watchlist_counts_exact_tokens(spark):
    got = watchlist_counts_of(posts_of(spark, COUNT_LINES), WATCHLIST)
    assert sorted(tuple(r) for r in got.collect()) == [("#Cavs", 1), ("#Knicks", 1), ("#NBA", 3)]


def test_top_hashtags_counts_every_hashtag(spark):
    got = [tuple(r) for r in top_hashtags(posts_of(spark, COUNT_LINES)).orderBy("rank").collect()]
    assert got == [
        (1, "#NBA", 3), (2, "#", 1), (3, "#Cavs", 1), (4, "#Cavs,", 1), (5, "#Knicks", 1),
        (6, "#NBA\t#Cavs", 1), (7, "#NBAFinals", 1), (8, "#nba", 1), (9, "C#", 1),
    ]


def test_repeated_post_counts_once(spark):
    df = spark.createDataFrame([(1, "#a #a"), (1, "#a #a"), (2, "#a")], "post_id BIGINT, text STRING")
    assert hashtag_counts(df).collect()[0].n == 3


def test_top_k_ties_and_groups(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "tag STRING, n BIGINT")
    assert [tuple(r) for r in top_k(df, 3).collect()] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]
    g = spark.createDataFrame([(None, "x", 1), (None, "y", 2), ("en", "x", 3)], "lang STRING, tag STRING, n BIGINT")
    got = sorted((r.lang or "", r.rank, r.tag) for r in top_k_per_group(g, ["lang"], 1).collect())
    assert got == [("", 1, "y"), ("en", 1, "x")]


TAXONOMY = [("#cnn", 1, "TV", 1), ("#google", 2, "Companies", 2), ("#apple", 3, "Companies", 2),
            (" #olp", 4, "Politics", 3), ("#at&t", 5, "Companies", 2), ("#cnn", 6, "News", 4)]


@pytest.fixture()
def taxonomy(spark):
    return Taxonomy.from_table(spark.createDataFrame(TAXONOMY, "tag STRING, priority INT, topic STRING, topic_order INT"))


def test_assign_tag_priority_and_literal_match(spark, taxonomy):
    cases = [("#google on #cnn", "#cnn"), ("#applepie", "#apple"), ("#Apple", NO_TAG), ("#olp wins", NO_TAG),
             ("go #olp", " #olp"), ("#at&t down", "#at&t"), ("#sad", NO_TAG)]
    lines = spark.createDataFrame([(t,) for t, _ in cases], "line STRING")
    got = dict((r.line, r.tag) for r in assign_tag(lines, taxonomy).collect())
    assert got == dict(cases)


def test_label_topics_repeats_tags_in_two_topics(spark, taxonomy):
    tagged = spark.createDataFrame([("#cnn",), ("#empty",), ("#nope",)], "tag STRING")
    assert sorted(tuple(r) for r in label_topics(tagged, taxonomy).collect()) == [("#cnn", "News"), ("#cnn", "TV")]


@pytest.fixture()
def model(spark):
    # A small lexicon made up for the tests.
    lex = spark.createDataFrame([("good", 1.9), ("great", 3.0), ("love", 3.2), ("bad", -2.5), ("awful", -2.0),
                                 ("hate", -3.0), (":)", 2.0)], "token STRING, valence DOUBLE")
    mods = spark.createDataFrame([("not", "negation", -0.74), ("very", "booster", 0.293), ("barely", "dampener", -0.293)],
                                 "token STRING, kind STRING, scalar DOUBLE")
    return SentimentModel.from_tables(lex, mods)


SCORES = [
    ("good day", 0.4404, 0.0, 0.744, 0.256),
    ("bad day", -0.5423, 0.778, 0.0, 0.222),
    ("good bad day", -0.1531, 0.473, 0.392, 0.135),
    ("good day!", 0.4926, 0.0, 0.761, 0.239),
    ("not good", -0.3412, 0.706, 0.0, 0.294),
    ("very good", 0.4927, 0.0, 0.762, 0.238),
    ("GOOD day", 0.5622, 0.0, 0.784, 0.216),
    ("good but bad", -0.5859, 0.617, 0.253, 0.13),
    ("plain news", 0.0, 0.0, 0.0, 1.0),
    ("", 0.0, 0.0, 0.0, 0.0),
    ("a ! ? x", 0.0, 0.0, 0.0, 0.0),
]


def test_scores(spark, model):
    lines = spark.createDataFrame([(t,) for t, *_ in SCORES] + [(None,)], "line STRING")
    got = {r.line: (r.compound, r.neg, r.pos, r.neu) for r in model.score(lines).collect()}
    for text, *want in SCORES:
        assert got[text] == tuple(want), text
    assert got[None] == (None, None, None, None)


ODD_LINES = ["(good)", ":)", ":)!", "GOOD BAD", "good!!!!!!!", "not very good", "barely good", "GOOD", "good\u200bday",
             "good\u00a0day", "very very very good", "not not good", "Good but BAD but good", "BUT good", "\tgood ",
             "x good x x x bad", "#good @good", "hate!!!! love", "goodness", "a b c"]


def test_score_edges_against_brute_force(spark, model):
    from tests.brute import Scorer

    lex = [{"token": t, "valence": v} for t, v in [("good", 1.9), ("great", 3.0), ("love", 3.2), ("bad", -2.5),
                                                   ("awful", -2.0), ("hate", -3.0), (":)", 2.0)]]
    mods = [{"token": "not", "kind": "negation", "scalar": -0.74}, {"token": "very", "kind": "booster", "scalar": 0.293},
            {"token": "barely", "kind": "dampener", "scalar": -0.293}]
    brute = Scorer(lex, mods)
    got = {r.line: (r.compound, r.neg, r.pos, r.neu) for r in model.score(
        spark.createDataFrame([(t,) for t in ODD_LINES], "line STRING")).collect()}
    for text in ODD_LINES:
        assert got[text] == brute.score(text), text


def test_score_properties(spark, model):
    from hypothesis import given, settings, strategies as st

    vocab = st.sampled_from(["good", "GOOD", "bad", "not", "very", "but", "day", "!", ":)", "x", "barely", ""])

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.lists(vocab, max_size=8).map(" ".join), min_size=1, max_size=20))
    def check(texts):
        scored = model.score(spark.createDataFrame([(t,) for t in texts], "line STRING")).collect()
        for r in scored:
            assert -1.0 <= r.compound <= 1.0
            total = r.neg + r.pos + r.neu
            assert total == 0.0 or abs(total - 1.0) <= 0.0025

    check()


def test_peaks_floor_and_fields_separately(spark):
    rows = [("#apple", -0.5, 0.6, 0.0, 0.4), ("#apple", 0.4, 0.0, 0.3, 0.7), ("#cnn", 0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "tag STRING, compound DOUBLE, neg DOUBLE, pos DOUBLE, neu DOUBLE")
    got = {r.tag: tuple(r)[1:] for r in peak_sentiment(df).collect()}
    assert got == {"#apple": (0.4, 0.6, 0.3, 0.7), "#cnn": (0.0, 0.0, 0.0, 1.0)}
    first = peak_sentiment(df.limit(1))
    assert tuple(first.collect()[0])[1:] == (0.0, 0.6, 0.0, 0.4)


# Peaks of 21 tags and the topic means they give (saved outputs of a run).
GOLDEN_PEAKS = [
    ("Politics", "#cpc", 0.4966, 0, 0.198, 0.823), ("Politics", "#republican", 0.1759, 0.141, 0.18, 0.678),
    ("Companies", "#apple", 0.6369, 0.306, 0.259, 1), ("Companies", "#google", 0.4019, 0.264, 0.271, 1),
    ("Companies", "#ibm", 0, 0, 0, 1), ("Companies", "#microsoft", 0.6476, 0.106, 0.289, 1),
    ("Companies", "#salesforce", 0.4926, 0, 0.333, 0.829), ("Companies", "#target", 0, 0, 0, 1),
    ("Companies", "#tesla", 0, 0, 0, 1), ("Companies", "#walmart", 0.4019, 0, 0.197, 1),
    ("Televisions", "#cnn", 0.5621, 0.348, 0.205, 1), ("Televisions", "#hgtv", 0, 0, 0, 1),
    ("Televisions", "#nbc", 0, 0.276, 0.066, 1), ("Artists", "#britneyspears", 0.5994, 0, 0.206, 0.794),
    ("Artists", "#demilovato", 0.6801, 0, 0.219, 1), ("Artists", "#justinbieber", 0.3612, 0, 0.161, 0.857),
    ("Artists", "#ladygaga", 0, 0.31, 0, 0.69), ("Artists", "#selenagomez", 0.4215, 0, 0.167, 1),
    ("Artists", "#taylorswift", 0, 0, 0, 1), ("News", "#nytimes", 0, 0.239, 0.109, 1),
    ("News", "#usatoday", 0.2263, 0.178, 0.227, 0.595),
]
GOLDEN_MEANS = {
    "Politics": (2, 0.1890, 0.0705, 0.7505), "Companies": (8, 0.1686, 0.0845, 0.9786),
    "Televisions": (3, 0.0903, 0.2080, 1.0000), "Artists": (6, 0.1255, 0.0517, 0.8902),
    "News": (2, 0.1680, 0.2085, 0.7975),
}


def test_topic_means_golden_pair(spark):
    rows = [tuple(float(x) if isinstance(x, int) else x for x in r) for r in GOLDEN_PEAKS]
    df = spark.createDataFrame(rows, "topic STRING, tag STRING, compound DOUBLE, neg DOUBLE, pos DOUBLE, neu DOUBLE")
    got = {r.topic: (r.n_tags, r.pos, r.neg, r.neu) for r in topic_means(df).collect()}
    assert got == GOLDEN_MEANS
    no_news = {r.topic for r in topic_means(df.where(F.col("topic") != "News")).collect()}
    assert no_news == set(GOLDEN_MEANS) - {"News"}


def test_mean_half_up_ties(spark):
    df = spark.createDataFrame([(0.121,), (0.2,), (0.0,), (0.0,)], "x DOUBLE")
    assert df.agg(mean_half_up("x")).collect()[0][0] == 0.0803
    df2 = spark.createDataFrame([(0.0625,), (0.0,)], "x DOUBLE")
    assert df2.agg(mean_half_up("x")).collect()[0][0] == 0.0313


def test_shortest_decimal(spark):
    df = spark.createDataFrame([(0.4926,), (1.0,), (0.0,), (0.0001,), (-0.5,), (None,)], "x DOUBLE")
    assert [r[0] for r in df.select(shortest_decimal("x")).collect()] == ["0.4926", "1.0", "0.0", "0.0001", "-0.5", None]


def test_feed_filters(spark):
    df = spark.createDataFrame(
        [("x#glb", "en", -130.0, 50.0), ("#GLBFinals", "en-gb", 100.0, -20.0), (None, None, 100.0000001, 0.0),
         ("plain", "EN", None, 0.0)], "text STRING, lang STRING, lon DOUBLE, lat DOUBLE")
    got = df.select(mentions_any("text", [" #GLB "]).alias("m"), in_languages("lang", ["en"]).alias("l"),
                    in_box("lon", "lat", -130, -20, 100, 50).alias("b")).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (True, False, True), (False, False, False), (False, False, False)]
