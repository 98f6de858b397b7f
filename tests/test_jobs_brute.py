"""The batch jobs against brute-force Python versions, over the smallest data folder and over
the folder of odd rows (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tagpulse.plans import feed, hashtags, posts as post_jobs, sentiment, watchlist
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_split_lines(spark, data):
    got = Counter(rows(hashtags.split_post_lines(spark, data)))
    assert got == Counter(brute.split_lines(brute.load(data, "posts")))


def test_tokenize(spark, data):
    got = Counter(rows(hashtags.tokenize_posts(spark, data)))
    assert got == Counter(brute.tokenize(brute.load(data, "posts")))


def test_hashtag_tokens(spark, data):
    got = Counter(rows(hashtags.hashtag_tokens(spark, data)))
    expected = Counter(t for t in brute.tokenize(brute.load(data, "posts")) if "#" in t[3])
    assert got == expected


def test_count_hashtags(spark, data):
    got = dict(rows(hashtags.count_hashtags(spark, data)))
    assert got == dict(brute.hashtag_counts(brute.load(data, "posts")))


def test_trending_hashtags(spark, data):
    got = rows(hashtags.trending_hashtags(spark, data))
    assert sorted(got) == brute.top(brute.hashtag_counts(brute.load(data, "posts")))


def test_leaderboard_lines(spark, data):
    got = sorted(rows(hashtags.leaderboard(spark, data)))
    expected = [(r, t + " " * max(40 - len(t), 0) + " " + str(n)) for r, t, n in brute.top(brute.hashtag_counts(brute.load(data, "posts")))]
    assert got == expected


def test_trending_in_bbox(spark, data):
    posts = [p for p in brute.load(data, "posts") if brute.in_box(p["lon"], p["lat"])]
    assert sorted(rows(hashtags.trending_hashtags_in_bbox(spark, data))) == brute.top(brute.hashtag_counts(posts))


def test_trending_by_language(spark, data):
    c = brute.hashtag_counts(brute.load(data, "posts"), group=lambda p: p["lang"])
    got = Counter(rows(hashtags.trending_hashtags_by_language(spark, data)))
    assert got == Counter(brute.top_per_group(c))


def test_daily_trending(spark, data):
    c = brute.hashtag_counts(brute.load(data, "posts"), group=lambda p: brute.utc_day(p["created_at"]))
    got = Counter(rows(hashtags.daily_trending_hashtags(spark, data)))
    assert got == Counter(brute.top_per_group(c))


def test_hourly_counts(spark, data):
    def hour(p):
        ts = p["created_at"].astimezone(brute.timezone.utc)
        return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)

    c = brute.hashtag_counts(brute.load(data, "posts"), group=hour)
    got = {(h.replace(tzinfo=None), t): n for h, t, n in rows(hashtags.hourly_hashtag_counts(spark, data))}
    assert got == dict(c)


def test_watchlist_counts(spark, data):
    tags = [r["tag"] for r in brute.load(data, "watchlist")]
    expected = sorted(brute.watchlist_counts(brute.load(data, "posts"), tags).items(), key=lambda kv: (-kv[1], kv[0]))
    assert rows(watchlist.watchlist_counts(spark, data)) == expected


def test_tag_count_lines(spark, data):
    tags = [r["tag"] for r in brute.load(data, "watchlist")]
    expected = sorted(brute.watchlist_counts(brute.load(data, "posts"), tags).items(), key=lambda kv: (-kv[1], kv[0]))
    got = sorted(rows(watchlist.tag_count_snapshot(spark, data)))
    assert got == [(i, f"{t} {n}") for i, (t, n) in enumerate(expected, 1)]


def test_watchlist_by_day(spark, data):
    tags = [r["tag"] for r in brute.load(data, "watchlist")]
    c = brute.watchlist_counts(brute.load(data, "posts"), tags, group=lambda p: brute.utc_day(p["created_at"]))
    got = {(d, t): n for d, t, n in rows(watchlist.watchlist_counts_by_day(spark, data))}
    assert got == dict(c)


def test_tracked_and_containing_tokens(spark, data):
    tags = [r["tag"] for r in brute.load(data, "watchlist")]
    toks = brute.tokenize(brute.load(data, "posts"))
    assert Counter(rows(watchlist.tracked_tokens(spark, data))) == Counter(t for t in toks if t[3] in tags)
    expected = Counter(t for t in toks if any(tag in t[3] for tag in tags))
    assert Counter(rows(watchlist.tokens_containing_tags(spark, data))) == expected


def test_post_filters(spark, data):
    posts = brute.distinct_by(brute.load(data, "posts"), "post_id")
    tags = [r["tag"] for r in brute.load(data, "watchlist")]
    assert {r[0] for r in rows(watchlist.posts_with_terms(spark, data))} == {
        p["post_id"] for p in posts if brute.mentions(p["text"], tags)}
    assert set(rows(post_jobs.posts_in_languages(spark, data))) == {
        (p["post_id"], p["lang"]) for p in posts if p["lang"] == "en"}
    assert set(rows(post_jobs.posts_in_bbox(spark, data))) == {
        (p["post_id"], p["lon"], p["lat"]) for p in posts if brute.in_box(p["lon"], p["lat"])}


def test_assign_tag_and_topics(spark, data):
    tax = brute.load(data, "taxonomy")
    cands = brute.taxonomy_candidates(tax)
    lines = brute.split_lines(brute.load(data, "posts"))
    expected = Counter((pid, ln, brute.winning_tag(line, cands) or brute.NO_TAG) for pid, ln, line in lines)
    assert Counter(rows(sentiment.assign_tags(spark, data))) == expected
    topics = brute.topics_of(tax)
    expected_topics = Counter(
        (pid, ln, tag, topic) for pid, ln, line in lines
        for tag in [brute.winning_tag(line, cands)] if tag for topic in topics[tag]
    )
    assert Counter(rows(sentiment.line_topics(spark, data))) == expected_topics


def test_tag_line_counts(spark, data):
    cands = brute.taxonomy_candidates(brute.load(data, "taxonomy"))
    lines = brute.split_lines(brute.load(data, "posts"))
    n_lines, n_posts = Counter(), {}
    for pid, _, line in lines:
        tag = brute.winning_tag(line, cands)
        if tag:
            n_lines[tag] += 1
            n_posts.setdefault(tag, set()).add(pid)
    expected = {t: (n, len(n_posts[t])) for t, n in n_lines.items()}
    assert {t: (a, b) for t, a, b in rows(sentiment.tag_line_counts(spark, data))} == expected


@pytest.fixture(scope="module")
def scorer(data):
    return brute.Scorer(brute.load(data, "lexicon"), brute.load(data, "modifiers"))


def test_score_sentiment(spark, data, scorer):
    lines = brute.split_lines(brute.load(data, "posts"))
    expected = {(pid, ln): (line, *scorer.score(line)) for pid, ln, line in lines}
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows(sentiment.score_sentiment(spark, data))}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:5]


def test_peaks_and_topics(spark, data, scorer):
    tax = brute.load(data, "taxonomy")
    cands = brute.taxonomy_candidates(tax)
    texts = [l for p in brute.load(data, "posts") for l in brute.lines_of(p["text"])]
    peaks = brute.tag_peaks(texts, cands, scorer)
    topics = brute.topics_of(tax)
    expected_peaks = sorted((topic, tag, *p) for tag, p in peaks.items() for topic in topics[tag])
    assert sorted(rows(sentiment.tag_peaks(spark, data))) == expected_peaks
    assert rows(sentiment.topic_sentiment(spark, data)) == brute.topic_summary(peaks, tax)


def test_peak_state_includes_sentinel(spark, data, scorer):
    cands = brute.taxonomy_candidates(brute.load(data, "taxonomy"))
    texts = [l for p in brute.load(data, "posts") for l in brute.lines_of(p["text"])]
    expected = {t: tuple(p) for t, p in brute.tag_peaks(texts, cands, scorer).items()}
    if any(brute.winning_tag(t, cands) is None for t in texts):
        expected[brute.NO_TAG] = (0.0, 0.0, 0.0, 0.0)
    assert {r[0]: tuple(r[1:]) for r in rows(sentiment.peak_sentiment_by_tag(spark, data))} == expected


def test_distinct_scored_lines(spark, data, scorer):
    texts = {l for p in brute.load(data, "posts") for l in brute.lines_of(p["text"])}
    expected = sorted((t, *[max(x, 0.0) for x in scorer.score(t)]) for t in texts)
    assert rows(sentiment.distinct_scored_lines(spark, data)) == expected


def test_count_identical_and_keyword_lines(spark, data):
    lines = [l for _, _, l in brute.split_lines(brute.load(data, "posts"))]
    assert dict(rows(sentiment.count_identical_lines(spark, data))) == dict(Counter(lines))
    kept = Counter(l for l in lines if "luma" in l)
    assert rows(sentiment.keyword_line_counts(spark, data)) == sorted(kept.items(), key=lambda kv: (-kv[1], kv[0]))


def test_feed_decoding(spark, data):
    feed_rows = brute.load(data, "feed_messages")
    expected = brute.decoded_posts(feed_rows)
    got = {r.msg_id: r for r in feed.decode_posts(spark, data).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert (got[k].text, got[k].lang, got[k].lon, got[k].lat) == (e["text"], e["lang"], e["lon"], e["lat"])
    assert dict(rows(feed.feed_reject_counts(spark, data))) == dict(brute.reject_counts(feed_rows))


def test_feed_jobs(spark, data):
    posts = list(brute.decoded_posts(brute.load(data, "feed_messages")).values())
    passing = [p for p in posts if p["lang"] == "en" and (brute.mentions(p["text"], ["#"]) or brute.in_box(p["lon"], p["lat"]))]
    expected_lines = Counter(brute.split_lines(passing, key="msg_id"))
    assert Counter(rows(feed.ingest_feed(spark, data))) == expected_lines
    assert sorted(rows(feed.trending_hashtags_from_feed(spark, data))) == brute.top(brute.hashtag_counts(passing, key="msg_id"))
    tags = [r["tag"] for r in brute.load(data, "watchlist")]
    tracked = [p for p in posts if p["lang"] == "en" and brute.mentions(p["text"], tags)]
    expected = sorted(brute.watchlist_counts(tracked, tags, key="msg_id").items(), key=lambda kv: (-kv[1], kv[0]))
    assert rows(feed.watchlist_counts_from_feed(spark, data)) == expected


def test_topic_sentiment_from_feed(spark, data, scorer):
    tax = brute.load(data, "taxonomy")
    cands = brute.taxonomy_candidates(tax)
    posts = list(brute.decoded_posts(brute.load(data, "feed_messages")).values())
    passing = [p for p in posts if p["lang"] == "en" and brute.mentions(p["text"], cands)]
    texts = [l for p in passing for l in brute.lines_of(p["text"])]
    expected = brute.topic_summary(brute.tag_peaks(texts, cands, scorer), tax)
    assert rows(feed.topic_sentiment_from_feed(spark, data)) == expected


def test_hashtag_sentiment(spark, data, scorer):
    from decimal import ROUND_HALF_UP, Decimal

    per_tag = {}
    for _, _, line in brute.split_lines(brute.load(data, "posts")):
        tags = {t for t in line.split(" ") if "#" in t}
        if not tags:
            continue
        c = scorer.score(line)[0]
        for t in tags:
            per_tag.setdefault(t, []).append(c)
    expected = {}
    for t, cs in per_tag.items():
        mean = (sum(Decimal(repr(x)) for x in cs) / len(cs)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        expected[t] = (len(cs), float(mean), max(cs))
    got = {r.tag: (r.n_lines, r.mean_compound, r.peak_compound) for r in sentiment.hashtag_sentiment(spark, data).collect()}
    assert got == expected


def test_estimates_stay_within_their_bounds(spark, data):
    counts = {r.tag: r.n for r in hashtags.count_hashtags(spark, data).collect()}
    top = hashtags.trending_hashtags_approx(spark, data).collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, len(counts)) + 1))
    assert all(counts[r.tag] <= r.n_est <= counts[r.tag] + 0.001 * sum(counts.values()) for r in top)
    assert abs(hashtags.distinct_hashtag_estimate(spark, data).first()[0] - len(counts)) <= max(1, 0.03 * len(counts))


def test_rising_hashtags(spark, data):
    posts = brute.load(data, "posts")
    counts = brute.hashtag_counts(posts, group=lambda p: brute.utc_day(p["created_at"]))
    first = min(brute.utc_day(p["created_at"]) for p in posts)
    rises = defaultdict(list)
    for (day, tag), n in counts.items():
        before = counts.get((day - timedelta(days=1), tag), 0)
        if day > first and n > before:
            rises[day].append((before - n, tag, n, before))
    expected = [(day, rank, tag, n, before, -drop) for day, found in rises.items()
                for rank, (drop, tag, n, before) in enumerate(sorted(found)[:10], 1)]
    assert sorted(rows(hashtags.rising_hashtags(spark, data))) == sorted(expected)


def post_tag_sets(data):
    found = defaultdict(set)
    for post_id, _, _, token in brute.tokenize(brute.load(data, "posts")):
        if "#" in token:
            found[post_id].add(token)
    return found.values()


def test_hashtag_pairs(spark, data):
    tag_sets = list(post_tag_sets(data))
    single = Counter(t for tags in tag_sets for t in tags)
    pairs = Counter(p for tags in tag_sets for p in combinations(sorted(tags), 2))
    expected = {(a, b, n, n / (single[a] + single[b] - n)) for (a, b), n in pairs.items()}
    got = rows(hashtags.hashtag_pairs(spark, data))
    assert len(got) == len(expected) and set(got) == expected


def test_hashtag_authors(spark, data):
    per_tag = defaultdict(Counter)
    for (user, tag), n in brute.hashtag_counts(brute.load(data, "posts"), group=lambda p: p["user_id"]).items():
        per_tag[tag][user] += n
    expected = {}
    for tag, users in per_tag.items():
        top, most = min(users.items(), key=lambda kv: (-kv[1], kv[0]))
        expected[tag] = (users.total(), len(users), top, most / users.total())
    assert {r[0]: tuple(r[1:]) for r in rows(hashtags.hashtag_authors(spark, data))} == expected


def test_topic_sentiment_words(spark, data, scorer):
    tax = brute.load(data, "taxonomy")
    candidates, topics = brute.taxonomy_candidates(tax), brute.topics_of(tax)
    expected = defaultdict(lambda: [0, 0.0])
    for _, _, line in brute.split_lines(brute.load(data, "posts")):
        tag = brute.winning_tag(line, candidates)
        if tag is None:
            continue
        words = scorer.words(line)
        for word, weight in zip(words, scorer.weights(words)):
            token = word if word in scorer.lex else word.lower()
            if scorer.lex.get(token, 0.0) != 0:
                for topic in topics[tag]:
                    expected[topic, token][0] += 1
                    expected[topic, token][1] += weight
    got = {(r.topic, r.token): [r.n, r.effect] for r in sentiment.topic_sentiment_words(spark, data).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in expected.items())


def test_lexicon_gaps(spark, data, scorer):
    compounds = defaultdict(list)
    for _, _, line in brute.split_lines(brute.load(data, "posts")):
        gaps = {w.lower() for w in scorer.words(line) if w not in scorer.lex}
        for word in gaps - scorer.lex.keys() - scorer.boost.keys() - scorer.neg.keys() - {"but"}:
            compounds[word].append(scorer.score(line)[0])
    expected = {w: (len(c), brute.mean_half_up(c)) for w, c in compounds.items()}
    assert {r[0]: tuple(r[1:]) for r in rows(sentiment.lexicon_gaps(spark, data))} == expected
