"""The archive of posts, and the reports that streams keep current, in one piece and in several."""

from __future__ import annotations

import json
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import functions as F

from tagpulse.plans import feed, hashtags, sentiment, watchlist
from tagpulse.plans.common import Inputs
from tagpulse.sinks.versioned import read_latest_table
from tagpulse.sources.text_files import read_lines
from tagpulse.streaming import reports
from tagpulse.streaming.runner import run_until_caught_up
from tests import brute


def expected_archive(messages):
    best, deleted = {}, set()
    for r in messages:
        reason, msg = brute.decode(r["value"])
        if reason is None and type(msg.get("id")) is int:
            long_text = (msg.get("extended_tweet") or {}).get("full_text")
            text = long_text if isinstance(long_text, str) else msg["text"]
            best[msg["id"]] = max(best.get(msg["id"], (-1, "")), (r["msg_id"], text))
        elif reason == "no_text":
            notice = json.loads(r["value"].strip(" \t\r\n"))
            if "delete" in notice:
                deleted.add(notice["delete"]["status"]["id"])
    return {(post, *row) for post, row in best.items() if post not in deleted}


def test_archive_in_one_piece_and_in_two(spark, small_dir, scratch_dir):
    expected = expected_archive(brute.load(small_dir, "feed_messages"))
    got = feed.post_archive(spark, small_dir).select("post_id", "msg_id", "text").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    messages = Inputs(spark, small_dir).feed()
    for part in (1, 0):  # later messages first: the order makes no difference
        archive = feed.extend_archive(spark, scratch_dir, messages.where(F.col("msg_id") % 2 == part))
    assert {tuple(r) for r in archive.select("post_id", "msg_id", "text").collect()} == expected


def test_deletion_notice_before_and_after_the_post(spark, scratch_dir):
    def add(*values):  # messages made up for this test
        rows = [(i, datetime(2026, 10, 5), json.dumps(v)) for i, v in values]
        return feed.extend_archive(spark, scratch_dir, spark.createDataFrame(rows, "msg_id BIGINT, received_at TIMESTAMP, value STRING"))

    gone = {"delete": {"status": {"id": 1}}}
    assert [r.text for r in add((1, {"id": 1, "text": "a"}), (2, {"id": 2, "text": ""})).orderBy("post_id").collect()] == ["a", ""]
    assert [r.post_id for r in add((3, gone)).collect()] == [2]
    assert [r.post_id for r in add((4, {"id": 1, "text": "again"})).collect()] == [2]


def test_line_reports_equal_the_batch_jobs(spark, small_dir, scratch_dir):
    posts = Inputs(spark, small_dir).posts().dropDuplicates(["post_id"]).where("text IS NOT NULL")
    posts.select("text").repartition(2).write.text(f"{scratch_dir}/lines")
    inputs = Inputs(spark, small_dir)
    lines = read_lines(spark, f"{scratch_dir}/lines", streaming=True, max_files_per_trigger=1)
    run_until_caught_up(reports.start_line_reports(
        lines, inputs.watchlist, inputs.taxonomy, inputs.model, f"{scratch_dir}/out", on_error="log", available_now=True))
    got = {(r.report, r["rank"]): tuple(r)[2:] for r in read_latest_table(spark, f"{scratch_dir}/out/reports").collect()}
    expected = {("trending", r["rank"]): (r.tag, r.n, None, None, None) for r in hashtags.trending_hashtags(spark, small_dir).collect()}
    for i, r in enumerate(watchlist.watchlist_counts(spark, small_dir).collect(), 1):
        expected["watchlist", i] = (r.tag, r.n, None, None, None)
    for i, r in enumerate(sentiment.topic_sentiment(spark, small_dir).collect(), 1):
        expected["topics", i] = tuple(r)
    assert got == expected


def test_topic_sentiment_by_day_drops_closed_days(spark, small_dir, scratch_dir):
    inputs, source = Inputs(spark, small_dir), f"{scratch_dir}/posts"
    posts = inputs.posts().persist()
    cut = datetime(2026, 10, 12, tzinfo=timezone.utc)
    args = (spark, source, inputs.taxonomy, inputs.model, f"{scratch_dir}/out")
    for part in (F.col("received_at") < cut, F.col("received_at") >= cut):  # stopped and started again in between
        posts.where(part).coalesce(1).write.mode("append").parquet(source)
        run_until_caught_up(reports.start_topic_sentiment_by_day(*args, available_now=True))
    posts.unpersist()

    tax, scorer = brute.load(small_dir, "taxonomy"), brute.Scorer(brute.load(small_dir, "lexicon"), brute.load(small_dir, "modifiers"))
    by_day = {}
    for p in brute.load(small_dir, "posts"):
        day = brute.utc_day(p["created_at"])
        if p["received_at"].astimezone(timezone.utc) < datetime.combine(day, time(), timezone.utc) + timedelta(days=4):
            by_day.setdefault(day, []).extend(brute.lines_of(p["text"]))
    expected = {(day, *row) for day, lines in by_day.items()
                for row in brute.topic_summary(brute.tag_peaks(lines, brute.taxonomy_candidates(tax), scorer), tax)}
    assert {tuple(r) for r in reports.latest_day_topics(spark, f"{scratch_dir}/out").collect()} == expected
    kept = read_latest_table(spark, f"{scratch_dir}/out/peaks").agg(F.min("day")).first()[0]
    assert kept > min(by_day)
