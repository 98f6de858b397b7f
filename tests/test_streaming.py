"""Streams equal batch: posts arrive as files in several micro-batches, the job stops and resumes
from its checkpoint, and the final result equals the batch job over all rows. The posts are made
up for the tests and include repeated deliveries across batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagpulse.functions.sentiment import SentimentModel
from tagpulse.operators.tagging import Taxonomy
from tagpulse.operators.ranking import top_k
from tagpulse.plans.hashtags import hashtag_counts, top_hashtags
from tagpulse.plans.sentiment import all_lines, tag_peaks_of, topic_summary_of
from tagpulse.plans.watchlist import watchlist_counts_of
from tagpulse.sinks.versioned import batch_version, complete_versions, publish_table, publish_text, read_latest_table, read_latest_text
from tagpulse.sources.tables import POSTS_SCHEMA
from tagpulse.sources.text_files import read_lines
from tagpulse.streaming import jobs
from tagpulse.streaming.runner import run_until_caught_up

TEXTS = [
    "good #GLB #GLB #luma day", "bad #Otters, #GLB", "not good #harborparty\n#luma great", "#GLBFinals ##Otters",
    "GOOD #luma but awful", "", None, "plain #ward9 news", "love #harborparty!!", "C# #glb #GLB",
    "very good #luma", "#Otters hate", "a\r\nb #GLB", "#ward9 #luma good", "x  #GLB ",
]
WATCHLIST = ["#GLB", "#Otters"]


def posts_rows():
    rows = []
    for i, t in enumerate(TEXTS):
        rows.append((i, t))
    rows.append((1, TEXTS[1]))
    rows.append((9, TEXTS[9]))
    return rows


def write_files(spark, source, rows, start):
    df = spark.createDataFrame(
        [(pid, text) for pid, text in rows], "post_id BIGINT, text STRING"
    ).select(
        "post_id", F.lit("2026-10-05 00:00:00").cast("timestamp").alias("created_at"),
        F.lit("2026-10-05 00:00:00").cast("timestamp").alias("received_at"), F.lit(1).cast("bigint").alias("user_id"),
        F.lit("en").alias("lang"), F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"), "text",
    )
    for row in df.collect():
        spark.createDataFrame([row], POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def stage(spark, scratch_dir):
    rows = posts_rows()
    source = f"{scratch_dir}/posts"
    half = len(rows) // 2
    write_files(spark, source, rows[:half], 0)
    return source, rows, half


def batch_posts(spark, rows):
    return spark.createDataFrame(rows, "post_id BIGINT, text STRING")


def run_twice(spark, start, source, rows, half):
    run_until_caught_up(start())
    write_files(spark, source, rows[half:], half)
    run_until_caught_up(start())


def test_trending_stream_equals_batch(spark, scratch_dir):
    source, rows, half = stage(spark, scratch_dir)
    root = f"{scratch_dir}/out"
    run_twice(spark, lambda: jobs.start_trending_hashtags(spark, source, root, max_files=2, available_now=True), source, rows, half)
    assert len(complete_versions(spark, f"{root}/top")) > 2
    got = sorted(tuple(r) for r in read_latest_table(spark, f"{root}/top").collect())
    assert got == sorted(tuple(r) for r in top_hashtags(batch_posts(spark, rows)).collect())


def test_watchlist_stream_equals_batch(spark, scratch_dir):
    source, rows, half = stage(spark, scratch_dir)
    root = f"{scratch_dir}/out"
    run_twice(spark, lambda: jobs.start_watchlist_counts(spark, source, WATCHLIST, root, max_files=3, available_now=True),
              source, rows, half)
    got = sorted(tuple(r) for r in read_latest_table(spark, f"{root}/counts").collect())
    assert got == sorted(tuple(r) for r in watchlist_counts_of(batch_posts(spark, rows), WATCHLIST).collect())
    history = jobs.snapshot_history(spark, f"{root}/counts.txt").collect()
    assert len({r.batch_id for r in history}) > 2


TAXONOMY = [("#luma", 1, "Brands", 2), ("#harborparty", 2, "Civic", 1), ("#ward9", 3, "Civic", 1), ("#luma", 4, "Press", 3)]


def models(spark):
    lex = spark.createDataFrame([("good", 1.9), ("great", 3.0), ("love", 3.2), ("bad", -2.5), ("awful", -2.0), ("hate", -3.0)],
                                "token STRING, valence DOUBLE")
    mods = spark.createDataFrame([("not", "negation", -0.74), ("very", "booster", 0.293)], "token STRING, kind STRING, scalar DOUBLE")
    tax = Taxonomy.from_table(spark.createDataFrame(TAXONOMY, "tag STRING, priority INT, topic STRING, topic_order INT"))
    return tax, SentimentModel.from_tables(lex, mods)


def test_topic_sentiment_stream_equals_batch(spark, scratch_dir):
    tax, model = models(spark)
    source, rows, half = stage(spark, scratch_dir)
    root = f"{scratch_dir}/out"
    run_twice(spark, lambda: jobs.start_topic_sentiment(spark, source, tax, model, root, max_files=2, available_now=True),
              source, rows, half)
    peaks = tag_peaks_of(all_lines(batch_posts(spark, rows)), tax, model)
    assert sorted(tuple(r) for r in read_latest_table(spark, f"{root}/peaks").collect()) == sorted(tuple(r) for r in peaks.collect())
    summary = topic_summary_of(peaks, tax)
    assert sorted(tuple(r) for r in read_latest_table(spark, f"{root}/summary").collect()) == sorted(tuple(r) for r in summary.collect())


def test_line_counts_stream_emits_changes(spark, scratch_dir):
    source, rows, half = stage(spark, scratch_dir)
    root = f"{scratch_dir}/out"
    run_twice(spark, lambda: jobs.start_line_counts(spark, source, root, max_files=2, available_now=True), source, rows, half)
    got = dict(tuple(r) for r in jobs.latest_line_counts(spark, root).collect())
    distinct = dict((pid, t) for pid, t in rows)
    expected = {}
    for t in distinct.values():
        if t is None:
            continue
        import re

        for line in re.split(r"\r\n|\r|\n", t):
            expected[line] = expected.get(line, 0) + 1
    assert got == expected


def test_distinct_scored_lines_stream(spark, scratch_dir):
    _, model = models(spark)
    source, rows, half = stage(spark, scratch_dir)
    root = f"{scratch_dir}/out"
    run_twice(spark, lambda: jobs.start_distinct_scored_lines(spark, source, model, root, max_files=3, available_now=True),
              source, rows, half)
    got = sorted(tuple(r) for r in read_latest_table(spark, f"{root}/scores").collect())
    texts = all_lines(batch_posts(spark, rows)).select(F.col("line").alias("text")).distinct()
    scored = model.score(texts, line="text").select("text", *[F.greatest(c, F.lit(0.0)).alias(c) for c in ("compound", "neg", "pos", "neu")])
    assert got == sorted(tuple(r) for r in scored.collect())


def test_ingest_feed_stream_writes_each_line_once(spark, scratch_dir):
    # Feed messages made up for the test, with a replayed msg_id in a later batch.
    msgs = [(1, '{"text":"#a\\nb","lang":"en"}'), (2, '{"text":5}'), (3, '{"text":"x","lang":"en","coordinates":{"coordinates":[0,0]}}'),
            (4, '{"text":"#b","lang":"fr"}'), (1, '{"text":"#a\\nb","lang":"en"}'), (5, '{"text":'), (6, '{"text":"#C","lang":"en"}')]
    source = f"{scratch_dir}/feed"
    for i, m in enumerate(msgs):
        spark.createDataFrame([m], "msg_id BIGINT, value STRING").withColumn("received_at", F.current_timestamp()).select(
            "msg_id", "received_at", "value").coalesce(1).write.mode("append").parquet(source)
        if i == 3:
            run_until_caught_up(jobs.start_ingest_feed(spark, source, f"{scratch_dir}/out", max_files=2, available_now=True))
    run_until_caught_up(jobs.start_ingest_feed(spark, source, f"{scratch_dir}/out", max_files=2, available_now=True))
    from tagpulse.streaming.runner import read_all_batches

    lines = sorted(tuple(r) for r in read_all_batches(spark, f"{scratch_dir}/out/lines", jobs.FEED_LINES_SCHEMA).collect())
    assert lines == [(1, 1, "#a"), (1, 2, "b"), (3, 1, "x"), (6, 1, "#C")]
    rejected = read_all_batches(spark, f"{scratch_dir}/out/reject_counts", "reason STRING, n BIGINT, batch_id BIGINT")
    assert dict(rejected.groupBy("reason").agg(F.sum("n")).collect()) == {"not_string": 1, "malformed": 1}


def test_approx_top_k_stream_bounds(spark, scratch_dir):
    from collections import Counter

    # Posts made up for the test: a few frequent tags and many one-off tags, over several files.
    rows = []
    for i in range(120):
        tags = ["#hot"] * (3 if i % 2 else 1) + (["#warm"] if i % 3 == 0 else []) + [f"#one{i}", f"#two{i}"]
        rows.append((i, " ".join(tags)))
    rows.append((5, rows[5][1]))
    source = f"{scratch_dir}/posts"
    write_files(spark, source, rows[:60], 0)
    root = f"{scratch_dir}/out"
    error = 0.1

    def start():
        return jobs.start_trending_hashtags_approx(spark, source, root, error=error, max_files=20, available_now=True)

    run_twice(spark, start, source, rows, 60)
    exact = Counter()
    for _, text in dict(rows).items():
        exact.update(t for t in text.split(" ") if "#" in t)
    total = sum(exact.values())
    got = {r.tag: r.n_est for r in read_latest_table(spark, f"{root}/top").collect()}
    summary = read_latest_table(spark, f"{root}/summary")
    assert summary.where("tag IS NOT NULL").count() <= 10
    for tag, est in got.items():
        assert exact[tag] <= est <= exact[tag] + error * total
    tenth = sorted(exact.values(), reverse=True)[9]
    for tag, n in exact.items():
        if n > tenth + error * total:
            assert tag in got


def test_processing_time_trigger_and_error_policy(spark, scratch_dir):
    import time

    from tagpulse.streaming.runner import each_snapshot, read_parquet_stream, start_stream

    source = f"{scratch_dir}/posts"
    write_files(spark, source, posts_rows()[:3], 0)
    seen = []

    def flaky(batch, batch_id):
        seen.append(batch_id)
        if batch_id == 0:
            raise ValueError("made up for the test")

    stream = read_parquet_stream(spark, source, POSTS_SCHEMA)
    query = start_stream(stream.select("post_id"), each_snapshot(flaky, on_error="log"), f"{scratch_dir}/ck",
                         interval="1 second")
    try:
        deadline = time.time() + 60
        while not seen and time.time() < deadline:
            time.sleep(0.5)
        write_files(spark, source, posts_rows()[3:5], 3)
        while len(seen) < 2 and time.time() < deadline:
            time.sleep(0.5)
        assert query.isActive
        assert seen[:2] == [0, 1]
    finally:
        query.stop()


def test_jobs_take_a_stream_of_plain_lines(spark, scratch_dir):
    tax, model = models(spark)
    source = f"{scratch_dir}/lines"
    for i in range(0, len(TEXTS), 5):  # repeated lines count each time, since lines have no key
        part = spark.createDataFrame([(t,) for t in TEXTS[i:i + 5] + TEXTS[:1] if t and "\n" not in t], "value STRING")
        part.coalesce(1).write.mode("append").text(source)
    stream, batch = read_lines(spark, source, streaming=True, max_files_per_trigger=1), read_lines(spark, source)
    posts = batch.withColumnRenamed("line", "text")
    settings = {"available_now": True, "interval": "5 seconds", "on_error": "log"}
    for name, start, table, expected in (
        ("top", lambda root: jobs.start_trending_hashtags(spark, stream, root, **settings), "top", top_k(hashtag_counts(posts, key=None), 10)),
        ("counts", lambda root: jobs.start_watchlist_counts(spark, stream, WATCHLIST, root, **settings), "counts", watchlist_counts_of(posts, WATCHLIST, key=None)),
        ("peaks", lambda root: jobs.start_topic_sentiment(spark, stream, tax, model, root, **settings), "peaks", tag_peaks_of(batch, tax, model)),
    ):
        run_until_caught_up(start(f"{scratch_dir}/{name}"))
        got = sorted(tuple(r) for r in read_latest_table(spark, f"{scratch_dir}/{name}/{table}").collect())
        assert got and got == sorted(tuple(r) for r in expected.collect()), name


def test_replayed_batch_leaves_committed_files_alone(spark, scratch_dir):
    version = batch_version(0)
    for lines in (["a", "b"], ["c"]):
        df = spark.createDataFrame([(x,) for x in lines], "line STRING")
        publish_table(df, f"{scratch_dir}/table", version)
        publish_text(df, f"{scratch_dir}/text", ["line"], version=version)
    assert sorted(r.line for r in read_latest_table(spark, f"{scratch_dir}/table").collect()) == ["a", "b"]
    assert [r.line for r in read_latest_text(spark, f"{scratch_dir}/text").orderBy("line_no").collect()] == ["a", "b"]
