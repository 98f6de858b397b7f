"""The jobs as streams over an archive of posts (or of raw feed messages) that grows by files.

State accumulates from the first batch and never expires. Counting jobs drop a post_id already
seen in an earlier batch, with a streaming de-duplication whose state holds every post_id seen;
the peak jobs need no such state, since a repeated post cannot raise a maximum. Use the RocksDB
state store provider when the state grows large (``tagpulse.config.build_session`` sets it).

Each ``start_*`` function starts a query over ``source`` with its checkpoint and outputs under
``root``, and returns the running query. Top hashtags, watchlist counts and topic sentiment also take
a stream of plain lines (``tagpulse.sources.text_files.read_lines``) as ``source``; the ``*_stream`` functions of ``(spark, data_dir)`` run
one over the data folder's table until it has caught up and return the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.config import new_run_dir
from tagpulse.functions.sentiment import SCORE_FIELDS, SentimentModel
from tagpulse.operators.aggregates import count_lines, peak_sentiment
from tagpulse.operators.ranking import order_by_count, top_k, top_k_per_group
from tagpulse.operators.tagging import Taxonomy, label_topics
from tagpulse.plans.common import Inputs
from tagpulse.plans.feed import feed_lines, trending_filter
from tagpulse.plans.hashtags import hashtag_counts, hashtag_occurrences, post_hashtags
from tagpulse.plans.sentiment import all_lines, scored_tag_lines, topic_summary_of
from tagpulse.plans.watchlist import watchlist_counts_of
from tagpulse.sinks.snapshots import (
    leaderboard_lines,
    print_lines,
    publish_snapshot,
    scored_line_texts,
    tag_count_lines,
    tag_sentiment_lines,
    topic_summary_lines,
)
from tagpulse.sinks.versioned import (
    batch_version,
    complete_versions,
    is_complete,
    publish_table,
    read_latest_table,
    version_path,
)
from tagpulse.sources.feed import parse_messages
from tagpulse.sources.tables import FEED_SCHEMA, POSTS_SCHEMA, table_path
from tagpulse.streaming.runner import (
    DEFAULT_INTERVAL,
    each_snapshot,
    held,
    read_all_batches,
    read_parquet_stream,
    run_until_caught_up,
    start_stream,
    write_batch_once,
)

TOP_K = 10
LINE_CHANGES_SCHEMA = "line STRING, n BIGINT, batch_id BIGINT"
FEED_LINES_SCHEMA = "msg_id BIGINT, line_no INT, line STRING"
WINDOW_TOP_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, tag STRING, n BIGINT"


def _posts(spark: SparkSession, source: str | DataFrame, max_files: int | None, spread: bool = False) -> DataFrame:
    """The posts stream: a folder of Parquet files, or a stream that has ``line`` or ``text``. A micro-batch of one large file is one task; ``spread`` deals its rows
    round-robin over the cluster's cores first (one shuffle of the batch), which pays off for the
    row-local scoring when batches hold fewer files than there are cores."""
    if isinstance(source, DataFrame):
        posts = source.withColumnRenamed("line", "text")
    else:
        posts = read_parquet_stream(spark, source, POSTS_SCHEMA, max_files)
    if spread:
        posts = posts.repartition(spark.sparkContext.defaultParallelism)
    return posts


def _key(posts: DataFrame) -> str | None:
    """Plain lines have no key, so each of them counts."""
    return "post_id" if "post_id" in posts.columns else None


def _table_once(df: DataFrame, root: str, batch_id: int) -> None:
    publish_table(df, root, batch_version(batch_id))


# Top hashtags ----------------------------------------------------------------------------------

def start_trending_hashtags(spark: SparkSession, source: str | DataFrame, root: str, max_files: int | None = None,
                            available_now: bool = False, interval: str = DEFAULT_INTERVAL, on_error: str = "raise") -> StreamingQuery:
    """Running top ten hashtags; after each batch the leaderboard is printed and the ranked rows
    are published under ``root/top``. A batch without rows changes nothing, so the last result
    stays current.

    A batch hands on only the tags that it changed. Counts never fall, so the new top ten are among the last ones and
    the ten largest of the changed tags. With ``on_error="log"`` every batch hands on all tags, since it may follow a lost one.
    """
    posts = _posts(spark, source, max_files)
    counts = hashtag_counts(posts, key=_key(posts))

    def sink(batch: DataFrame, batch_id: int) -> None:
        last = batch_version(batch_id - 1)
        known = spark.read.parquet(version_path(f"{root}/top", last)).collect() if batch_id and is_complete(spark, f"{root}/top", last) else []
        best = {r.tag: r.n for r in [*known, *top_k(batch, TOP_K).collect()]}
        best = sorted(best.items(), key=lambda row: (-row[1], row[0]))[:TOP_K]
        ranked = spark.createDataFrame([(i, *row) for i, row in enumerate(best, 1)], "rank INT, tag STRING, n BIGINT")
        print_lines(leaderboard_lines(ranked), f"Top hashtags after batch {batch_id}")
        _table_once(ranked, f"{root}/top", batch_id)

    mode = "complete" if on_error == "log" else "update"
    return start_stream(counts, each_snapshot(sink, on_error), f"{root}/checkpoint", mode, interval, available_now)


def trending_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top ten hashtags over the posts table read as a stream: ``rank, tag, n``."""
    root = new_run_dir(spark, "trending_hashtags_stream")
    run_until_caught_up(start_trending_hashtags(spark, table_path(data_dir, "posts"), root, available_now=True))
    return read_latest_table(spark, f"{root}/top").orderBy("rank")


def start_trending_hashtags_approx(spark: SparkSession, source: str, root: str, error: float = 0.001,
                                   max_files: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Running approximate top ten hashtags whose counter state is bounded.

    Posts repeating a post_id are dropped as in the exact jobs. Each micro-batch's hashtags are
    folded into frequent-item summaries and merged with the summary left by the batch before,
    which never holds more than about 1/error counters; the merged summary is published under
    ``root/summary`` and the top ten estimates under ``root/top``, both by batch id. Estimates
    satisfy ``n <= n_est <= n + error * H`` over everything read so far.
    """
    from tagpulse.operators.sketches import estimates, merge_summaries, summarize

    tags = hashtag_occurrences(_posts(spark, source, max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        if is_complete(spark, f"{root}/top", version):
            return
        parts = summarize(batch, error=error)
        if batch_id:  # a batch starts only after the one before has been published
            parts = parts.unionByName(spark.read.parquet(version_path(f"{root}/summary", batch_version(batch_id - 1))))
        with held(merge_summaries(parts, error)) as merged:
            publish_table(merged, f"{root}/summary", version)
            ranked = top_k(estimates(merged), TOP_K, n="n_est", key="tag").select("rank", "tag", "n_est")
            publish_table(ranked, f"{root}/top", version)

    return start_stream(tags, each_snapshot(sink), f"{root}/checkpoint", "append", available_now=available_now)


def trending_hashtags_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running approximate top ten hashtags over the posts table read as a stream: ``rank, tag, n_est``."""
    root = new_run_dir(spark, "trending_hashtags_approx_stream")
    run_until_caught_up(start_trending_hashtags_approx(spark, table_path(data_dir, "posts"), root, available_now=True))
    return read_latest_table(spark, f"{root}/top").orderBy("rank")


# Watchlist counts ------------------------------------------------------------------------------

def start_watchlist_counts(spark: SparkSession, source: str | DataFrame, tags: list[str], root: str,
                           max_files: int | None = None, available_now: bool = False,
                           interval: str = DEFAULT_INTERVAL, on_error: str = "raise") -> StreamingQuery:
    """Running exact watchlist counts; after each batch the counts are published under
    ``root/counts`` and the count snapshot under ``root/counts.txt`` is replaced."""
    posts = _posts(spark, source, max_files)
    counts = watchlist_counts_of(posts, tags, key=_key(posts))

    def sink(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            publish_snapshot(tag_count_lines(batch), f"{root}/counts.txt", batch_version(batch_id))
            _table_once(batch, f"{root}/counts", batch_id)

    return start_stream(counts, each_snapshot(sink, on_error), f"{root}/checkpoint", "complete", interval, available_now)


def watchlist_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running watchlist counts over the posts table read as a stream: ``tag, n``."""
    inputs = Inputs(spark, data_dir)
    root = new_run_dir(spark, "watchlist_counts_stream")
    run_until_caught_up(start_watchlist_counts(spark, table_path(data_dir, "posts"), inputs.watchlist, root, available_now=True))
    return order_by_count(read_latest_table(spark, f"{root}/counts"))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of a text snapshot, in order: ``batch_id, line_no, line``.

    All versions are read in one scan; each version is one file, whose lines keep their order
    within a task, and they are numbered per version.
    """
    versions = complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], "batch_id BIGINT, line_no INT, line STRING")
    text = spark.read.text([version_path(root, v) for v in versions])
    named = text.select(
        F.regexp_extract(F.input_file_name(), r"/v=([0-9]+)/", 1).cast("bigint").alias("batch_id"),
        F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line"),
    )
    w = Window.partitionBy("batch_id").orderBy("_i")
    return named.select("batch_id", F.row_number().over(w).cast("int").alias("line_no"), "line")


# Sentiment -------------------------------------------------------------------------------------

def _tag_peaks(spark: SparkSession, source: str | DataFrame, taxonomy: Taxonomy, model: SentimentModel,
               max_files: int | None) -> DataFrame:
    """Running per-tag peaks, floored at 0; row-local scoring feeds one streaming aggregation."""
    lines = all_lines(_posts(spark, source, max_files).select("text"))
    return peak_sentiment(scored_tag_lines(lines, taxonomy, model), "tag")


def start_topic_sentiment(spark: SparkSession, source: str | DataFrame, taxonomy: Taxonomy, model: SentimentModel,
                          root: str, max_files: int | None = None, available_now: bool = False,
                          with_summary: bool = True, interval: str = DEFAULT_INTERVAL, on_error: str = "raise") -> StreamingQuery:
    """Running per-tag peaks with topic labels; after each batch the labelled peaks are published
    under ``root/peaks`` with the snapshot ``root/peaks.txt``, and (with ``with_summary``) the
    topic summary under ``root/summary`` with the snapshot ``root/summary.txt``."""
    peaks = _tag_peaks(spark, source, taxonomy, model, max_files)
    order = taxonomy.topic_order()

    def sink(batch: DataFrame, batch_id: int) -> None:
        with held(label_topics(batch, taxonomy).select("topic", "tag", *SCORE_FIELDS)) as labelled:
            publish_snapshot(tag_sentiment_lines(labelled), f"{root}/peaks.txt", batch_version(batch_id))
            _table_once(labelled, f"{root}/peaks", batch_id)
            if with_summary:
                with held(topic_summary_of(labelled, taxonomy).join(F.broadcast(order), "topic", "left")) as summary:
                    lines = topic_summary_lines(summary, [F.col("topic_order").asc_nulls_last(), F.col("topic")])
                    publish_snapshot(lines, f"{root}/summary.txt", batch_version(batch_id))
                    _table_once(summary.drop("topic_order"), f"{root}/summary", batch_id)

    return start_stream(peaks, each_snapshot(sink, on_error), f"{root}/checkpoint", "complete", interval, available_now)


def topic_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running topic summary over the posts table read as a stream: ``topic, n_tags, pos, neg, neu``."""
    inputs = Inputs(spark, data_dir)
    root = new_run_dir(spark, "topic_sentiment_stream")
    q = start_topic_sentiment(spark, table_path(data_dir, "posts"), inputs.taxonomy, inputs.model, root, available_now=True)
    run_until_caught_up(q)
    summary = read_latest_table(spark, f"{root}/summary")
    return summary.join(F.broadcast(inputs.taxonomy.topic_order()), "topic", "left").orderBy(
        F.col("topic_order").asc_nulls_last(), "topic").drop("topic_order")


def tag_peaks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-tag peaks with topics over the posts table read as a stream, by tag then topic."""
    inputs = Inputs(spark, data_dir)
    root = new_run_dir(spark, "tag_peaks_stream")
    q = start_topic_sentiment(spark, table_path(data_dir, "posts"), inputs.taxonomy, inputs.model, root,
                              available_now=True, with_summary=False)
    run_until_caught_up(q)
    return read_latest_table(spark, f"{root}/peaks").orderBy("tag", "topic")


# Whole lines -----------------------------------------------------------------------------------

def start_line_counts(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Running counts of identical lines of distinct posts, in update mode: each batch appends
    only the lines whose count changed, with the batch id, under ``root/changes``."""
    posts = _posts(spark, source, max_files).select("post_id", "text").dropDuplicates(["post_id"])
    counts = count_lines(posts.select(F.explode(F.split("text", r"\r\n|\r|\n", -1)).alias("line")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/changes", batch_id)

    return start_stream(counts, each_snapshot(sink), f"{root}/checkpoint", "update", available_now=available_now)


def latest_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted count of each line; counts only grow, so it is the largest one."""
    changes = read_all_batches(spark, f"{root}/changes", LINE_CHANGES_SCHEMA)
    return changes.groupBy("line").agg(F.max_by("n", "batch_id").alias("n"))


def line_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running identical-line counts over the posts table read as a stream: ``line, n``."""
    root = new_run_dir(spark, "line_counts_stream")
    run_until_caught_up(start_line_counts(spark, table_path(data_dir, "posts"), root, available_now=True))
    return latest_line_counts(spark, root)


def start_distinct_scored_lines(spark: SparkSession, source: str, model: SentimentModel, root: str,
                                max_files: int | None = None, available_now: bool = False,
                                spread: bool = True) -> StreamingQuery:
    """Running peak scores per distinct line text (floored at 0); after each batch the scores are
    published under ``root/scores`` and the scored-lines snapshot ``root/scored.txt`` replaced."""
    lines = all_lines(_posts(spark, source, max_files, spread).select("text")).withColumnRenamed("line", "text")
    peaks = peak_sentiment(model.score(lines, line="text"), "text")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            publish_snapshot(scored_line_texts(batch), f"{root}/scored.txt", batch_version(batch_id), single_file=False)
            _table_once(batch, f"{root}/scores", batch_id)

    return start_stream(peaks, each_snapshot(sink), f"{root}/checkpoint", "complete", available_now=available_now)


def distinct_scored_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak scores per distinct line over the posts table read as a stream, by text."""
    inputs = Inputs(spark, data_dir)
    root = new_run_dir(spark, "distinct_scored_lines_stream")
    run_until_caught_up(start_distinct_scored_lines(spark, table_path(data_dir, "posts"), inputs.model, root, available_now=True))
    return read_latest_table(spark, f"{root}/scores").orderBy("text")


# Event-time windows ----------------------------------------------------------------------------

def start_windowed_trending(spark: SparkSession, source: str, root: str, window: str = "1 hour",
                            delay: str = "2 hours", max_files: int | None = None,
                            available_now: bool = False) -> StreamingQuery:
    """Top ten hashtags per event-time window of creation. The watermark trails the latest
    creation time seen by ``delay``; posts older than it are dropped as late, copies of a post
    are dropped while it is within the watermark, and each window is emitted once, complete, when
    the watermark passes its end. Results are appended under ``root/top``."""
    posts = _posts(spark, source, max_files).withWatermark("created_at", delay)
    posts = posts.dropDuplicatesWithinWatermark(["post_id"])
    tags = posts.select(F.window("created_at", window).alias("w"), F.explode(post_hashtags("text")).alias("tag"))
    counts = tags.groupBy("w", "tag").agg(F.count(F.lit(1)).alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")
        top = top_k_per_group(flat, ["window_start", "window_end"], TOP_K)
        write_batch_once(top, f"{root}/top", batch_id)

    return start_stream(counts, each_snapshot(sink), f"{root}/checkpoint", "append", available_now=available_now)


def windowed_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top hashtags per hour of creation over the posts table read as a stream, for the windows
    that the watermark has closed: ``window_start, window_end, rank, tag, n``."""
    root = new_run_dir(spark, "windowed_trending_stream")
    run_until_caught_up(start_windowed_trending(spark, table_path(data_dir, "posts"), root, available_now=True))
    return read_all_batches(spark, f"{root}/top", WINDOW_TOP_SCHEMA)


# The relay -------------------------------------------------------------------------------------

def start_ingest_feed(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Decode feed messages as they land, drop replayed msg_ids, and per batch append the lines of
    messages that pass the top-hashtags feed filter under ``root/lines``, quarantine skipped
    messages with their reason under ``root/quarantine`` and record the batch's skipped counts by
    reason under ``root/reject_counts``."""
    messages = read_parquet_stream(spark, source, FEED_SCHEMA, max_files)
    parsed = parse_messages(messages, keep=("msg_id", "received_at", "value")).dropDuplicates(["msg_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            kept = batch.where(F.col("reason").isNull() & trending_filter())
            write_batch_once(feed_lines(kept), f"{root}/lines", batch_id)
            rejected = batch.where(F.col("reason").isNotNull())
            write_batch_once(rejected.select("msg_id", "received_at", "reason", "value"), f"{root}/quarantine", batch_id)
            counts = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            write_batch_once(counts, f"{root}/reject_counts", batch_id)
            # at most one row per reason: the batch's report
            report = ", ".join(f"{r.reason} {r.n}" for r in counts.orderBy("reason").collect()) or "none"
            print(f"Feed batch {batch_id}: skipped {report}")

    return start_stream(parsed, each_snapshot(sink), f"{root}/checkpoint", "append", available_now=available_now)


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relay as a stream over the feed table: every written line, ``msg_id, line_no, line``."""
    root = new_run_dir(spark, "ingest_feed_stream")
    run_until_caught_up(start_ingest_feed(spark, table_path(data_dir, "feed_messages"), root, available_now=True))
    return read_all_batches(spark, f"{root}/lines", FEED_LINES_SCHEMA)
