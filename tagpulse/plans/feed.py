"""Jobs over raw feed messages: decoding, the relay's filters, and the three analytics jobs end
to end from the feed.

The feed filters of the three jobs:

* top hashtags: language 'en', and the text mentions '#' (ignoring case) or the point lies in the
  box west -130, south -20, east 100, north 50, edges included;
* watchlist counts: language 'en' and the text mentions a watchlist tag, ignoring case;
* topic sentiment: language 'en' and the text mentions a taxonomy tag, ignoring case.

Nulls never pass a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.filters import FEED_BOX, FEED_LANGUAGES, FEED_TERMS, in_box, in_languages, mentions_any
from tagpulse.operators.lines import split_lines
from tagpulse.plans.common import Inputs, Run
from tagpulse.plans.hashtags import show_leaderboard, top_hashtags
from tagpulse.plans.sentiment import publish_sentiment, tag_peaks_of
from tagpulse.plans.watchlist import publish_counts, watchlist_counts_of
from tagpulse.config import new_run_dir
from tagpulse.sinks.versioned import latest_version, publish_table, read_latest_table, time_version
from tagpulse.sources.feed import parse_messages, unique_messages

FEED_KEY = "msg_id"


def trending_filter() -> Column:
    return in_languages("lang", FEED_LANGUAGES) & (
        mentions_any("text", FEED_TERMS) | in_box("lon", "lat", *FEED_BOX)
    )


def tracked_filter(tags: list[str] | tuple[str, ...]) -> Column:
    return in_languages("lang", FEED_LANGUAGES) & mentions_any("text", tags)


def decode_feed(run: Run, messages: DataFrame) -> DataFrame:
    """Decode every message once, quarantine the skipped ones with their reason and raw value,
    write the counts of skipped messages by reason, and return the kept posts."""
    parsed = unique_messages(parse_messages(messages, keep=("msg_id", "received_at", "value")))
    parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    saved = run.table(parsed, "decoded")
    rejected = saved.where(F.col("reason").isNotNull())
    run.table(rejected.select("msg_id", "received_at", "reason", "value"), "quarantine")
    run.table(rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n")), "reject_counts")
    return saved.where(F.col("reason").isNull()).select(
        "msg_id", "post_id", "created_at", "user_id", "lang", "lon", "lat", "text"
    )


def feed_lines(posts: DataFrame) -> DataFrame:
    """One row per line of each message's text: ``msg_id, line_no, line``."""
    return split_lines(posts, key=FEED_KEY)


def extend_archive(spark: SparkSession, root: str, messages: DataFrame) -> DataFrame:
    """Add feed messages to the archive of posts under ``root``, and return the posts it then holds.

    The archive keeps one row per ``post_id``: the kept message with the greatest ``msg_id``, with its whole
    text. A deleted post keeps its id alone, so that it stays out even when its message arrives after the
    notice. One shuffle on ``post_id`` merges old and new rows, whatever their order. Each call publishes a
    new version of the table ``posts``, and puts the skipped messages in one of ``quarantine``.
    """
    version = time_version()
    parsed = parse_messages(messages, keep=("msg_id", "received_at", "value"), for_archive=True)
    skipped = F.col("reason").isNotNull()
    path = publish_table(parsed.withColumn("value", F.when(skipped, F.col("value"))), f"{root}/decoded", version)
    decoded = spark.read.parquet(path)
    publish_table(unique_messages(decoded.where(skipped).select("msg_id", "received_at", "reason", "value")), f"{root}/quarantine", version)

    post = F.struct("msg_id", "created_at", "user_id", "lang", "lon", "lat", "text")
    entries = decoded.where(~skipped & F.col("post_id").isNotNull()).select("post_id", post.alias("post"), F.lit(False).alias("deleted"))
    notices = decoded.where(F.col("deleted_id").isNotNull()).select(
        F.col("deleted_id").alias("post_id"), F.lit(None).cast(entries.schema["post"].dataType).alias("post"), F.lit(True).alias("deleted"))
    entries = entries.unionByName(notices)
    if latest_version(spark, f"{root}/posts") is not None:
        entries = entries.unionByName(read_latest_table(spark, f"{root}/posts"))
    merged = entries.groupBy("post_id").agg(F.max_by("post", "post.msg_id").alias("post"), F.bool_or("deleted").alias("deleted"))
    merged = merged.withColumn("post", F.when(~F.col("deleted"), F.col("post")))
    publish_table(merged, f"{root}/posts", version)
    return read_archive(spark, root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The posts of an archive that their authors have not deleted."""
    return read_latest_table(spark, f"{root}/posts").where(~F.col("deleted")).select("post_id", "post.*")


# Jobs ------------------------------------------------------------------------------------------

def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages decoded into posts with a fixed schema, one row per msg_id; skipped
    messages are quarantined and counted by reason."""
    return decode_feed(Run(spark, "decode_posts"), Inputs(spark, data_dir).feed())


def feed_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped feed messages by reason: ``reason, n`` (distinct msg_id)."""
    from tagpulse.sources.feed import reject_counts

    return reject_counts(Inputs(spark, data_dir).feed())


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new archive of the feed's posts, each once, with its whole text and without deleted posts:
    ``post_id, msg_id, created_at, user_id, lang, lon, lat, text``."""
    return extend_archive(spark, new_run_dir(spark, "post_archive"), Inputs(spark, data_dir).feed())


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relay as a batch job: decoded messages that pass the top-hashtags feed filter, one row
    per text line, written as the run's lines table."""
    run = Run(spark, "ingest_feed")
    posts = decode_feed(run, Inputs(spark, data_dir).feed()).where(trending_filter())
    return run.table(feed_lines(posts), "lines")


def trending_hashtags_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtags end to end from the feed, printed as a leaderboard."""
    run = Run(spark, "trending_hashtags_from_feed")
    posts = decode_feed(run, Inputs(spark, data_dir).feed()).where(trending_filter())
    return show_leaderboard(top_hashtags(posts, key=FEED_KEY))


def watchlist_counts_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist counts end to end from the feed; replaces the count snapshot."""
    inputs = Inputs(spark, data_dir)
    run = Run(spark, "watchlist_counts_from_feed")
    posts = decode_feed(run, inputs.feed()).where(tracked_filter(inputs.watchlist))
    return publish_counts(run, watchlist_counts_of(posts, inputs.watchlist, key=FEED_KEY))


def topic_sentiment_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic sentiment end to end from the feed; replaces the peak snapshot and the summary."""
    inputs = Inputs(spark, data_dir)
    run = Run(spark, "topic_sentiment_from_feed")
    taxonomy = inputs.taxonomy
    posts = decode_feed(run, inputs.feed()).where(tracked_filter(taxonomy.candidates))
    lines = posts.select(F.explode(F.split("text", r"\r\n|\r|\n", -1)).alias("line"))
    _, summary = publish_sentiment(run, tag_peaks_of(lines, taxonomy, inputs.model), taxonomy)
    return summary
