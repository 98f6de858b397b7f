"""Daily reports that each night's feed messages bring up to date.

A load first extends the archive of posts, then finds the days whose posts differ between the archive that the
reports were made from and the new one, and reports those days again. Late, replaced and deleted posts so correct
earlier days. The reports carry the version of their archive, and nothing is counted onto earlier results. So a load that
failed anywhere can be repeated, or left to the next one.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.config import new_run_dir
from tagpulse.functions.sentiment import SentimentModel
from tagpulse.operators.aggregates import topic_means
from tagpulse.operators.ranking import top_k_per_group
from tagpulse.operators.tagging import Taxonomy
from tagpulse.plans.common import Inputs
from tagpulse.plans.feed import extend_archive
from tagpulse.plans.hashtags import TOP_K, hashtag_counts, utc_day
from tagpulse.plans.sentiment import all_lines, tag_peaks_of
from tagpulse.plans.watchlist import watchlist_counts_of
from tagpulse.sinks.versioned import latest_version, publish_table, version_path

MEANS = ("pos", "neg", "neu")


def daily_reports(posts: DataFrame, tags: list[str], taxonomy: Taxonomy, model: SentimentModel) -> DataFrame:
    """Top hashtags, watchlist counts and topic sentiment of each day, from posts with a column ``day`` and no repeats:
    ``day, report, rank, name, n, pos, neg, neu``."""
    def counted(report: str, counts: DataFrame, k: int) -> DataFrame:
        ranked = top_k_per_group(counts, ["day"], k)
        return ranked.select("day", F.lit(report).alias("report"), "rank", F.col("tag").alias("name"), "n", *[F.lit(None).cast("double").alias(c) for c in MEANS])

    means = topic_means(tag_peaks_of(all_lines(posts, keep=("day",)), taxonomy, model, by=("day",)), by=("day",))
    order = Window.partitionBy("day").orderBy("topic_order", "topic")
    topics = means.join(F.broadcast(taxonomy.topic_order()), "topic").select(
        "day", F.lit("topics").alias("report"), F.row_number().over(order).cast("int").alias("rank"), F.col("topic").alias("name"), F.col("n_tags").alias("n"), *MEANS)
    trending = counted("trending", hashtag_counts(posts, by=("day",), key=None), TOP_K)
    watched = counted("watchlist", watchlist_counts_of(posts, tags, by=("day",), key=None), max(len(tags), 1))
    return trending.unionByName(watched).unionByName(topics)


def _archive(spark: SparkSession, root: str, version: str) -> DataFrame:
    posts = spark.read.parquet(version_path(f"{root}/posts", version)).where(~F.col("deleted") & F.col("post.created_at").isNotNull())
    return posts.withColumn("day", utc_day("post.created_at"))


def load_messages(spark: SparkSession, root: str, messages: DataFrame, tags: list[str], taxonomy: Taxonomy, model: SentimentModel) -> DataFrame:
    """Add feed messages to the archive under ``root`` and return the corrected reports.

    Messages that hold no post are put in ``root/quarantine`` with the reason. A message may be loaded again.
    """
    reported = latest_version(spark, f"{root}/reports")
    extend_archive(spark, root, messages)
    version = latest_version(spark, f"{root}/posts")
    posts = _archive(spark, root, version)
    if reported is None:
        reports = daily_reports(posts.select("day", "post.text"), tags, taxonomy, model)
    else:
        # A post's message decides its whole row, so rows found in one archive only show what changed.
        entries = posts.select("post_id", "post.msg_id", "day").unionAll(_archive(spark, root, reported).select("post_id", "post.msg_id", "day"))
        changed = entries.groupBy("post_id", "msg_id", "day").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("day").distinct()
        days = spark.read.parquet(publish_table(changed, f"{root}/changed_days", version))
        kept = spark.read.parquet(version_path(f"{root}/reports", reported)).join(days, "day", "left_anti")
        reports = kept.unionByName(daily_reports(posts.join(days, "day", "left_semi").select("day", "post.text"), tags, taxonomy, model))
    return spark.read.parquet(publish_table(reports, f"{root}/reports", version))


def nightly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reports after all nightly loads of the feed, one for each UTC date of arrival:
    ``day, report, rank, name, n, pos, neg, neu``."""
    inputs, root = Inputs(spark, data_dir), new_run_dir(spark, "nightly_report")
    received = F.col("received_at")
    begins = [datetime.combine(r.night, time(), timezone.utc) for r in inputs.feed().select(utc_day(received).alias("night")).distinct().collect()]
    loads = [inputs.feed().where((received >= F.lit(t)) & (received < F.lit(t + timedelta(days=1)))) for t in sorted(begins)]
    for landed in loads or [inputs.feed()]:
        reports = load_messages(spark, root, landed, inputs.watchlist, inputs.taxonomy, inputs.model)
    return reports
