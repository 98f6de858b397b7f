"""Reports kept current from a stream: all three reports of plain lines, and topic sentiment by day.

The line reports share one query, so that each line is read once and one checkpoint covers them all. They
are published together, as one table version for each micro-batch.

Topic sentiment by day lets go of old days. The peaks of the days that can still change travel from batch to
batch in a small table, so neither they nor the work of a batch grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.config import new_run_dir
from tagpulse.functions.sentiment import SCORE_FIELDS, SentimentModel
from tagpulse.functions.text import token_array
from tagpulse.operators.aggregates import merge_peaks, peak_sentiment, topic_means
from tagpulse.operators.ranking import top_k
from tagpulse.operators.tagging import Taxonomy, label_topics, winning_tag
from tagpulse.plans.common import Inputs
from tagpulse.plans.hashtags import TOP_K, post_hashtags, utc_day
from tagpulse.plans.sentiment import all_lines, scored_tag_lines
from tagpulse.sinks.versioned import batch_version, publish_table, version_path
from tagpulse.sources.tables import POSTS_SCHEMA, table_path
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

TRENDING, WATCHLIST, TOPICS = "trending", "watchlist", "topics"
DAY_MICROS = 86_400_000_000
DAY_TOPICS_SCHEMA = "day DATE, topic STRING, n_tags BIGINT, pos DOUBLE, neg DOUBLE, neu DOUBLE, batch_id BIGINT"


def line_entries(lines: DataFrame, tags: list[str], taxonomy: Taxonomy, model: SentimentModel) -> DataFrame:
    """What each line adds to the reports: ``report, name`` and the line's scores.

    ``name`` is a hashtag, a watchlist tag or the line's taxonomy tag. Only lines with a taxonomy tag are scored.
    """
    def named(report: str, names: Column) -> Column:
        return F.transform(names, lambda name: F.struct(F.lit(report).alias("report"), name.alias("name")))

    tagged = lines.select("line", winning_tag("line", taxonomy.candidates).alias("tag"))
    tagged = tagged.withColumn("scored_text", F.when(F.col("tag").isNotNull(), F.col("line")))
    entries = F.concat(
        named(TRENDING, post_hashtags("line")),
        named(WATCHLIST, F.filter(token_array("line"), lambda token: token.isin(tags))),
        named(TOPICS, F.array_compact(F.array("tag"))),
    )
    return model.score(tagged, line="scored_text").select(F.explode(entries).alias("e"), *SCORE_FIELDS).select("e.*", *SCORE_FIELDS)


def report_rows(totals: DataFrame, tags: list[str], taxonomy: Taxonomy) -> DataFrame:
    """The three reports from the running totals: ``report, rank, name, n, pos, neg, neu``."""
    def counted(report: str, k: int) -> DataFrame:
        ranked = top_k(totals.where(F.col("report") == report), k, key="name")
        return ranked.select(F.lit(report).alias("report"), "rank", "name", "n", *[F.lit(None).cast("double").alias(c) for c in ("pos", "neg", "neu")])

    peaks = totals.where(F.col("report") == TOPICS).select(F.col("name").alias("tag"), *SCORE_FIELDS)
    means = topic_means(label_topics(peaks, taxonomy)).join(F.broadcast(taxonomy.topic_order()), "topic")
    rank = F.row_number().over(Window.orderBy("topic_order", "topic")).cast("int")  # one row per topic
    topics = means.select(F.lit(TOPICS).alias("report"), rank.alias("rank"), F.col("topic").alias("name"), F.col("n_tags").alias("n"), "pos", "neg", "neu")
    return counted(TRENDING, TOP_K).unionByName(counted(WATCHLIST, max(len(tags), 1))).unionByName(topics)


def start_line_reports(lines: DataFrame, tags: list[str], taxonomy: Taxonomy, model: SentimentModel, root: str,
                       interval: str = DEFAULT_INTERVAL, on_error: str = "raise", available_now: bool = False) -> StreamingQuery:
    """Keep top hashtags, watchlist counts and topic sentiment current from a stream with a column ``line``.

    After each micro-batch all three are replaced under ``root/reports``. With ``on_error="log"`` a failed
    publication is logged, and the next batch publishes complete reports again.
    """
    peaks = [F.greatest(F.max(f), F.lit(0.0)).alias(f) for f in SCORE_FIELDS]
    totals = line_entries(lines, tags, taxonomy, model).groupBy("report", "name").agg(F.count(F.lit(1)).alias("n"), *peaks)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            publish_table(report_rows(batch, tags, taxonomy), f"{root}/reports", batch_version(batch_id))

    return start_stream(totals, each_snapshot(sink, on_error), f"{root}/checkpoint", "complete", interval, available_now)


def start_topic_sentiment_by_day(spark: SparkSession, source: str, taxonomy: Taxonomy, model: SentimentModel, root: str,
                                 grace_days: int = 3, max_files: int | None = None, interval: str = DEFAULT_INTERVAL,
                                 available_now: bool = False) -> StreamingQuery:
    """Running topic sentiment per UTC day of creation, over posts that come in order of ``received_at``.

    A post received ``grace_days`` or more after the end of its day is late and doesn't count. That depends on
    the post alone, so batches may be cut anywhere. A day whose grace has passed leaves ``root/peaks``; its
    rows stay under ``root/days``. Posts dated in the future count, and close no other day.
    """
    posts = read_parquet_stream(spark, source, POSTS_SCHEMA, max_files).select(utc_day("created_at").alias("day"), "received_at", "text")
    closes = (F.unix_date("day") + F.lit(1 + grace_days)).cast("bigint") * F.lit(DAY_MICROS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        now = batch.select(F.max(F.unix_micros("received_at"))).first()[0] or 0
        lines = all_lines(batch.where(F.unix_micros("received_at") < closes), keep=("day",))
        peaks = peak_sentiment(scored_tag_lines(lines, taxonomy, model), ["day", "tag"])
        if batch_id:  # a batch starts only after the one before has been published
            before = spark.read.parquet(version_path(f"{root}/peaks", batch_version(batch_id - 1)))
            peaks = merge_peaks(before.where("open"), peaks, key=["day", "tag"])
        path = publish_table(peaks.withColumn("open", closes > F.lit(now)), f"{root}/peaks", batch_version(batch_id))
        means = topic_means(label_topics(spark.read.parquet(path), taxonomy), by=("day",))
        write_batch_once(means.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/days", batch_id)

    return start_stream(posts, each_snapshot(sink), f"{root}/checkpoint", "append", interval, available_now)


def latest_day_topics(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of each day and topic: ``day, topic, n_tags, pos, neg, neu``."""
    rows = read_all_batches(spark, f"{root}/days", DAY_TOPICS_SCHEMA)
    latest = F.max_by(F.struct("n_tags", "pos", "neg", "neu"), "batch_id")
    return rows.groupBy("day", "topic").agg(latest.alias("r")).select("day", "topic", "r.*")


def topic_sentiment_by_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic sentiment per day over the posts table read as a stream: ``day, topic, n_tags, pos, neg, neu``."""
    inputs = Inputs(spark, data_dir)
    root = new_run_dir(spark, "topic_sentiment_by_day_stream")
    run_until_caught_up(start_topic_sentiment_by_day(
        spark, table_path(data_dir, "posts"), inputs.taxonomy, inputs.model, root, available_now=True))
    return latest_day_topics(spark, root)
