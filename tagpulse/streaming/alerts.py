"""Alerts while a hashtag is suddenly used far more than usual.

Posts come in order of ``received_at``. An hour is open until ten minutes after its end, and posts received later
don't count for it. That depends on the post alone, so batches may be cut anywhere. Each batch judges all open
hours again, so an alert is out with the first batch that justifies it, and is withdrawn if later posts refute it.

What a batch needs to know of earlier ones is one small table, published with each batch: counts of the hours that
open hours are compared with, the ids of posts in open hours, and the time up to which posts were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.config import new_run_dir
from tagpulse.plans.hashtags import post_hashtags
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

HOUR_MICROS = 3_600_000_000
GRACE_MICROS = 600_000_000
USUAL_HOURS = 24

TAG, POST, CLOCK = "tag", "post", "clock"
# Hours are counted from 1970. ``before`` is a tag's count over the hours it is compared with. The clock's row has the
# earliest hour with a post and, as ``n``, the latest received_at.
STATE_SCHEMA = "kind STRING, hour BIGINT, tag STRING, n BIGINT, before BIGINT, alert BOOLEAN, post_id BIGINT"
EVENTS_SCHEMA = "event STRING, hour BIGINT, tag STRING, n BIGINT, before BIGINT, batch_id BIGINT"
RAISED, CHANGED, WITHDRAWN = "raised", "changed", "withdrawn"


def _closes(hour: Column) -> Column:
    return (hour + 1) * F.lit(HOUR_MICROS) + F.lit(GRACE_MICROS)


def _state_rows(df: DataFrame, kind: str) -> DataFrame:
    """``df`` with all columns of the state, missing ones null."""
    fields = [c.split() for c in STATE_SCHEMA.split(", ")]
    given = {"kind": F.lit(kind)} | {c: F.col(c) for c in df.columns}
    return df.select(*[given.get(name, F.lit(None)).cast(kind_of).alias(name) for name, kind_of in fields])


def alert_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two sets of alerts ``hour, tag, n, before``: ``event, hour, tag, n, before``."""
    old = before.select("hour", "tag", F.struct("n", "before").alias("old"))
    new = after.select("hour", "tag", F.struct("n", "before").alias("new"))
    event = F.when(F.col("old").isNull(), RAISED).when(F.col("new").isNull(), WITHDRAWN).when(F.col("old") != F.col("new"), CHANGED)
    both = old.join(new, ["hour", "tag"], "full_outer").withColumn("event", event).where("event IS NOT NULL")
    return both.select("event", "hour", "tag", F.coalesce("new", "old").alias("r")).select("event", "hour", "tag", "r.*")


def start_hashtag_alerts(spark: SparkSession, source: str, root: str, least: int = 10, times: int = 3, max_files: int | None = None,
                         interval: str = DEFAULT_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Alert on hashtags used at least ``least`` times in an hour and ``times`` times as often as in the mean of the
    24 hours before. The first 24 hours of the stream have no alerts.

    Each batch adds to ``root/alerts`` the alerts that it raises, changes or withdraws.
    """
    hour = F.floor(F.unix_micros("created_at") / F.lit(HOUR_MICROS))
    posts = read_parquet_stream(spark, source, POSTS_SCHEMA, max_files)
    posts = posts.select("post_id", F.unix_micros("received_at").alias("at"), hour.alias("hour"), post_hashtags(F.coalesce("text", F.lit(""))).alias("tags"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A batch starts only after the one before has been published.
        state = spark.read.parquet(version_path(f"{root}/state", batch_version(batch_id - 1))) if batch_id else spark.createDataFrame([], STATE_SCHEMA)
        clock = state.where(F.col("kind") == CLOCK).first()
        read_to = clock.n if clock else -(1 << 62)
        still_open = _closes(F.col("hour")) > F.lit(read_to)
        counted = (F.col("at") < _closes(F.col("hour"))) & still_open
        seen = state.where(F.col("kind") == POST).select("post_id")
        with held(batch.distinct()) as rows:
            now = max(read_to, rows.agg(F.max("at")).first()[0] or read_to)
            fresh = rows.where(counted).join(seen, "post_id", "left_anti")
            first = min((h for h in (clock and clock.hour, fresh.agg(F.min("hour")).first()[0]) if h is not None), default=None)

            uses = fresh.select("hour", F.explode("tags").alias("tag"), F.lit(1).cast("bigint").alias("n"))
            counts = uses.unionByName(state.where(F.col("kind") == TAG).select("hour", "tag", "n")).groupBy("hour", "tag").agg(F.sum("n").alias("n"))
            day_before = Window.partitionBy("tag").orderBy("hour").rangeBetween(-USUAL_HOURS, -1)
            unusual = (F.col("n") >= least) & (F.col("n") * USUAL_HOURS >= F.col("before") * times)
            alert = unusual & still_open & (F.col("hour") >= F.lit(first) + USUAL_HOURS)
            judged = counts.withColumn("before", F.coalesce(F.sum("n").over(day_before), F.lit(0))).withColumn("alert", F.coalesce(alert, F.lit(False)))

            needed = _closes(F.col("hour") + USUAL_HOURS) > F.lit(now)
            ids = fresh.select("post_id", "hour").unionByName(state.where(F.col("kind") == POST).select("post_id", "hour"))
            clock_row = spark.createDataFrame([(first, now)], "hour BIGINT, n BIGINT")
            after = _state_rows(judged.where(needed | F.col("alert")), TAG).unionByName(_state_rows(ids.where(_closes(F.col("hour")) > F.lit(now)), POST))
            path = publish_table(after.unionByName(_state_rows(clock_row, CLOCK)), f"{root}/state", batch_version(batch_id))
        events = alert_events(state.where(F.col("alert") & still_open), spark.read.parquet(path).where("alert"))
        write_batch_once(events.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/alerts", batch_id)

    return start_stream(posts, each_snapshot(sink), f"{root}/checkpoint", "append", interval, available_now)


def standing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that no later post refuted: ``hour, tag, n, usual``."""
    latest = F.max_by(F.struct("event", "n", "before"), "batch_id")
    rows = read_all_batches(spark, f"{root}/alerts", EVENTS_SCHEMA).groupBy("hour", "tag").agg(latest.alias("r")).where(F.col("r.event") != WITHDRAWN)
    return rows.select(F.timestamp_micros(F.col("hour") * F.lit(HOUR_MICROS)).alias("hour"), "tag", "r.n", (F.col("r.before") / USUAL_HOURS).alias("usual"))


def hashtag_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over the posts table read as a stream: ``hour, tag, n, usual``."""
    root = new_run_dir(spark, "hashtag_alerts_stream")
    run_until_caught_up(start_hashtag_alerts(spark, table_path(data_dir, "posts"), root, available_now=True))
    return standing_alerts(spark, root)
