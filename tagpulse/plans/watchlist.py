"""Watchlist jobs: exact counts of tracked tags, their token filters and their snapshots.

A token counts for a tag only if it equals the tag exactly, code point for code point, so
'#GLBFinals', '#glb' and '#Otters,' count for nothing. The watchlist is a small fixed table; its
tags become an ``IN`` set inside the plan, and each post is reduced to its tracked tokens before
the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import col_of
from tagpulse.operators.aggregates import count_tags
from tagpulse.operators.filters import contains_any, mentions_any
from tagpulse.operators.ranking import order_by_count
from tagpulse.plans.common import Inputs, Run
from tagpulse.plans.hashtags import LINE_OR_SPACE, POST_TOKENS_SQL, distinct_arrays, post_tokens, utc_day
from tagpulse.sinks.snapshots import count_line, tag_count_lines
from tagpulse.sources.snapshots import latest_file, read_tag_counts


def post_tracked_tokens(text: Column | str, tags: list[str]) -> Column:
    """The tokens of a text that equal a tracked tag, in order, repeats kept."""
    return F.filter(F.split(col_of(text), LINE_OR_SPACE, -1), lambda t: t.isin(tags))


def watchlist_counts_of(posts: DataFrame, tags: list[str], by: tuple[str, ...] = (), key: str | None = "post_id") -> DataFrame:
    """Occurrences of each tracked tag in the distinct posts: ``*by, tag, n``; unseen tags have
    no row and a tag listed twice gives one row. Without a ``key`` all rows count."""
    posts = posts.where(contains_any("text", tags))
    per_post = distinct_arrays(posts, post_tracked_tokens("text", tags), by, key)
    tokens = per_post.select(*by, F.explode_outer("_tags").alias("tag")).where(F.col("tag").isNotNull())
    return count_tags(tokens, key="tag", by=by)


def merge_counts(base: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: per tag, base n plus new n, a missing side counting 0."""
    b = base.groupBy("tag").agg(F.sum("n").alias("_b"))
    joined = b.join(new.select("tag", F.col("n").alias("_n")), "tag", "full_outer")
    total = F.try_add(F.coalesce(F.col("_b"), F.lit(0)).cast("bigint"), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
    return joined.select("tag", total.alias("n"))


def publish_counts(run: Run, counts: DataFrame) -> DataFrame:
    """Write the counts, replace the count snapshot from them, and return them ordered."""
    saved = run.table(counts, "counts")
    run.snapshot(tag_count_lines(saved), "counts.txt")
    return order_by_count(saved)


# Jobs ------------------------------------------------------------------------------------------

def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts of the watchlist tags, most frequent first; replaces the count snapshot."""
    inputs = Inputs(spark, data_dir)
    counts = watchlist_counts_of(inputs.distinct_posts(), inputs.watchlist, key=None)
    return publish_counts(Run(spark, "watchlist_counts"), counts)


def tag_count_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '<tag> <n>' lines of the watchlist count snapshot: ``line_no, line``."""
    inputs = Inputs(spark, data_dir)
    run = Run(spark, "tag_count_lines")
    saved = run.table(watchlist_counts_of(inputs.distinct_posts(), inputs.watchlist, key=None), "counts")
    lines = run.table(tag_count_lines(saved), "lines")
    run.snapshot(lines, "counts.txt")
    return lines


def watchlist_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily counts of the watchlist tags: ``day, tag, n``."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.distinct_posts().withColumn("day", utc_day("created_at"))
    return watchlist_counts_of(posts, inputs.watchlist, by=("day",), key=None)


def tracked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens equal to a watchlist tag: ``post_id, line_no, token_no, tag``."""
    inputs = Inputs(spark, data_dir)
    tags = inputs.watchlist
    tokens = post_tokens(inputs.posts().where(contains_any("text", tags)))
    return tokens.where(F.col("token").isin(tags)).withColumnRenamed("token", "tag")


def tokens_containing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens holding a watchlist tag as a case-sensitive substring."""
    inputs = Inputs(spark, data_dir)
    tags = inputs.watchlist
    return post_tokens(inputs.posts().where(contains_any("text", tags))).where(contains_any("token", tags))


def posts_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts mentioning a watchlist tag, ignoring case: ``post_id``."""
    inputs = Inputs(spark, data_dir)
    return inputs.posts().where(mentions_any("text", inputs.watchlist)).select("post_id").distinct()


def merge_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the watchlist counts of the posts into the latest saved count snapshot.

    Base rows with no parsable count drop, a repeated base tag sums its rows, and base tags
    outside the watchlist are kept. Replaces the snapshot with the merged counts.
    """
    inputs = Inputs(spark, data_dir)
    base = read_tag_counts(latest_file(inputs.snapshot_lines("counts.txt"))).where(F.col("n").isNotNull())
    new = watchlist_counts_of(inputs.distinct_posts(), inputs.watchlist, key=None)
    run = Run(spark, "merge_tag_counts")
    saved = run.table(merge_counts(base, new), "counts")
    # base tags outside the watchlist are kept, so the snapshot has no fixed bound
    order = [F.col("n").desc(), F.col("tag").asc()]
    run.ordered_snapshot(saved.select("n", "tag", count_line("tag", "n").alias("_out")), "counts.txt", order, line="_out")
    return order_by_count(saved)


# The same results stated in SQL (DuckDB, over views named after the tables) ------------------

WATCHLIST_COUNTS_SQL = f"""
SELECT token AS tag, COUNT(*) AS n FROM ({POST_TOKENS_SQL})
WHERE token IN (SELECT tag FROM watchlist) GROUP BY token
"""

TAG_COUNT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS line_no, tag || ' ' || CAST(n AS VARCHAR) AS line
FROM ({WATCHLIST_COUNTS_SQL})
"""

TRACKED_TOKENS_SQL = f"""
SELECT post_id, line_no, token_no, token AS tag FROM ({POST_TOKENS_SQL})
WHERE token IN (SELECT tag FROM watchlist)
"""

TOKENS_CONTAINING_TAGS_SQL = f"""
SELECT * FROM ({POST_TOKENS_SQL}) t WHERE EXISTS (SELECT 1 FROM watchlist w WHERE contains(t.token, w.tag))
"""

POSTS_WITH_TERMS_SQL = """
SELECT DISTINCT post_id FROM posts p
WHERE text IS NOT NULL AND EXISTS (SELECT 1 FROM watchlist w WHERE contains(lower(p.text), lower(trim(w.tag))))
"""

MERGED_TAG_COUNTS_SQL = rf"""
WITH f AS (SELECT run_id, line_no, regexp_split_to_array(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS fl
           FROM snapshot_lines WHERE suffix(path, 'counts.txt')),
b AS (SELECT fl[1] AS tag, CASE WHEN regexp_full_match(fl[2], '[+-]?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS n
      FROM f WHERE len(fl) >= 2 AND fl[1] <> '' AND run_id = (SELECT max(run_id) FROM f)),
base AS (SELECT tag, SUM(n) AS n FROM b WHERE n IS NOT NULL GROUP BY tag),
new AS ({WATCHLIST_COUNTS_SQL})
SELECT COALESCE(base.tag, new.tag) AS tag, CAST(COALESCE(base.n, 0) + COALESCE(new.n, 0) AS BIGINT) AS n
FROM base FULL OUTER JOIN new ON base.tag = new.tag
"""
