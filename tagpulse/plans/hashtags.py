"""Hashtag jobs: counts, the top-ten leaderboard and its breakdowns.

A post's text is cut into lines at CRLF, CR or LF, and lines into tokens at single spaces. A
hashtag is any token holding '#', compared exactly: case, punctuation and Unicode stay as
written, and every occurrence counts. Posts repeating a post_id count once.

Counts over the archive leave repeated deliveries out while they scan (``tagpulse.sources.repeats``), so no post is
shuffled: counts are combined per task before the shuffle on the tag. Elsewhere each post is first reduced to the
array of its hashtags, and only those arrays go through the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import col_of
from tagpulse.operators.aggregates import count_tags
from tagpulse.operators.filters import FEED_BOX, in_box, is_hashtag
from tagpulse.operators.lines import split_lines, tokenize
from tagpulse.operators.ranking import top_k, top_k_per_group
from tagpulse.operators.sketches import approx_top_k, distinct_estimate
from tagpulse.plans.common import Inputs, Run
from tagpulse.sinks.snapshots import leaderboard_lines, print_lines
from tagpulse.sources.tables import one_row_per_key, unique_posts

# Tokens of all lines at once: a line break or a single space ends a token.
LINE_OR_SPACE = r"\r\n|\r|\n| "
TOP_K = 10


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / hour) * hour)


def post_hashtags(text: Column | str) -> Column:
    """The hashtags of a text, in order, repeats kept."""
    return F.filter(F.split(col_of(text), LINE_OR_SPACE, -1), is_hashtag)


def distinct_arrays(posts: DataFrame, tags: Column, keep: tuple[str, ...], key: str | None) -> DataFrame:
    """The array ``tags`` of each distinct post, as ``_tags``, with the columns ``keep``."""
    if key is None:
        return posts.select(*keep, tags.alias("_tags"))
    return one_row_per_key(posts.select(key, *keep, tags.alias("_tags")), key)


def hashtag_occurrences(posts: DataFrame, keep: tuple[str, ...] = (), key: str | None = "post_id", text: str = "text") -> DataFrame:
    """One row per hashtag occurrence in the distinct posts: ``*keep, tag``.

    ``keep`` may hold expressions' names computed on ``posts`` beforehand (a day, a language).
    Rows of a source without keys, such as plain lines, all count: ``key`` is then None.
    """
    posts = posts.where(F.col(text).contains("#"))
    per_post = distinct_arrays(posts, post_hashtags(text), keep, key)
    # explode_outer: a plain explode makes Spark infer a size filter on the array, which it would
    # push below the de-duplication and so compute the array a second time.
    return per_post.select(*keep, F.explode_outer("_tags").alias("tag")).where(F.col("tag").isNotNull())


def hashtag_counts(posts: DataFrame, by: tuple[str, ...] = (), key: str | None = "post_id") -> DataFrame:
    """Occurrences of every hashtag: ``*by, tag, n``."""
    return count_tags(hashtag_occurrences(posts, by, key), key="tag", by=by)


def top_hashtags(posts: DataFrame, k: int = TOP_K, key: str | None = "post_id") -> DataFrame:
    """The k most used hashtags, ties by tag: ``rank, tag, n``."""
    return top_k(hashtag_counts(posts, key=key), k)


def show_leaderboard(top: DataFrame, header: str = "Top hashtags") -> DataFrame:
    """Print the leaderboard of a bounded top-k and return the ranked rows.

    The top-k is computed once: its few rows are taken to the driver, printed and handed back.
    """
    spark = top.sparkSession
    rows = top.collect()
    ranked = spark.createDataFrame(rows, top.schema)
    print_lines(leaderboard_lines(ranked), header)
    return ranked


def post_tokens(posts: DataFrame) -> DataFrame:
    """Every token of the distinct posts: ``post_id, line_no, token_no, token``."""
    return tokenize(split_lines(unique_posts(posts, "text")))


# Jobs ------------------------------------------------------------------------------------------

def split_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every distinct post: ``post_id, line_no, line``."""
    return split_lines(unique_posts(Inputs(spark, data_dir).posts(), "text"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line: ``post_id, line_no, token_no, token``."""
    return post_tokens(Inputs(spark, data_dir).posts())


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens holding '#': ``post_id, line_no, token_no, token``."""
    posts = Inputs(spark, data_dir).posts().where(is_hashtag("text"))
    return post_tokens(posts).where(is_hashtag("token"))


def count_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct hashtag with its occurrences: ``tag, n``."""
    return hashtag_counts(Inputs(spark, data_dir).distinct_posts(), key=None)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags, printed as a leaderboard: ``rank, tag, n``."""
    return show_leaderboard(top_hashtags(Inputs(spark, data_dir).distinct_posts(), key=None))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard lines of the ten most used hashtags: ``line_no, line``."""
    return leaderboard_lines(trending_hashtags(spark, data_dir))


def trending_hashtags_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtags among posts inside the feed's box (edges included): ``rank, tag, n``."""
    posts = Inputs(spark, data_dir).distinct_posts().where(in_box("lon", "lat", *FEED_BOX))
    return top_hashtags(posts, key=None)


def trending_hashtags_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtags per language code; null lang is a group: ``lang, rank, tag, n``."""
    counts = hashtag_counts(Inputs(spark, data_dir).distinct_posts(), by=("lang",), key=None)
    return top_k_per_group(counts, ["lang"], TOP_K)


def daily_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtags per UTC day of creation: ``day, rank, tag, n``."""
    posts = Inputs(spark, data_dir).distinct_posts().withColumn("day", utc_day("created_at"))
    return top_k_per_group(hashtag_counts(posts, by=("day",), key=None), ["day"], TOP_K)


def hourly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every hashtag per UTC hour of creation: ``hour, tag, n``."""
    posts = Inputs(spark, data_dir).distinct_posts().withColumn("hour", utc_hour("created_at"))
    return hashtag_counts(posts, by=("hour",), key=None)


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hashtags of each UTC day of creation whose use grew most since the day before:
    ``day, rank, tag, n, n_before, rise``. A tag unused the day before rises by all of its uses.

    The earliest day with any post has no day before it, so it has no rows.
    """
    posts = Inputs(spark, data_dir).distinct_posts().withColumn("day", utc_day("created_at"))
    # One row per tag and day reaches the window, so the most used tag brings as many rows as there are days.
    by_tag = Window.partitionBy("tag").orderBy("day")
    yesterday = F.lag("day").over(by_tag) == F.date_sub("day", 1)
    counts = hashtag_counts(posts, by=("day",), key=None).withColumn(
        "n_before", F.when(yesterday, F.lag("n").over(by_tag)).otherwise(F.lit(0)).cast("bigint")
    )
    rises = counts.withColumn("rise", F.col("n") - F.col("n_before")).where("rise > 0")
    rises = rises.where(F.col("day") > posts.select(F.min("day")).scalar())
    best = Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("tag").asc())
    ranked = rises.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= TOP_K)
    return ranked.select("day", "rank", "tag", "n", "n_before", "rise")


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used together in a post: ``tag_a, tag_b, n_posts, overlap``, where ``tag_a < tag_b`` and
    ``overlap`` is the share of the posts with either tag that hold both.

    A post's tags are paired with those after them in sorted order, and each tag with itself, which counts
    the posts that hold it. Those counts then give the overlap without reading the posts again.
    """
    tags = F.array_sort(F.array_distinct(post_hashtags("text")))
    posts = Inputs(spark, data_dir).posts().where(is_hashtag("text"))
    per_post = distinct_arrays(posts, tags, (), "post_id")
    firsts = per_post.select("_tags", F.posexplode("_tags").alias("_i", "tag_a"))
    rest = F.slice("_tags", F.col("_i") + 1, F.size("_tags"))
    pairs = firsts.select("tag_a", F.explode(rest).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))
    saved = Run(spark, "hashtag_pairs").table(pairs, "pair_counts")
    alone = saved.where(F.col("tag_a") == F.col("tag_b"))
    either = F.col("n_a") + F.col("n_b") - F.col("n_posts")
    return (
        saved.where(F.col("tag_a") != F.col("tag_b"))
        .join(alone.select("tag_a", F.col("n_posts").alias("n_a")), "tag_a")
        .join(alone.select("tag_b", F.col("n_posts").alias("n_b")), "tag_b")
        .select("tag_a", "tag_b", "n_posts", (F.col("n_posts") / either).alias("overlap"))
    )


def hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts behind each hashtag: ``tag, n, n_users, top_user, top_share``.

    ``top_share`` is the part of a tag's uses that its busiest account wrote (the smallest ``user_id`` on a
    tie), so a trend that one bot drives shows a share near 1.
    """
    per_user = hashtag_counts(Inputs(spark, data_dir).posts(), by=("user_id",))
    busiest = F.min(F.struct((-F.col("n")).alias("minus_n"), "user_id"))
    per_tag = per_user.groupBy("tag").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users"), busiest.alias("_top"))
    return per_tag.select("tag", "n", "n_users", F.col("_top.user_id").alias("top_user"), (-F.col("_top.minus_n") / F.col("n")).alias("top_share"))


def trending_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten hashtags from bounded-memory summaries: ``rank, tag, n_est``, where
    each estimate is at least the exact count and at most 0.001 of all occurrences above it."""
    return approx_top_k(hashtag_occurrences(Inputs(spark, data_dir).posts()), TOP_K, error=0.001)


def distinct_hashtag_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct hashtags (HyperLogLog++, 0.5% standard error): ``n_distinct``.

    Repeated posts hold no new hashtags, so they need not be removed first.
    """
    return distinct_estimate(Inputs(spark, data_dir).posts().select(F.explode(post_hashtags("text")).alias("tag")))


# The same results stated in SQL (DuckDB, over views named after the tables) ------------------

# Lines of the distinct posts: post_id, line_no, line.
POST_LINES_SQL = r"""
SELECT post_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS line_no, unnest(arr) AS line
FROM (SELECT post_id, regexp_split_to_array(text, '\r\n|\r|\n') AS arr
      FROM (SELECT DISTINCT ON (post_id) post_id, text FROM posts) WHERE text IS NOT NULL)
"""

# Tokens of those lines: post_id, line_no, token_no, token.
POST_TOKENS_SQL = f"""
SELECT post_id, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_no, unnest(toks) AS token
FROM (SELECT post_id, line_no, string_split(line, ' ') AS toks FROM ({POST_LINES_SQL}))
"""

HASHTAG_TOKENS_SQL = f"SELECT * FROM ({POST_TOKENS_SQL}) WHERE contains(token, '#')"

HASHTAG_COUNTS_SQL = f"SELECT token AS tag, COUNT(*) AS n FROM ({HASHTAG_TOKENS_SQL}) GROUP BY token"

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY n DESC, tag LIMIT 10
"""

LEADERBOARD_SQL = f"""
SELECT rank AS line_no, tag || repeat(' ', CAST(greatest(40 - length(tag), 0) AS BIGINT)) || ' ' || CAST(n AS VARCHAR) AS line
FROM ({TOP_HASHTAGS_SQL})
"""

TOP_HASHTAGS_IN_BBOX_SQL = TOP_HASHTAGS_SQL.replace(
    "FROM posts", "FROM posts WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50"
)

TOP_HASHTAGS_BY_LANGUAGE_SQL = r"""
WITH p AS (SELECT DISTINCT ON (post_id) post_id, lang, text FROM posts),
l AS (SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM p WHERE text IS NOT NULL),
t AS (SELECT lang, unnest(string_split(line, ' ')) AS tag FROM l),
c AS (SELECT lang, tag, COUNT(*) AS n FROM t WHERE contains(tag, '#') GROUP BY lang, tag)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM c QUALIFY rank <= 10
"""

RISING_HASHTAGS_SQL = f"""
WITH p AS (SELECT post_id, MIN(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS day FROM posts GROUP BY post_id),
c AS (SELECT day, token AS tag, COUNT(*) AS n FROM ({HASHTAG_TOKENS_SQL}) JOIN p USING (post_id) GROUP BY ALL),
r AS (SELECT c.day, c.tag, c.n, COALESCE(b.n, 0) AS n_before, c.n - COALESCE(b.n, 0) AS rise
      FROM c LEFT JOIN c b ON b.tag = c.tag AND b.day = c.day - 1 WHERE c.day > (SELECT MIN(day) FROM p))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, tag) AS INTEGER) AS rank, tag, n, n_before, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""

HASHTAG_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT post_id, token AS tag FROM ({HASHTAG_TOKENS_SQL})),
c AS (SELECT tag, COUNT(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS n_posts
      FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_posts, n_posts / (ca.n + cb.n - n_posts) AS overlap
FROM p JOIN c ca ON ca.tag = tag_a JOIN c cb ON cb.tag = tag_b
"""

HASHTAG_AUTHORS_SQL = f"""
WITH u AS (SELECT DISTINCT post_id, user_id FROM posts),
c AS (SELECT token AS tag, user_id, COUNT(*) AS n FROM ({HASHTAG_TOKENS_SQL}) JOIN u USING (post_id) GROUP BY ALL)
SELECT tag, CAST(SUM(n) AS BIGINT) AS n, COUNT(*) AS n_users,
       first(user_id ORDER BY n DESC, user_id) AS top_user, MAX(n) / SUM(n) AS top_share
FROM c GROUP BY tag
"""
