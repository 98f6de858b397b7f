"""Sentiment jobs: line scores, tag assignment, per-tag peaks and topic means.

The sentiment job runs in two stages. Stage one gives each line the taxonomy tag that wins by
priority, scores the tagged lines and keeps, per tag, the peak of each score field (never below
0). Stage two labels each tag with its topics and averages the peaks per topic.

Peaks are maxima, which repeated deliveries cannot change, so the peak jobs skip the post_id
de-duplication shuffle; jobs that count or list lines de-duplicate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.matching import first_matches
from tagpulse.functions.sentiment import SCORE_FIELDS, SentimentModel
from tagpulse.operators.aggregates import count_lines, merge_peaks, peak_sentiment, topic_means
from tagpulse.functions.rounding import mean_half_up
from tagpulse.operators.filters import contains_any, filter_keyword, is_hashtag
from tagpulse.operators.lines import split_lines
from tagpulse.operators.ranking import order_by_count, order_topics
from tagpulse.operators.tagging import NO_TAG, Taxonomy, assign_tag, label_topics, winning_tag
from tagpulse.plans.common import Inputs, Run
from tagpulse.plans.hashtags import POST_LINES_SQL, utc_day
from tagpulse.sinks.snapshots import (
    count_line,
    scored_line,
    scored_line_texts,
    tag_sentiment_lines,
    topic_summary_lines,
)
from tagpulse.sources.snapshots import latest_file, read_tag_sentiment
from tagpulse.sources.tables import one_row_per_key
from tagpulse.functions.text import line_array, score_dict

# The keyword of the keyword-count job.
KEYWORD = "luma"


def all_lines(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line of every delivery, unnumbered and not de-duplicated: ``*keep, line``."""
    return posts.select(*keep, F.explode(line_array("text")).alias("line"))


def distinct_lines(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """Numbered lines of the distinct posts (or messages): ``key, line_no, line``."""
    return split_lines(one_row_per_key(posts.select(key, "text"), key), key=key)


def line_tags(posts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """The winning taxonomy tag of each line of the distinct posts, or null: ``post_id, line_no, tag``.

    Only the tags go through the de-duplication shuffle, not the texts.
    """
    tags = first_matches(line_array("text"), taxonomy.candidates)
    per_post = one_row_per_key(posts.where(F.col("text").isNotNull()).select("post_id", tags.alias("_tags")), "post_id")
    return per_post.select("post_id", F.posexplode_outer("_tags").alias("_i", "tag")).select("post_id", (F.col("_i") + 1).alias("line_no"), "tag")


def scored_tag_lines(lines: DataFrame, taxonomy: Taxonomy, model: SentimentModel) -> DataFrame:
    """Lines holding a taxonomy tag, with the winning tag and the line's scores.

    In batch each distinct line is scored once. Its shuffle, after the filter, also spreads the scoring
    over the cluster however the table is stored. A stream deals its tagged lines out for the same reason.
    """
    tagged = lines.withColumn("tag", winning_tag("line", taxonomy.candidates)).where(F.col("tag").isNotNull())
    if lines.isStreaming:
        return model.score(tagged.repartition(lines.sparkSession.sparkContext.defaultParallelism))
    return model.score(tagged.distinct())


def tag_peaks_of(lines: DataFrame, taxonomy: Taxonomy, model: SentimentModel, by: tuple[str, ...] = ()) -> DataFrame:
    """Peaks per tag, labelled with every topic that lists the tag: ``*by, topic, tag, 4 peaks``."""
    peaks = peak_sentiment(scored_tag_lines(lines, taxonomy, model), [*by, "tag"])
    return label_topics(peaks, taxonomy).select(*by, "topic", "tag", *SCORE_FIELDS)


def topic_summary_of(peaks: DataFrame, taxonomy: Taxonomy, by: tuple[str, ...] = ()) -> DataFrame:
    """Per topic, n_tags and the half-up rounded means of the peaks, in topic order."""
    return order_topics(topic_means(peaks, by), taxonomy.topic_order(), by=by).select(
        *by, "topic", "n_tags", "pos", "neg", "neu"
    )


def publish_sentiment(run: Run, peaks: DataFrame, taxonomy: Taxonomy) -> tuple[DataFrame, DataFrame]:
    """Write the peaks and the summary, and replace both snapshots from the written rows."""
    saved = run.table(peaks, "peaks")
    run.snapshot(tag_sentiment_lines(saved), "peaks.txt")
    summary = run.table(topic_summary_of(saved, taxonomy), "summary")
    order = summary.join(F.broadcast(taxonomy.topic_order()), "topic", "left")
    run.snapshot(
        topic_summary_lines(order, [F.col("topic_order").asc_nulls_last(), F.col("topic")]), "summary.txt"
    )
    return saved, order_topics(summary, taxonomy.topic_order())


# Jobs ------------------------------------------------------------------------------------------

def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every line of every distinct post: ``post_id, line_no, line, compound, neg, pos, neu``."""
    inputs = Inputs(spark, data_dir)
    return inputs.model.score(distinct_lines(inputs.posts()))


def assign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning taxonomy tag of every line, '#empty' when none occurs: ``post_id, line_no, tag``."""
    inputs = Inputs(spark, data_dir)
    return line_tags(inputs.posts(), inputs.taxonomy).fillna(NO_TAG, "tag")


def line_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged lines with each topic of their tag: ``post_id, line_no, tag, topic``."""
    inputs = Inputs(spark, data_dir)
    tagged = line_tags(inputs.posts(), inputs.taxonomy).where(F.col("tag").isNotNull())
    return label_topics(tagged, inputs.taxonomy).select("post_id", "line_no", "tag", "topic")


def tag_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct posts behind each taxonomy tag: ``tag, n_lines, n_posts``."""
    inputs = Inputs(spark, data_dir)
    tagged = line_tags(inputs.posts(), inputs.taxonomy).where(F.col("tag").isNotNull())
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("post_id").alias("n_posts")
    )


def peak_sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed peak state: per assigned tag, '#empty' included, the floored maximum of each
    score field. '#empty' lines take the score of empty text."""
    inputs = Inputs(spark, data_dir)
    lines = assign_tag(all_lines(inputs.posts()), inputs.taxonomy)
    text = F.when(F.col("tag") == NO_TAG, F.lit("")).otherwise(F.col("line"))
    scored = inputs.model.score(lines.select("tag", text.alias("_text")).distinct(), line="_text")
    return peak_sentiment(scored, "tag")


def tag_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one: per-tag peaks labelled with their topics, by tag then topic; replaces the
    peak snapshot."""
    inputs = Inputs(spark, data_dir)
    peaks = tag_peaks_of(all_lines(inputs.posts()), inputs.taxonomy, inputs.model)
    run = Run(spark, "tag_peaks")
    saved = run.table(peaks, "peaks")
    run.snapshot(tag_sentiment_lines(saved), "peaks.txt")
    return saved.orderBy("tag", "topic")


def tag_sentiment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak snapshot lines: ``line_no, line``."""
    inputs = Inputs(spark, data_dir)
    run = Run(spark, "tag_sentiment_lines")
    saved = run.table(tag_peaks_of(all_lines(inputs.posts()), inputs.taxonomy, inputs.model), "peaks")
    lines = run.table(tag_sentiment_lines(saved), "lines")
    run.snapshot(lines, "peaks.txt")
    return lines


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sentiment job: per topic, n_tags and the mean peaks, in topic order; replaces
    the peak snapshot and the topic summary."""
    inputs = Inputs(spark, data_dir)
    peaks = tag_peaks_of(all_lines(inputs.posts()), inputs.taxonomy, inputs.model)
    _, summary = publish_sentiment(Run(spark, "topic_sentiment"), peaks, inputs.taxonomy)
    return summary


def topic_summary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic summary lines, '<topic> <pos> <neg> <neu>': ``line_no, line``."""
    summary = topic_sentiment(spark, data_dir)
    order = summary.join(F.broadcast(Inputs(spark, data_dir).taxonomy.topic_order()), "topic", "left")
    return topic_summary_lines(order, [F.col("topic_order").asc_nulls_last(), F.col("topic")])


def topic_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic summary of each UTC day of creation, peaks never carried across days."""
    inputs = Inputs(spark, data_dir)
    lines = all_lines(inputs.posts().withColumn("day", utc_day("created_at")), keep=("day",))
    peaks = tag_peaks_of(lines, inputs.taxonomy, inputs.model, by=("day",))
    return topic_means(peaks, by=("day",)).select("day", "topic", "n_tags", "pos", "neg", "neu")


def compound_quantiles_by_topic(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the (unfloored) compound score of the lines of
    each topic, with the exact line count. The rank error is at most 1/accuracy of the lines."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.posts().where(contains_any("text", inputs.taxonomy.candidates))
    tagged = assign_tag(distinct_lines(posts), inputs.taxonomy, default=None).where(F.col("tag").isNotNull())
    scored = inputs.model.score(tagged)
    labelled = label_topics(scored, inputs.taxonomy)
    q = F.percentile_approx("compound", [0.5, 0.9], accuracy)
    return labelled.groupBy("topic").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "topic", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_text_scores(lines: DataFrame, model: SentimentModel, text: str = "line") -> DataFrame:
    """Each distinct text scored once, negative values raised to 0: ``text, 4 scores``."""
    texts = lines.select(F.col(text).alias("text")).distinct()
    scored = model.score(texts, line="text")
    return scored.select("text", *[F.greatest(F.col(f), F.lit(0.0)).alias(f) for f in SCORE_FIELDS])


def distinct_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line text scored once, floored at 0, by text; replaces the scored-lines
    snapshot."""
    inputs = Inputs(spark, data_dir)
    run = Run(spark, "distinct_scored_lines")
    saved = run.table(distinct_text_scores(all_lines(inputs.posts()), inputs.model), "scores")
    run.ordered_snapshot(saved, "scored.txt", ["text"], line=scored_line("text"))
    return saved.orderBy("text")


def scored_line_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored-lines snapshot lines, ' Tweet : <text> score: {...}': ``line_no, line``."""
    inputs = Inputs(spark, data_dir)
    run = Run(spark, "scored_line_texts")
    saved = run.table(distinct_text_scores(all_lines(inputs.posts()), inputs.model), "scores")
    lines = run.table(scored_line_texts(saved), "lines")
    run.snapshot(lines, "scored.txt", single_file=False)
    return lines


def score_matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines keyed by their own text when they hold a taxonomy tag, else by '#empty' with the
    score of empty text; replaces a scored-lines snapshot sorted by key."""
    inputs = Inputs(spark, data_dir)
    lines = distinct_lines(inputs.posts())
    matched = contains_any("line", inputs.taxonomy.candidates)
    keyed = lines.select(
        "post_id", "line_no",
        F.when(matched, F.col("line")).otherwise(F.lit(NO_TAG)).alias("key"),
        F.when(matched, F.col("line")).otherwise(F.lit("")).alias("_text"),
    )
    scored = inputs.model.score(keyed, line="_text").drop("_text")
    run = Run(spark, "score_matching_lines")
    saved = run.table(scored, "scores")
    # post_id and line_no break ties, so that the many '#empty' rows spread over partitions
    run.ordered_snapshot(saved, "scored.txt", ["key", "post_id", "line_no"], line=scored_line("key"))
    return saved


def count_identical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct line text across the distinct posts: ``line, n``."""
    return count_lines(distinct_lines(Inputs(spark, data_dir).posts()))


def keyword_line_counts(spark: SparkSession, data_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Repeated whole lines that contain the keyword (case-sensitive): ``line, n`` by n
    descending, then line; replaces a count snapshot of '<line> <n>' lines."""
    posts = filter_keyword(Inputs(spark, data_dir).posts(), keyword, "text")
    lines = filter_keyword(distinct_lines(posts), keyword)
    run = Run(spark, "keyword_line_counts")
    saved = run.table(count_lines(lines), "counts")
    order = [F.col("n").desc(), F.col("line").asc()]
    run.ordered_snapshot(saved, "counts.txt", order, line=count_line("line", "n"))
    return order_by_count(saved, key="line")


def merge_tag_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the per-tag peaks of the posts into the latest saved peak snapshot, keeping the
    larger of each field; replaces the snapshot with the merged peaks."""
    inputs = Inputs(spark, data_dir)
    base = read_tag_sentiment(latest_file(inputs.snapshot_lines("peaks.txt")))
    complete = F.col(SCORE_FIELDS[0]).isNotNull()
    for f in SCORE_FIELDS[1:]:
        complete = complete & F.col(f).isNotNull()
    base = base.where(complete)
    new = tag_peaks_of(all_lines(inputs.posts()), inputs.taxonomy, inputs.model)
    merged = merge_peaks(base, new, key=["topic", "tag"]).select("topic", "tag", *SCORE_FIELDS)
    run = Run(spark, "merge_tag_peaks")
    saved = run.table(merged, "peaks")
    # base rows come from a saved file, so the snapshot has no fixed bound
    line = F.concat(F.col("topic"), F.lit(" "), F.col("tag"), F.lit(" "), score_dict("compound", "neg", "pos", "neu"))
    run.ordered_snapshot(saved, "peaks.txt", ["tag", "topic"], line=line)
    return saved.orderBy("tag", "topic")


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per hashtag, for every hashtag and not only taxonomy tags: ``tag, n_lines,
    mean_compound, peak_compound``. A line counts once for each distinct hashtag it holds; the
    mean is rounded half up to 4 places and the peak is the true maximum (not floored).

    Only lines holding a hashtag are scored, and the per-tag aggregates are combined inside each
    task before the shuffle on the tag, so a hashtag in a third of all lines is no hot spot.
    """
    inputs = Inputs(spark, data_dir)
    lines = distinct_lines(inputs.posts().where(is_hashtag("text")))
    tagged = lines.select("line", F.array_distinct(F.filter(F.split("line", " ", -1), is_hashtag)).alias("_tags"))
    tagged = tagged.where(F.size("_tags") > 0)
    scored = inputs.model.score(tagged)
    per_tag = scored.select(F.explode("_tags").alias("tag"), "compound")
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_lines"),
        mean_half_up("compound").alias("mean_compound"),
        F.max("compound").alias("peak_compound"),
    )


def topic_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon words that make each topic sound good or bad: ``topic, token, n, effect``.

    ``effect`` sums the words' valences after the rules about their neighbours, so 'not good' lowers the
    effect of 'good'. A topic's effects add up to the valence sums of its lines before any '!'.
    """
    inputs = Inputs(spark, data_dir)
    posts = inputs.posts().where(contains_any("text", inputs.taxonomy.candidates))
    tagged = assign_tag(distinct_lines(posts), inputs.taxonomy, default=None).where(F.col("tag").isNotNull())
    words = inputs.model.weigh(tagged).select("tag", F.explode(F.arrays_zip("_words", "_base", "_weights")).alias("w"))
    per_tag = words.where(F.col("w._base") != 0).groupBy("tag", F.col("w._words").alias("token")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("w._weights").alias("effect")
    )
    return label_topics(per_tag, inputs.taxonomy).groupBy("topic", "token").agg(
        F.sum("n").alias("n"), F.sum("effect").alias("effect")
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that neither the lexicon nor the modifiers hold, with the mood of the lines around them:
    ``word, n_lines, mean_compound``. Words are compared in lower case, and a line counts once for each.
    The mean of the (unfloored) compound scores is rounded half up to 4 places.
    """
    inputs = Inputs(spark, data_dir)
    scored = inputs.model.score(distinct_lines(inputs.posts()).select("line"), gaps="gaps")
    return scored.select(F.explode("gaps").alias("word"), "compound").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"), mean_half_up("compound").alias("mean_compound")
    )


# The same results stated in SQL (DuckDB, over views named after the tables) ------------------

LINE_COUNTS_SQL = f"SELECT line, COUNT(*) AS n FROM ({POST_LINES_SQL}) GROUP BY line"

KEYWORD_LINE_COUNTS_SQL = f"SELECT line, COUNT(*) AS n FROM ({POST_LINES_SQL}) WHERE contains(line, 'luma') GROUP BY line"

ASSIGNED_TAGS_SQL = f"""
WITH cand AS (SELECT tag, MIN(priority) AS priority FROM taxonomy GROUP BY tag),
l AS ({POST_LINES_SQL})
SELECT l.post_id, l.line_no,
       COALESCE((SELECT c.tag FROM cand c WHERE contains(l.line, c.tag) ORDER BY c.priority LIMIT 1), '#empty') AS tag
FROM l
"""

LINE_TOPICS_SQL = f"""
SELECT a.post_id, a.line_no, a.tag, t.topic
FROM ({ASSIGNED_TAGS_SQL}) a JOIN (SELECT DISTINCT tag, topic FROM taxonomy) t ON a.tag = t.tag
"""

TAG_LINE_COUNTS_SQL = f"""
SELECT tag, COUNT(*) AS n_lines, COUNT(DISTINCT post_id) AS n_posts
FROM ({ASSIGNED_TAGS_SQL}) WHERE tag <> '#empty' GROUP BY tag
"""
