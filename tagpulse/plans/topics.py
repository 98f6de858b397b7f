"""What people talk about within each topic, and hashtags that the taxonomy lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.matching import first_match, first_matches
from tagpulse.functions.text import line_array, strip_edge_punctuation, word_array
from tagpulse.operators.tagging import label_topics
from tagpulse.plans.common import Inputs, Run
from tagpulse.plans.hashtags import HASHTAG_TOKENS_SQL, post_hashtags
from tagpulse.plans.sentiment import LINE_TOPICS_SQL

KEYWORDS = 20


def plain_words(line: Column) -> Column:
    """The words of a line in lower case, without tags, handles, and punctuation at their ends."""
    words = F.filter(word_array(line), lambda w: ~F.contains(w, F.lit("#")) & ~F.contains(w, F.lit("@")))
    return F.filter(F.transform(words, lambda w: F.lower(strip_edge_punctuation(w))), lambda w: w != "")


def likelihood_ratio(n: str, m: str, inside: str, outside: str) -> Column:
    """How unlikely it is that a word is equally common in two collections, by its counts ``n`` and ``m`` and the collections' sizes.

    This is the statistic G of Dunning (Computational Linguistics, 1993).
    """
    n, m, inside, outside = (F.col(c).cast("double") for c in (n, m, inside, outside))
    share = (n + m) / (inside + outside)

    def term(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    return 2 * (term(n, inside * share) + term(m, outside * share) + term(inside - n, inside * (1 - share)) + term(outside - m, outside * (1 - share)))


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each topic's lines apart from all other lines: ``topic, rank, word, n, score``.

    Words are counted once per winning tag and not per topic, combined inside each task, so the lines are read
    once and only distinct words cross the network.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.distinct_posts().select(F.explode(line_array("text")).alias("line"))
    words = lines.select(first_match("line", inputs.taxonomy.candidates).alias("tag"), F.explode(plain_words(F.col("line"))).alias("word"))
    counts = Run(spark, "topic_keywords").table(words.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("n")), "word_counts")

    everywhere = counts.groupBy("word").agg(F.sum("n").alias("total"))
    by_topic = label_topics(counts, inputs.taxonomy).groupBy("topic", "word").agg(F.sum("n").alias("n"))
    sizes = label_topics(counts, inputs.taxonomy).groupBy("topic").agg(F.sum("n").alias("inside"))
    found = by_topic.join(everywhere, "word").join(F.broadcast(sizes), "topic")  # one row per topic of the taxonomy
    found = found.withColumn("m", F.col("total") - F.col("n")).withColumn("outside", counts.select(F.sum("n")).scalar() - F.col("inside"))
    found = found.where(F.col("outside") > 0).where(F.col("n") / F.col("inside") > F.col("m") / F.col("outside"))
    scored = found.withColumn("score", likelihood_ratio("n", "m", "inside", "outside"))
    best = Window.partitionBy("topic").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= KEYWORDS).select("topic", "rank", "word", "n", "score")


def taxonomy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags without any taxonomy tag in them, with the topics of the posts that use them: ``tag, topic, n_posts, lift``.

    ``lift`` compares the topic's share of the hashtag's posts with its share of all posts. Only posts with a topic
    meet the taxonomy, and a hashtag is compared with it once, not at each use.
    """
    inputs = Inputs(spark, data_dir)
    posts = inputs.distinct_posts()
    hashtags = F.array_distinct(post_hashtags("text"))
    uses = posts.select(F.explode(hashtags).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag"))
    gaps = uses.where(first_match("tag", inputs.taxonomy.candidates).isNull())

    tagged = posts.select("post_id", hashtags.alias("hashtags"), F.explode(F.array_distinct(first_matches(line_array("text"), inputs.taxonomy.candidates))).alias("tag"))
    topics = label_topics(tagged.where(F.col("tag").isNotNull()), inputs.taxonomy).select("post_id", "topic", "hashtags").distinct()
    topics = Run(spark, "taxonomy_gaps").table(topics, "post_topics")
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n_topic"))
    pairs = topics.select("topic", F.explode("hashtags").alias("tag")).groupBy("tag", "topic").agg(F.count(F.lit(1)).alias("n_posts"))
    lift = (F.col("n_posts") / F.col("n_tag")) / (F.col("n_topic") / posts.select(F.count(F.lit(1))).scalar())
    return pairs.join(gaps, "tag").join(F.broadcast(sizes), "topic").select("tag", "topic", "n_posts", lift.alias("lift"))


# The same results stated in SQL (DuckDB, over views named after the tables) ------------------

TAXONOMY_GAPS_SQL = f"""
WITH uses AS (SELECT DISTINCT post_id, token AS tag FROM ({HASHTAG_TOKENS_SQL})),
topics AS (SELECT DISTINCT post_id, topic FROM ({LINE_TOPICS_SQL})),
gaps AS (SELECT tag, COUNT(*) AS n FROM uses WHERE NOT EXISTS (SELECT 1 FROM taxonomy t WHERE contains(uses.tag, t.tag)) GROUP BY tag),
sizes AS (SELECT topic, COUNT(*) AS n FROM topics GROUP BY topic)
SELECT tag, topic, COUNT(*) AS n_posts,
       (COUNT(*) / ANY_VALUE(gaps.n)) / (ANY_VALUE(sizes.n) / (SELECT COUNT(DISTINCT post_id) FROM posts)) AS lift
FROM uses JOIN topics USING (post_id) JOIN gaps USING (tag) JOIN sizes USING (topic)
GROUP BY tag, topic
"""
