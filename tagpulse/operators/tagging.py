"""Lookups against the watchlist and the taxonomy.

Both are tables whose size is checked. Their values are read once. The watchlist becomes an ``IN`` set in the plan, and
taxonomy tags are found by ``tagpulse.functions.matching``, one by one or by an automaton when there are many. So the
lookups need no join and also run on streams. Past the limit the caller gets an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.matching import first_match

# The key of lines that hold no taxonomy tag.
NO_TAG = "#empty"
MAX_LOOKUP_VALUES = 10_000
MAX_TAXONOMY_TAGS = 1_000_000


def small_values(df: DataFrame, column: str, limit: int = MAX_LOOKUP_VALUES) -> list:
    """The distinct non-null values of a column of a small table, sorted."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(r[0] for r in rows)


def watchlist_tags(watchlist: DataFrame, column: str = "tag") -> list[str]:
    return small_values(watchlist, column)


def keep_tracked(df: DataFrame, tags: list[str], column: str = "token") -> DataFrame:
    """Semi join: keeps rows whose value equals a tracked tag exactly, code point for code point.

    A tag listed twice never duplicates a row, since it is a membership test.
    """
    return df.where(F.col(column).isin(tags))


@dataclass(frozen=True)
class Taxonomy:
    """Tags by topic. ``candidates`` lists each tag once, in priority order (a lower number wins);
    ``labels`` holds one row per tag and topic, with the topic's declared order."""

    candidates: tuple[str, ...]
    labels: DataFrame

    @classmethod
    def from_table(cls, taxonomy: DataFrame, limit: int = MAX_TAXONOMY_TAGS) -> "Taxonomy":
        ranked = (
            taxonomy.groupBy("tag").agg(F.min("priority").alias("priority"))
            .orderBy("priority", "tag").limit(limit + 1).collect()
        )
        if len(ranked) > limit:
            raise ValueError(f"taxonomy has more than {limit} tags")
        labels = taxonomy.select("tag", "topic", "topic_order").dropDuplicates(["tag", "topic"])
        # the labels are broadcast into joins, so their size is checked here
        if labels.limit(limit + 1).count() > limit:
            raise ValueError(f"taxonomy has more than {limit} tag and topic pairs")
        return cls(tuple(r.tag for r in ranked), labels)

    def topic_order(self) -> DataFrame:
        return self.labels.groupBy("topic").agg(F.min("topic_order").alias("topic_order"))


def winning_tag(line: Column | str, candidates: tuple[str, ...] | list[str]) -> Column:
    """The first candidate, in priority order, that occurs in the line as a literal substring.

    Matching is case-sensitive and patterns are never trimmed, so a tag with a leading space
    needs a space before it. Null when no candidate occurs.
    """
    return first_match(line, candidates)


def assign_tag(lines: DataFrame, taxonomy: Taxonomy, line: str = "line", default: str | None = NO_TAG) -> DataFrame:
    """Adds ``tag``: the winning taxonomy tag of each line, else ``default``."""
    tag = winning_tag(line, taxonomy.candidates)
    if default is not None:
        tag = F.coalesce(tag, F.lit(default))
    return lines.withColumn("tag", tag)


def label_topics(tagged: DataFrame, taxonomy: Taxonomy, tag: str = "tag", with_order: bool = False) -> DataFrame:
    """Inner equi join from tag to topic: unlisted tags and the sentinel drop out, and a tag
    listed under two topics gives two rows. The taxonomy side is small and broadcast."""
    labels = taxonomy.labels.select(F.col("tag").alias(tag), "topic", *(["topic_order"] if with_order else []))
    return tagged.join(F.broadcast(labels), tag, "inner")
