"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

Heavy hitters use mergeable frequent-item summaries (Misra and Gries, "Finding repeated
elements", 1982; Agarwal et al., "Mergeable summaries", PODS 2012). Each task folds its Arrow
batches into at most ``capacity`` counters: it adds the batch's exact counts and, when more than
``capacity`` counters remain, subtracts the (capacity + 1)-th largest count from all of them and
drops those that reach zero. Every subtraction removes at least (capacity + 1) times its amount
from the total, so a task's total subtraction ``d`` is at most its occurrences / (capacity + 1).
The per-task summaries are then added up by tag in an ordinary aggregation.

With ``D`` the sum of all ``d`` and ``c`` a tag's summed counter, ``n <= c + D <= n + D`` for the
exact count ``n``, and ``D <= H / (capacity + 1)`` for ``H`` occurrences in all.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "tag STRING, c BIGINT, d BIGINT"


def _fold(capacity: int, column: str):
    def fold(batches):
        counters = pd.Series(dtype="int64")
        dropped = 0
        for pdf in batches:
            batch = pdf[column].value_counts()
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                counters = counters - cut
                counters = counters[counters > 0]
                dropped += cut
        out = pd.DataFrame({"tag": counters.index.astype(object), "c": counters.values.astype("int64"), "d": 0})
        yield pd.concat([out, pd.DataFrame({"tag": [None], "c": [0], "d": [dropped]})], ignore_index=True)

    return fold


def _ordered(values: DataFrame, column: str) -> DataFrame:
    """The non-null values, sorted within each task. A task's summary depends on the order it
    meets the values in; after a shuffle that order may change when a task runs again, and the
    sort makes every run of a task fold the same values in the same order."""
    tags = values.select(F.col(column).alias("tag")).where(F.col("tag").isNotNull())
    return tags.sortWithinPartitions("tag")


def summarize(values: DataFrame, column: str = "tag", error: float = 0.001) -> DataFrame:
    """Per-task frequent-item summaries of a column: ``tag, c, d``, where the row with a null tag
    carries a task's total subtraction ``d``."""
    capacity = math.ceil(1.0 / error)
    return _ordered(values, column).mapInPandas(_fold(capacity, "tag"), SUMMARY_SCHEMA)


def merge_summaries(summaries: DataFrame, error: float = 0.001) -> DataFrame:
    """Merge ``tag, c, d`` summaries into one of at most 1/error counters, in the same form.

    Counters are added per tag and the subtractions summed; if more counters remain than the
    capacity, the (capacity + 1)-th largest count is subtracted from all of them (and added to the
    subtraction), which keeps ``n <= c + D <= n + error * H``. Only the bounded summary rows are
    ordered, never the values themselves.
    """
    capacity = math.ceil(1.0 / error)
    dropped = summaries.where(F.col("tag").isNull()).agg(F.coalesce(F.sum("d"), F.lit(0)).alias("d"))
    counters = summaries.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.sum("c").alias("c"))
    ranked = counters.orderBy(F.col("c").desc(), F.col("tag")).limit(capacity + 1)
    cut = ranked.agg(F.when(F.count(F.lit(1)) > capacity, F.min("c")).otherwise(F.lit(0)).alias("cut"))
    cut_value = cut.scalar()
    kept = counters.select("tag", (F.col("c") - cut_value).alias("c"), F.lit(0).cast("bigint").alias("d")).where(F.col("c") > 0)
    total = dropped.select(F.lit(None).cast("string").alias("tag"), F.lit(0).cast("bigint").alias("c"),
                           (F.col("d") + cut_value).cast("bigint").alias("d"))
    return kept.unionByName(total)


def estimates(summary: DataFrame) -> DataFrame:
    """Upper-bound estimates ``tag, n_est`` from a merged summary."""
    dropped = summary.where(F.col("tag").isNull()).agg(F.coalesce(F.sum("d"), F.lit(0)))
    return summary.where(F.col("tag").isNotNull()).select("tag", (F.col("c") + dropped.scalar()).cast("bigint").alias("n_est"))


def approx_top_k(values: DataFrame, k: int = 10, column: str = "tag", error: float = 0.001) -> DataFrame:
    """The k values with the largest estimates: ``rank, tag, n_est``, ties by tag.

    Each estimate satisfies ``n <= n_est <= n + error * H``, with ``H`` the number of values.
    """
    from tagpulse.operators.ranking import top_k

    merged = summarize(values, column, error).groupBy("tag").agg(F.sum("c").alias("c"), F.sum("d").alias("d"))
    # The subtraction is the same for every value, so its row and the k largest counters are all that is needed.
    largest = merged.orderBy(F.col("tag").isNotNull(), F.col("c").desc(), "tag").limit(k + 1)
    dropped = F.coalesce(F.max(F.when(F.col("tag").isNull(), F.col("d"))).over(Window.partitionBy()), F.lit(0))
    found = largest.select("tag", (F.col("c") + dropped).cast("bigint").alias("n_est")).where(F.col("tag").isNotNull())
    return top_k(found, k, n="n_est", key="tag").select("rank", "tag", "n_est")


def distinct_estimate(values: DataFrame, column: str = "tag", relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values: ``n_distinct``."""
    return values.agg(F.approx_count_distinct(column, relative_sd).cast("double").alias("n_distinct"))
