"""Orderings and top-k.

A global top-k is a ``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final task. A top-k per group is a ``row_number`` filter, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so each task sends at most k rows per group no
matter how many distinct tags a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_by_count(df: DataFrame, n: str = "n", key: str = "tag") -> DataFrame:
    """Count descending, then key ascending by code point."""
    return df.orderBy(F.col(n).desc(), F.col(key).asc())


def top_k(df: DataFrame, k: int = 10, n: str = "n", key: str = "tag") -> DataFrame:
    """The k rows with the largest counts, ties by key, with ``rank`` 1 to k."""
    best = df.orderBy(F.col(n).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(n).desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, n)


def top_k_per_group(df: DataFrame, group: list[str], k: int = 10, n: str = "n", key: str = "tag") -> DataFrame:
    """The k rows with the largest counts within each group, with ``rank`` 1 to k."""
    w = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(key).asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", key, n)


def order_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending by code point (Spark compares strings by their UTF-8 bytes, which is the same)."""
    return df.orderBy(*keys)


def order_topics(summary: DataFrame, topic_order: DataFrame, limit: int | None = None,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Lists topics in their declared order; topics outside the taxonomy come last, by name.

    ``topic_order`` is a small table of ``topic, topic_order``, broadcast into the join.
    """
    ordered = summary.join(F.broadcast(topic_order), "topic", "left").orderBy(
        *by, F.col("topic_order").asc_nulls_last(), F.col("topic").asc()
    )
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.drop("topic_order")
