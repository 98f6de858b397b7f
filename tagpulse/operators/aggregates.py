"""Counts, peaks and topic means.

All of them are ordinary grouped aggregates, so Spark combines partial results inside each task
before the shuffle; a hot key (a league tag in a third of all posts) reaches the shuffle as one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.rounding import mean_half_up
from tagpulse.functions.sentiment import SCORE_FIELDS


def count_tags(tokens: DataFrame, key: str = "token", name: str = "tag", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each value, every occurrence counted: ``*by, tag, n``."""
    return tokens.groupBy(*by, F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def count_lines(lines: DataFrame, key: str = "line") -> DataFrame:
    """Occurrences of each identical whole line: ``line, n``."""
    return lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def peak_sentiment(scored: DataFrame, key: str | list[str] = "tag", floor: float | None = 0.0) -> DataFrame:
    """Per key, the maximum of each score field separately, never below ``floor``.

    The four peaks may come from different lines, so ``neg + pos + neu`` can exceed 1.
    ``floor=None`` gives the true maxima.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    for f in SCORE_FIELDS:
        peak = F.max(f)
        aggs.append((F.greatest(peak, F.lit(floor)) if floor is not None else peak).alias(f))
    return scored.groupBy(*keys).agg(*aggs)


def merge_peaks(*tables: DataFrame, key: list[str], floor: float | None = 0.0) -> DataFrame:
    """Peaks of several peak tables together: the larger of each field per key."""
    cols = key + list(SCORE_FIELDS)
    union = tables[0].select(*cols)
    for t in tables[1:]:
        union = union.unionByName(t.select(*cols))
    return peak_sentiment(union, key, floor)


def topic_means(peaks: DataFrame, by: tuple[str, ...] = (), places: int = 4) -> DataFrame:
    """Per topic, the number of tag rows and the unweighted means of their pos, neg and neu peaks,
    rounded half up: ``*by, topic, n_tags, pos, neg, neu``. ``compound`` is not used.

    Topics without any tag have no row, so nothing is divided by zero.
    """
    return peaks.groupBy(*by, "topic").agg(
        F.count(F.lit(1)).alias("n_tags"),
        mean_half_up("pos", places).alias("pos"),
        mean_half_up("neg", places).alias("neg"),
        mean_half_up("neu", places).alias("neu"),
    )
