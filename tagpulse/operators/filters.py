"""Row filters: the feed's track, language and location filters, and token predicates.

Every filter is also exposed as a Column predicate, so that callers can combine them with AND or
OR. Nulls never match: each predicate is false, never null, for a null input. The language and
box predicates are plain comparisons that reach a Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.matching import INLINE_TERMS, first_match
from tagpulse.functions.text import col_of

# The location box of the top-hashtags feed, in degrees: west, south, east, north.
FEED_BOX = (-130.0, -20.0, 100.0, 50.0)
# The language filter of the feed.
FEED_LANGUAGES = ("en",)
# The track term of the top-hashtags feed.
FEED_TERMS = ("#",)


def mentions_any(text: Column | str, terms: Iterable[str]) -> Column:
    """True when the text contains some term, ignoring case; each term is trimmed first.

    Both sides are lower-cased with Unicode case mapping. An empty term matches every non-null
    text; a null text never matches.
    """
    return contains_any(F.lower(col_of(text)), [t.strip().lower() for t in terms])


def in_languages(lang: Column | str, langs: Iterable[str]) -> Column:
    """True when the language code equals a listed code exactly (no case folding, no trimming)."""
    c = col_of(lang)
    return c.isNotNull() & c.isin(list(langs))


def in_box(lon: Column | str, lat: Column | str, west: float, south: float, east: float, north: float) -> Column:
    """True when the point lies inside the box, edges included; the box does not wrap."""
    lo, la = col_of(lon), col_of(lat)
    inside = (lo >= F.lit(west)) & (lo <= F.lit(east)) & (la >= F.lit(south)) & (la <= F.lit(north))
    return lo.isNotNull() & la.isNotNull() & inside


def filter_terms(df: DataFrame, terms: Iterable[str], text: str = "text") -> DataFrame:
    return df.where(mentions_any(text, terms))


def filter_languages(df: DataFrame, langs: Iterable[str] = FEED_LANGUAGES, lang: str = "lang") -> DataFrame:
    return df.where(in_languages(lang, langs))


def filter_bbox(df: DataFrame, west: float = FEED_BOX[0], south: float = FEED_BOX[1],
                east: float = FEED_BOX[2], north: float = FEED_BOX[3]) -> DataFrame:
    return df.where(in_box("lon", "lat", west, south, east, north))


def is_hashtag(token: Column | str) -> Column:
    """A hashtag is any token containing '#' (U+0023) anywhere; the full-width sign is not one."""
    return F.contains(col_of(token), F.lit("#"))


def filter_hashtags(df: DataFrame, token: str = "token") -> DataFrame:
    return df.where(is_hashtag(token))


def contains_any(value: Column | str, tags: Iterable[str]) -> Column:
    """True when some tag occurs in the value as a case-sensitive substring."""
    c, tags = col_of(value), list(tags)
    if len(tags) > INLINE_TERMS:
        return first_match(c, tags).isNotNull()
    conds = [F.contains(c, F.lit(t)) for t in tags]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return c.isNotNull() & out


def filter_contains_any(df: DataFrame, column: str, tags: Iterable[str]) -> DataFrame:
    return df.where(contains_any(column, list(tags)))


def filter_keyword(df: DataFrame, keyword: str, column: str = "line") -> DataFrame:
    """Keeps rows whose value contains the keyword, case-sensitive."""
    return df.where(F.contains(F.col(column), F.lit(keyword)))
