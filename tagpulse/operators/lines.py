"""Cutting posts into numbered lines and lines into numbered tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import line_array, token_array


def split_lines(posts: DataFrame, key: str = "post_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of each text: ``key, *keep, line_no, line``.

    Lines end at CRLF, a lone CR or a lone LF, so k breaks give k + 1 lines, empty ones included.
    An empty text gives one empty line and a null text none. ``line_no`` counts from 1.
    """
    return posts.select(
        key, *keep, F.posexplode(line_array(text)).alias("_pos", "line")
    ).select(key, *keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("post_id", "line_no")) -> DataFrame:
    """One row per token of each line: ``*keep, token_no, token``.

    Tokens are cut at every single space, so n spaces give n + 1 tokens, empty ones included;
    tabs and other spaces stay inside tokens. ``token_no`` counts from 1 within the line.
    """
    return lines.select(
        *keep, F.posexplode(token_array(line)).alias("_pos", "token")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("token_no"), "token")


def line_tokens(posts: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens of every line of every text, without numbering: ``*keep, token``.

    This is the narrow form that counting jobs use; no line or token positions are kept.
    """
    lines = posts.select(*keep, F.explode(line_array(text)).alias("_line"))
    return lines.select(*keep, F.explode(token_array("_line")).alias("token"))
