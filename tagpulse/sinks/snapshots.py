"""Text snapshot layouts written by the jobs.

Every formatter returns ``line_no, line`` and leaves writing to ``publish_snapshot``:

* counts: ``<tag> <n>``, by count descending then tag;
* peaks: ``<topic><sep><tag> {'compound': c, 'neg': n, 'pos': p, 'neu': u}``, by tag then topic;
  the separator is one space, or `` : `` in the older layout;
* topic summary: ``<topic> <pos> <neg> <neu>`` with four decimals, in topic order;
* scored lines: `` Tweet : <text> score: {...}``, by text;
* leaderboard: the tag left-justified to 40 characters (never cut), a space, then the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import score_dict
from tagpulse.sinks.numbering import number_rows
from tagpulse.sinks.versioned import publish_text

LEADERBOARD_WIDTH = 40


def count_line(tag: Column | str, n: Column | str) -> Column:
    return F.concat(F.col(tag) if isinstance(tag, str) else tag, F.lit(" "), (F.col(n) if isinstance(n, str) else n).cast("string"))


def tag_count_lines(counts: DataFrame, key: str = "tag", bounded: bool = True) -> DataFrame:
    """``<tag> <n>`` lines by count descending, then tag."""
    numbered = number_rows(counts, [F.col("n").desc(), F.col(key).asc()], bounded=bounded)
    return numbered.select("line_no", count_line(key, "n").alias("line"))


def tag_sentiment_lines(peaks: DataFrame, sep: str = " ", bounded: bool = True) -> DataFrame:
    """Peak snapshot lines by tag, then topic; tags keep a leading space."""
    numbered = number_rows(peaks, ["tag", "topic"], bounded=bounded)
    line = F.concat(F.col("topic"), F.lit(sep), F.col("tag"), F.lit(" "), score_dict("compound", "neg", "pos", "neu"))
    return numbered.select("line_no", line.alias("line"))


def summary_line(topic: str = "topic") -> Column:
    return F.concat_ws(
        " ", F.col(topic),
        F.format_string("%.4f", "pos"), F.format_string("%.4f", "neg"), F.format_string("%.4f", "neu"),
    )


def topic_summary_lines(summary: DataFrame, order: list[Column | str]) -> DataFrame:
    """``<topic> <pos> <neg> <neu>`` lines in the given order (pos before neg)."""
    numbered = number_rows(summary, order, bounded=True)
    return numbered.select("line_no", summary_line().alias("line"))


def scored_line(text: Column | str, prefix: str = " Tweet : ") -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(prefix), t, F.lit(" score: "), score_dict("compound", "neg", "pos", "neu"))


def scored_line_texts(scored: DataFrame, key: str = "text") -> DataFrame:
    """Scored-lines snapshot lines by text; the leading space belongs to the line."""
    numbered = number_rows(scored, [key])
    return numbered.select("line_no", scored_line(key).alias("line"))


def leaderboard_line(tag: str = "tag", n: str = "n", width: int = LEADERBOARD_WIDTH) -> Column:
    """The tag padded with spaces to ``width`` code points (never cut), a space, then the count."""
    pad = F.greatest(F.lit(width) - F.length(tag), F.lit(0))
    return F.concat(F.col(tag), F.repeat(F.lit(" "), pad), F.lit(" "), F.col(n).cast("string"))


def leaderboard_lines(top: DataFrame) -> DataFrame:
    """One console line per ranked tag; ``line_no`` is the rank."""
    return top.select(F.col("rank").cast("int").alias("line_no"), leaderboard_line().alias("line"))


def print_lines(lines: DataFrame, header: str | None = None) -> None:
    """Print a bounded report (a leaderboard) on the console of the Spark driver."""
    rows = lines.orderBy("line_no").collect()
    if header:
        print(header)
    for r in rows:
        print(r.line)


def publish_snapshot(lines: DataFrame, root: str, version: str | None = None, single_file: bool = True) -> str:
    """Publish ``line_no, line`` rows as a new version of the text snapshot at ``root``."""
    return publish_text(lines, root, ["line_no"], version=version, single_file=single_file)
