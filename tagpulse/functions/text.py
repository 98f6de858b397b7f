"""Column expressions for cutting posts into lines, tokens and words, and for formatting.

All of them are built-in Spark expressions, so they run inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF. CRLF comes first so that it counts as one break.
LINE_BREAK = r"\r\n|\r|\n"

# Whitespace as the scorer understands it: every character that Python's str.split() splits at
# (ASCII whitespace, the information separators U+001C-U+001F, NEL, no-break space, the Unicode
# space separators, line and paragraph separators). The zero-width space U+200B is not among them.
WHITESPACE_RUN = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
)

# Leading or trailing ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"

# JSON whitespace, which may surround a raw feed message: space, tab, CR and LF.
JSON_BLANKS = " \t\r\n"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_array(text: Column | str) -> Column:
    """The lines of a text: k breaks give k + 1 lines, empty ones kept; null gives null."""
    return F.split(col_of(text), LINE_BREAK, -1)


def token_array(line: Column | str) -> Column:
    """The tokens of a line, cut at every single space; n spaces give n + 1 tokens."""
    return F.split(col_of(line), " ", -1)


def word_array(line: Column | str) -> Column:
    """The words of a line, cut at runs of whitespace, with no empty words."""
    return F.filter(F.split(col_of(line), WHITESPACE_RUN, -1), lambda w: w != F.lit(""))


def strip_edge_punctuation(word: Column) -> Column:
    return F.regexp_replace(word, EDGE_PUNCTUATION, "")


def count_char(text: Column | str, char: str) -> Column:
    """Occurrences of one character in a text."""
    c = col_of(text)
    return F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))


def is_all_caps(word: Column) -> Column:
    """True when the word has a cased letter and every cased letter is upper case."""
    return (F.upper(word) == word) & (F.lower(word) != word)


def shortest_decimal(x: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, always with a point.

    Spark prints doubles from 0.001 up to 10^7 in plain notation ("0.4926", "1.0") and others in
    scientific notation ("1.0E-4"); the latter are rewritten through an exact decimal.
    """
    c = col_of(x).cast("double")
    text = c.cast("string")
    exact = text.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(exact, "0+$", ""), r"\.$", ".0")
    return F.when(c.isNull(), F.lit(None)).when(
        F.instr(text, "E") > 0, F.coalesce(trimmed, text)
    ).otherwise(text)


def score_dict(compound: Column | str, neg: Column | str, pos: Column | str, neu: Column | str) -> Column:
    """Render four scores as the dictionary of a snapshot line:
    ``{'compound': c, 'neg': n, 'pos': p, 'neu': u}``."""
    return F.concat(
        F.lit("{'compound': "), shortest_decimal(compound),
        F.lit(", 'neg': "), shortest_decimal(neg),
        F.lit(", 'pos': "), shortest_decimal(pos),
        F.lit(", 'neu': "), shortest_decimal(neu),
        F.lit("}"),
    )


def dict_number(dictionary: Column | str, key: str) -> Column:
    """The number stored under a single-quoted key in a snapshot dictionary, else null.

    Keys look like ``'neg': 0.187``; a missing key or a value that is not a decimal number
    gives null.
    """
    raw = F.regexp_extract(col_of(dictionary), r"'" + key + r"'\s*:\s*([^,}\s]*)", 1)
    number = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return F.when(raw.rlike(number), raw.try_cast("double"))
