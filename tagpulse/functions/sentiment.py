"""Lexicon and rule based sentiment scores of text lines.

This follows the published rule-based method for social media text of Hutto and Gilbert (VADER,
ICWSM 2014), with a lexicon and a modifier table supplied as Spark tables:

1. Words are the line cut at runs of whitespace. Leading and trailing ASCII punctuation is
   stripped unless the word is itself a lexicon token (emoticons such as ``:)``). Words shorter
   than two characters drop.
2. A word's base valence ``v`` is the lexicon valence of the word as written, else of its lower-cased
   form, else 0. So ``:D`` finds its own entry and ``GOOD`` that of ``good``. For a word with ``v != 0``:

   * its magnitude grows by ``caps_boost`` if the word is all capitals and some other word is not;
   * each booster or dampener one, two or three words before adds its scalar to the magnitude,
     scaled by 1, 0.95 and 0.9 with distance;
   * a negation one to three words before multiplies ``v`` by the negation scalar;
   * with a contrast word (``but``, any case) in the line, words before its first occurrence are
     weighted 0.5 and words after it 1.5.

3. ``s`` is the sum of the valences. If ``s != 0`` its magnitude grows by ``exclaim_boost`` per
   ``!`` in the line, for at most four. ``compound = s / sqrt(s^2 + alpha)``, rounded to 4 places.
4. Positive mass is the sum of ``|v| + 1`` over positive words, negative mass likewise over
   negative words, and the larger of the two takes the ``!`` emphasis; neutral mass is the number
   of zero words. ``pos``, ``neg`` and ``neu`` are the shares of the total mass to 3 places.
   Rounding is half up; a line without words scores 0 in all four fields; null text gives nulls.

Scoring is row-local, so a stream can aggregate the scores directly and a batch job needs no shuffle to score.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tagpulse.functions.lookup import MAX_ENTRIES, LiteralLookup
from tagpulse.functions.scoring import SUMS, sums_of_batches
from tagpulse.functions.text import (
    WHITESPACE_RUN,
    col_of,
    count_char,
    is_all_caps,
    strip_edge_punctuation,
)

SUM_TYPES = {name: DoubleType() if kind == "double" else IntegerType() for name, kind in SUMS.items()}
SCORE_FIELDS = ("compound", "neg", "pos", "neu")
# A token with leading or trailing ASCII punctuation (Python's own test, for the lexicon rows).
EDGE_PATTERN = re.compile("^[" + re.escape(string.punctuation) + "]|[" + re.escape(string.punctuation) + "]$")


@dataclass
class SentimentRules:
    """The constants of the scoring rules (published values of the method)."""

    caps_boost: float = 0.733
    exclaim_boost: float = 0.292
    max_exclaims: int = 4
    alpha: float = 15.0
    distance_factors: tuple[float, float, float] = (1.0, 0.95, 0.9)
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    compound_places: int = 4
    share_places: int = 3


@dataclass
class SentimentModel:
    """A lexicon with its modifier words, ready to score lines.

    ``ids`` maps each lexicon token and lower-cased modifier to a position from 1; ``valences``,
    ``boosts`` and ``negations`` hold, at that position, the word's lexicon valence, its booster
    or dampener scalar and its negation scalar (0 when it has none). Position 0 stands for every
    other word and holds zeros. ``emoticons`` are the lexicon tokens that keep their edge
    punctuation, and ``cased`` those with capitals, which are looked up as written.
    """

    ids: LiteralLookup
    valences: tuple[float, ...]
    boosts: tuple[float, ...]
    negations: tuple[float, ...]
    emoticons: tuple[str, ...]
    cased: tuple[str, ...] = ()
    rules: SentimentRules = field(default_factory=SentimentRules)

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame,
                    rules: SentimentRules | None = None) -> "SentimentModel":
        """``lexicon`` has ``token, valence``; ``modifiers`` has ``token, kind, scalar`` with kind
        ``negation``, ``booster`` or ``dampener``. Both are small fixed tables; a repeated token
        keeps its first row."""
        lex_rows = lexicon.select("token", "valence").limit(MAX_ENTRIES + 1).collect()
        mod_rows = modifiers.select("token", "kind", "scalar").limit(MAX_ENTRIES + 1).collect()
        if len(lex_rows) + len(mod_rows) > MAX_ENTRIES:
            raise ValueError(f"lexicon and modifiers have more than {MAX_ENTRIES} rows")
        info: dict[str, list[float]] = {}
        for r in sorted(lex_rows, key=lambda r: r.token or ""):
            if r.token is not None and r.valence is not None:
                info.setdefault(r.token, [float(r.valence), 0.0, 0.0])
        for r in sorted(mod_rows, key=lambda r: r.token or ""):
            if r.token is None or r.scalar is None:
                continue
            entry = info.setdefault(r.token.lower(), [0.0, 0.0, 0.0])
            if r.kind in ("booster", "dampener") and entry[1] == 0.0:
                entry[1] = float(r.scalar)
            elif r.kind == "negation" and entry[2] == 0.0:
                entry[2] = float(r.scalar)
        cased = sorted(t for t in info if t != t.lower())
        for token in cased:  # a modifier stays one when the lexicon also lists it with capitals
            info[token][1:] = info.get(token.lower(), [0.0, 0.0, 0.0])[1:]
        words = sorted(info)
        spark = lexicon.sparkSession
        table = spark.createDataFrame([(w, i) for i, w in enumerate(words, 1)], "token STRING, id INT")
        emoticons = sorted(r.token for r in lex_rows if r.token is not None and EDGE_PATTERN.search(r.token))
        return cls(
            ids=LiteralLookup(table, "token", "id", "int"),
            valences=(0.0, *[info[w][0] for w in words]),
            boosts=(0.0, *[info[w][1] for w in words]),
            negations=(0.0, *[info[w][2] for w in words]),
            emoticons=tuple(emoticons),
            cased=tuple(cased),
            rules=rules or SentimentRules(),
        )

    def weigh(self, df: DataFrame, line: str = "line") -> DataFrame:
        """Add the words of column ``line`` with their weights, as arrays of equal length:

        * ``_words``: each word as the tables list it, that is lower-cased unless the lexicon holds it with capitals;
        * ``_unknown``: the word if neither table holds it and it isn't the contrast word, else null;
        * ``_base``: its lexicon valence, else 0;
        * ``_weights``: the valence after every rule about neighbouring words.

        ``_exclaims`` is the number of '!' that count. Columns that a caller doesn't read are not computed.

        The word arrays are computed in their own projections so that later steps read them
        instead of recomputing them per element. Each word is hashed once, to its position in
        the word tables; its valence and modifier scalars are then read by position.
        """
        r = self.rules
        text = col_of(line)
        keep = [F.col(c) for c in df.columns]
        emoticons = list(self.emoticons)

        def unpunctuated(w: Column) -> Column:
            if not emoticons:
                return strip_edge_punctuation(w)
            return F.when(w.isin(emoticons), w).otherwise(strip_edge_punctuation(w))

        def listed(w: Column) -> Column:
            if not self.cased:
                return F.lower(w)
            return F.when(w.isin(list(self.cased)), w).otherwise(F.lower(w))

        def table(values: tuple[float, ...]) -> Column:
            return F.lit(np.array(values))  # one literal, where a list would make a node of each value

        valences, boosts, negations = table(self.valences), table(self.boosts), table(self.negations)
        words = F.filter(F.transform(F.split(text, WHITESPACE_RUN, -1), unpunctuated), lambda w: F.length(w) >= 2)
        staged = df.select(*keep, words.alias("_sw"), F.least(count_char(text, "!"), F.lit(r.max_exclaims)).alias("_sx"))
        staged = staged.select(*keep, "_sx", "_sw", F.transform("_sw", listed).alias("_sl"))
        staged = staged.select(
            *keep, "_sx", "_sw", "_sl",
            F.transform("_sl", lambda w: F.coalesce(self.ids.get(w), F.lit(0)) + F.lit(1)).alias("_si"),
            F.array_position(F.transform("_sw", F.lower), r.contrast_word).alias("_sbut"),
            (~F.forall("_sw", is_all_caps)).alias("_smix"),
        )
        staged = staged.select(
            *keep, "_sx", "_sbut", "_smix", "_sl",
            F.transform("_sl", lambda w, i: F.when((F.element_at("_si", i + 1) == 1) & (w != r.contrast_word), w)).alias("_unknown"),
            F.transform("_sw", is_all_caps).alias("_su"),
            F.transform("_si", lambda i: F.element_at(valences, i)).alias("_sv0"),
            F.transform("_si", lambda i: F.element_at(boosts, i)).alias("_sb"),
            F.transform("_si", lambda i: F.element_at(negations, i)).alias("_sg"),
        )

        b, g, u, but = F.col("_sb"), F.col("_sg"), F.col("_su"), F.col("_sbut")
        mixed_case = F.col("_smix")
        f1, f2, f3 = r.distance_factors

        def before(arr: Column, i: Column, d: int) -> Column:
            # the value d places before position i (0-based), else null
            return F.when(i >= d, F.element_at(arr, i - d + 1))

        def adjusted(x: Column, i: Column) -> Column:
            caps = F.when(F.element_at(u, i + 1) & mixed_case, F.lit(r.caps_boost)).otherwise(F.lit(0.0))
            boost1 = F.coalesce(before(b, i, 1) * F.lit(f1), F.lit(0.0))
            boost2 = F.coalesce(before(b, i, 2) * F.lit(f2), F.lit(0.0))
            boost3 = F.coalesce(before(b, i, 3) * F.lit(f3), F.lit(0.0))
            magnitude = F.abs(x) + caps + boost1 + boost2 + boost3
            negated = F.coalesce(
                F.when(before(g, i, 1) != 0, before(g, i, 1)),
                F.when(before(g, i, 2) != 0, before(g, i, 2)),
                F.when(before(g, i, 3) != 0, before(g, i, 3)),
                F.lit(1.0),
            )
            contrast = (
                F.when(but == 0, F.lit(1.0))
                .when(i + 1 < but, F.lit(r.before_contrast))
                .when(i + 1 > but, F.lit(r.after_contrast))
                .otherwise(F.lit(1.0))
            )
            return F.when(x == 0, F.lit(0.0)).otherwise(F.signum(x) * magnitude * negated * contrast)

        return staged.select(
            *keep, F.col("_sl").alias("_words"), "_unknown", F.col("_sv0").alias("_base"),
            F.transform("_sv0", adjusted).alias("_weights"), F.col("_sx").alias("_exclaims"),
        )

    def score(self, df: DataFrame, line: str = "line", prefix: str = "", gaps: str | None = None) -> DataFrame:
        """Add ``compound, neg, pos, neu`` (each prefixed by ``prefix``) scoring column ``line``. A column named ``gaps``
        comes before them if wanted: the line's different words, in lower case, that neither table holds.

        The words are weighed in Arrow batches, which is many times faster than ``weigh``. Callers that need the words themselves
        use that.
        """
        entries = dict(zip(sorted(self.ids.keys), zip(self.valences[1:], self.boosts[1:], self.negations[1:], strict=True), strict=True))
        kept = df.schema.fields + ([StructField(gaps, ArrayType(StringType()))] if gaps else [])
        schema = StructType(kept + [StructField(name, kind) for name, kind in SUM_TYPES.items()])
        summed = df.mapInArrow(sums_of_batches(line, entries, self.emoticons, self.rules, gaps), schema)
        return summed.select(*[F.col(f.name) for f in kept], *final_scores(*[F.col(c) for c in SUM_TYPES], self.rules, prefix))

    def sum_up(self, weighed: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
        """The scores of lines whose words ``weigh`` has weighed, with the given columns."""
        r = self.rules
        keep = [F.col(c) for c in columns]
        v = F.col("_weights")
        total = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
        pos_mass = F.aggregate(v, F.lit(0.0), lambda acc, x: F.when(x > 0, acc + (x + F.lit(1.0))).otherwise(acc))
        neg_mass = F.aggregate(v, F.lit(0.0), lambda acc, x: F.when(x < 0, acc + (x - F.lit(1.0))).otherwise(acc))
        neutral = F.size(F.filter(v, lambda x: x == 0)).cast("double")
        staged = weighed.select(
            *keep, F.col("_exclaims").alias("_sx"), F.size(v).alias("_sn"), total.alias("_st"),
            pos_mass.alias("_sp"), neg_mass.alias("_sq"), neutral.alias("_sz"),
        )
        return staged.select(
            *keep,
            *final_scores(F.col("_st"), F.col("_sp"), F.col("_sq"), F.col("_sz"), F.col("_sn"), F.col("_sx"), r, prefix),
        )


def final_scores(total: Column, pos_mass: Column, neg_mass: Column, neutral: Column, n_words: Column,
                 exclaims: Column, r: SentimentRules, prefix: str = "") -> list[Column]:
    """compound, neg, pos and neu from a line's valence sum, its positive and (negative-signed)
    negative masses, its count of zero words, its number of words and its count of '!'."""
    emphasis = exclaims * F.lit(r.exclaim_boost)
    s = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(total)
    p2 = F.when(pos_mass > F.abs(neg_mass), pos_mass + emphasis).otherwise(pos_mass)
    q2 = F.when(pos_mass < F.abs(neg_mass), neg_mass - emphasis).otherwise(neg_mass)
    mass = p2 + F.abs(q2) + neutral
    zero = F.lit(0.0)
    compound = F.when(n_words == 0, zero).otherwise(F.round(s / F.sqrt(s * s + F.lit(r.alpha)), r.compound_places))
    neg = F.when(n_words == 0, zero).otherwise(F.round(F.abs(q2 / mass), r.share_places))
    pos = F.when(n_words == 0, zero).otherwise(F.round(F.abs(p2 / mass), r.share_places))
    neu = F.when(n_words == 0, zero).otherwise(F.round(F.abs(neutral / mass), r.share_places))
    return [compound.alias(prefix + "compound"), neg.alias(prefix + "neg"), pos.alias(prefix + "pos"), neu.alias(prefix + "neu")]
