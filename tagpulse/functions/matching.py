"""Finding which of many terms occur in a text.

A few terms are searched one by one with built-in functions. Beyond ``INLINE_TERMS`` an automaton reads each text once for all
terms together, so the time per text hardly depends on their number. It runs in Arrow batches, and each task builds it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.functions.text import col_of

INLINE_TERMS = 200


def _matcher(terms: tuple[str, ...]) -> Callable[[str | None], str | None]:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        if term and term not in automaton:
            automaton.add_word(term, i)
    automaton.make_automaton()
    anywhere = terms.index("") if "" in terms else len(terms)

    def first(text: str | None) -> str | None:
        if text is None:
            return None
        i = min((i for _, i in automaton.iter(text)), default=len(terms))
        i = min(i, anywhere)
        return terms[i] if i < len(terms) else None

    return first


def _inlined(text: Column, terms: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in terms], F.lit(None).cast("string"))


def first_match(text: Column | str, terms: Iterable[str]) -> Column:
    """The first of the terms that occurs in the text, case-sensitive; null when none does or the text is null."""
    terms = tuple(terms)
    if len(terms) <= INLINE_TERMS:
        return _inlined(col_of(text), terms)

    @F.pandas_udf("string")
    def match(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        first = _matcher(terms)
        for batch in texts:
            yield pd.Series([first(t) for t in batch], dtype=object)

    return match(col_of(text))


def first_matches(texts: Column | str, terms: Iterable[str]) -> Column:
    """``first_match`` for each text of an array; null for a null array."""
    terms = tuple(terms)
    if len(terms) <= INLINE_TERMS:
        return F.transform(col_of(texts), lambda text: _inlined(text, terms))

    @F.pandas_udf("array<string>")
    def match(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        first = _matcher(terms)
        for batch in arrays:
            yield pd.Series([None if a is None else [first(t) for t in a] for a in batch], dtype=object)

    return match(col_of(texts))
