"""Sums of word valences per line, computed on whole Arrow batches.

The rules are those of ``tagpulse.functions.sentiment``. All words of a batch lie in one array, and every rule about neighbouring
words is a shift of it. What a word contributes by itself is looked up once for each distinct word.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

SUMS = {"_st": "double", "_sp": "double", "_sq": "double", "_sz": "double", "_sn": "int", "_sx": "int"}
# Rare words are mostly seen once, so more than this would fill each worker's memory without saving time.
CACHED_WORDS = 100_000


class WordTable:
    """Valence, modifier scalars, capitals and contrast of each distinct word as written, by its number."""

    def __init__(self, entries: dict[str, tuple[float, float, float]], emoticons: Iterable[str], contrast_word: str):
        self.entries, self.emoticons, self.contrast_word = entries, frozenset(emoticons), contrast_word
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.gaps: dict[str, str] = {}
        self.rows = np.zeros((0, 6))

    def row(self, written: str) -> tuple[float, ...]:
        """Whether the word counts, its valence, its scalars, whether it is all capitals, and whether it is the contrast word.
        A word that counts but is in no table is noted in ``gaps``, in lower case."""
        word = written if written in self.emoticons else written.strip(string.punctuation)
        lower = word.lower()
        if len(word) >= 2 and word not in self.entries and lower not in self.entries and lower != self.contrast_word:
            self.gaps[written] = lower
        own = self.entries.get(word) or self.entries.get(lower, (0.0, 0.0, 0.0))
        return len(word) >= 2, *own, word.upper() == word != lower, lower == self.contrast_word

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self.numbers) > CACHED_WORDS:
            self.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, np.array([self.row(w) for w in new], float)])
        return self.rows[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))]


def line_sums(lines: list[str | None], table: WordTable, rules) -> list[np.ndarray]:
    """For each line: the sum of its valences, the positive and negative masses, the zero words, all words, and its '!'."""
    words = [(line or "").split() for line in lines]
    line = np.repeat(np.arange(len(lines)), [len(w) for w in words])
    rows = table.look_up(list(chain.from_iterable(words)))
    counts = rows[:, 0] > 0
    line, (valence, boost, negation, capitals, contrast) = line[counts], rows[counts, 1:].T
    n_words = np.bincount(line, minlength=len(lines))
    place = np.arange(len(line)) - (np.cumsum(n_words) - n_words)[line]

    mixed = np.bincount(line, 1 - capitals, len(lines)) > 0
    turn = np.full(len(lines), -1)
    at = np.flatnonzero(contrast)[::-1]
    turn[line[at]] = place[at]  # the first one is written last

    at = np.flatnonzero(valence)
    own, i, value = line[at], place[at], valence[at]
    magnitude = np.abs(value) + np.where((capitals[at] > 0) & mixed[own], rules.caps_boost, 0.0)
    negated = np.ones(len(at))
    for d, factor in enumerate(rules.distance_factors, 1):
        magnitude = magnitude + np.where(i >= d, boost[np.maximum(at - d, 0)], 0.0) * factor
    for d in range(len(rules.distance_factors), 0, -1):  # the nearest negation counts
        before = np.where(i >= d, negation[np.maximum(at - d, 0)], 0.0)
        negated = np.where(before != 0, before, negated)
    weight = np.where((turn[own] < 0) | (i == turn[own]), 1.0, np.where(i < turn[own], rules.before_contrast, rules.after_contrast))
    value = np.sign(value) * magnitude * negated * weight

    def total(chosen: np.ndarray, extra: float = 0.0) -> np.ndarray:
        return np.bincount(own[chosen], value[chosen] + extra, len(lines))  # adds in the order of the words

    zero = n_words - np.bincount(own[value != 0], minlength=len(lines))
    exclaims = np.array([min((x or "").count("!"), rules.max_exclaims) for x in lines], np.int32)
    return [total(value != 0), total(value > 0, 1.0), total(value < 0, -1.0), zero.astype(float), n_words.astype(np.int32), exclaims]


def line_gaps(lines: list[str | None], table: WordTable) -> list[list[str]]:
    """For each line, the different words that are in no table. ``line_sums`` must have seen the lines just before."""
    return [list(dict.fromkeys(table.gaps[w] for w in (line or "").split() if w in table.gaps)) for line in lines]


def sums_of_batches(column: str, entries: dict[str, tuple[float, float, float]], emoticons: Iterable[str], rules, gaps: str | None = None) -> Callable:
    """A function for ``mapInArrow`` that adds the columns ``SUMS`` for the lines in ``column``, and ``line_gaps`` as the column ``gaps``."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(entries, emoticons, rules.contrast_word)
        for batch in batches:
            if not len(batch):
                continue
            lines = batch.column(column)
            missing = lines.is_null().to_numpy(zero_copy_only=False)
            kinds = [pa.float64() if kind == "double" else pa.int32() for kind in SUMS.values()]
            texts = lines.to_pylist()
            sums = [pa.array(x, mask=missing).cast(kind) for x, kind in zip(line_sums(texts, table, rules), kinds, strict=True)]
            words = [pa.array(line_gaps(texts, table), pa.list_(pa.string()))] if gaps else []
            yield pa.RecordBatch.from_arrays([*batch.columns, *words, *sums], [*batch.schema.names, *([gaps] if gaps else []), *SUMS])

    return add
