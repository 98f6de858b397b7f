"""Text quality scored by a generalised additive model with pairwise interactions.

The model is a set of lookup tables: one per feature and one for each of a few pairs of features. Boosting
visits the features in turn, again and again, and adds a shallow tree over one feature's bins to its table
(Lou et al., "Accurate intelligible models with pairwise interactions", KDD 2013). Then the pairs that
explain most of what is left get tables in the same way. Scoring is bin lookups and additions over whole
columns.

The features describe the form of a text, whatever its language: the mix of characters, the length and
variety of its words, and repetition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents, saved
from tagpulse.llm.words import shingles, text_buffers, words

FEATURES = ["log_words", "word_bytes", "distinct_words", "top_word", "distinct_runs", "upper_case", "symbols", "digits", "marks", "line_breaks", "symbol_ends"]
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3

_upper, _letter, _digit, _mark, _symbol = (np.zeros(256, bool) for _ in range(5))
_upper[65:91] = _letter[65:91] = _letter[97:123] = _letter[128:] = True
_digit[48:58] = True
_mark[[ord(c) for c in ".,;:?'\"()-"]] = True
_symbol[33:127] = ~(_letter | _digit | _mark)[33:127]


def text_features(column: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text; texts without words get zeros."""
    data, offsets = text_buffers(column)
    rows = np.zeros((len(offsets) - 1, len(FEATURES)))
    for i, (hashes, starts, ends) in enumerate(words(column)):
        if not len(hashes):
            continue
        text, n = data[offsets[i]:offsets[i + 1]], len(hashes)
        counts = np.bincount(text, minlength=256)
        solid = (ends - starts).sum()
        runs = shingles(hashes)
        _, repeats = np.unique(hashes, return_counts=True)
        rows[i] = (
            np.log1p(n), solid / n, len(repeats) / n, repeats.max() / n, len(np.unique(runs)) / len(runs),
            counts[_upper].sum() / max(1, counts[_letter].sum()), counts[_symbol].sum() / solid, counts[_digit].sum() / solid,
            counts[_mark].sum() / solid, counts[10] / n, _symbol[text[ends - 1]].mean(),
        )
    return rows


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and per chosen pair, and the constant term."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for rows of features."""
        bins = self.bins(rows)
        total = np.full(len(rows), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _cut(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 5.0) -> np.ndarray:
    """The steps of a regression tree over ordered bins, fitted to summed gradients and weights."""
    low = np.cumsum(gradient)[:-1] ** 2 / (np.cumsum(weight)[:-1] + ridge)
    high = np.cumsum(gradient[::-1])[::-1][1:] ** 2 / (np.cumsum(weight[::-1])[::-1][1:] + ridge)
    if not depth or not len(low) or (low + high).max() <= gradient.sum() ** 2 / (weight.sum() + ridge) + 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))
    at = int(np.argmax(low + high)) + 1
    return np.concatenate([_cut(gradient[:at], weight[:at], depth - 1), _cut(gradient[at:], weight[at:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray, ridge: float = 5.0) -> tuple[float, np.ndarray]:
    """The best split of a table of bins into four quadrants: its gain and their steps."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = [[x, x[:, -1:] - x, x[-1:, :] - x, x[-1, -1] - x[:, -1:] - x[-1:, :] + x] for x in (g, w)]
    gain = sum(a**2 / (b + ridge) for a, b in zip(*parts, strict=True))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    steps = [a[i, j] / (b[i, j] + ridge) for a, b in zip(*parts, strict=True)]
    table = np.empty_like(gradient)
    table[:i, :j], table[:i, j:], table[i:, :j], table[i:, j:] = steps
    return float(gain[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + ridge)), table


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 3, rate: float = 0.3, bins: int = 32) -> AdditiveModel:
    """Fits the tables to rows of features and labels 0 and 1. Without rows every score is 0.5."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(labels):
        return model
    binned = model.bins(rows)
    total = np.full(len(labels), model.base)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, labels - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _cut(*sums(binned[:, i], len(table)), depth=2)
            table += step
            total += step[binned[:, i]]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return tuple(x.reshape(shape) for x in sums(binned[:, i] * shape[1] + binned[:, j], shape[0] * shape[1]))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -_quadrants(*cells(*p))[0])
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[:pairs]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * _quadrants(*cells(i, j))[1]
            table += step
            total += step[binned[:, i], binned[:, j]]
    return model


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))], ["doc_id", "features"])


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs (doc_id, text)``.

    The model learns ``labels (doc_id, quality)`` from at most ``max_rows`` labelled documents, chosen by a
    hash of the id, none of them held out. Null labels are left out. ``predicted`` is 1 from KEEP_SCORE on.
    Null and empty texts are scored by the features of an empty text. Repeated rows get equal scores. Other
    columns are never read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = saved(docs.mapInArrow(_features, "doc_id long, features array<double>"), "text_features")
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("quality")).where(~held_out())
    sample = table.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows).toPandas()
    rows = np.stack(sample["features"].to_list()) if len(sample) else np.zeros((0, len(FEATURES)))
    model = fit_additive_model(rows, sample["quality"].to_numpy(float))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(features))], ["doc_id", "score"])

    scored = table.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return quality_scores(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose text is predicted to be of low quality.

    A doc_id with several texts goes if one of them is rejected. Rows without a doc_id stay.
    """
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
