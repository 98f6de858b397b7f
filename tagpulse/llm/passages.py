"""Passages that documents repeat from one another, exactly or with small changes.

1. Seeds: in every 16 consecutive runs of five words, the run with the smallest hash. A shared passage of
   50 words has at least two of them.
2. Each seed is matched with its origin, the first document that has it, so a passage in a million
   documents gives a million matches and not a million squared. Runs of two and of four neighbouring seeds
   are matched in the same way: where each line of a passage was in another document before, they lead to
   the first document that has the lines together.
3. The matches of a document with one origin are chained: the best chain that goes forward in both texts,
   where skipped words cost. A Fenwick tree over the origin's positions finds each match's predecessor.
4. The words around each chain are fetched from both texts and aligned. A passage is a stretch of 50 words
   or more of which at least four in five are found again in the origin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.groups import whole_groups
from tagpulse.llm.mixture import WORD, WORD_END
from tagpulse.llm.storage import read_documents, saved
from tagpulse.llm.words import mixed, shingles, words

RUN = 5
WINDOW = 16
LEAST_WORDS = 50
SEED_RUNS = (2, 4)  # neighbouring seeds that are also matched together; four at most fit in a place
MARGIN = 40  # words fetched on each side of a chain
MAX_GAP = 80  # a chain ends where a text has no match for more words
MATCH_GAIN, SKIP_COST = 16.0, 0.5


FIRST, LATER, NUMBERED = 0, 1, 2  # kinds of seeds


def occurrences(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal ones come before it."""
    order = np.argsort(keys, kind="stable")
    ordered, at = keys[order], np.arange(len(keys))
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    out = np.empty(len(keys), np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return out


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, positions and kinds of the seeds of a text, given its word hashes.

    A run of words that comes again in the text is a LATER seed with the same key, which can match the first
    place in another text. It is also a NUMBERED seed, with a key of its own for the n-th time, so that the
    copies of a text that repeats itself match in order.
    """
    runs = shingles(hashes, RUN)
    if len(runs) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    keys = runs[at]
    ordinal = occurrences(keys)
    later = ordinal > 0
    numbered = mixed(keys[later] + ordinal[later].astype(np.uint64))
    kinds = np.concatenate([np.where(later, LATER, FIRST), np.full(len(numbered), NUMBERED)])
    return np.concatenate([keys, numbered]), np.concatenate([at, at[later]]), kinds


def _seed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [seeds(hashes) for hashes, _, _ in words(batch.column("text"))]
        keys, at, kinds = (np.concatenate([x[i] for x in found] or [np.zeros(0)]) for i in range(3))
        docs = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found])))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.uint64).view(np.int64)), docs, pa.array(at.astype(np.int32)), pa.array(kinds.astype(np.int8))], ["seed", "doc_id", "at", "kind"])


def _run_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of neighbouring seeds in each text, from rows sorted by document and position.

    The place of a run is the position of its first seed, followed by three bytes with the distances from
    seed to seed.
    """
    for table, _ in whole_groups(batches, "doc_id"):
        keys, doc, at = (table.column(c).to_numpy() for c in ("seed", "doc_id", "at"))
        steps = np.diff(at.astype(np.int64))
        near = (doc[1:] == doc[:-1]) & (steps > 0) & (steps <= MAX_GAP)
        group = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])).astype(np.uint64)
        for n in SEED_RUNS:
            size = len(keys) - n + 1
            if size < 1:
                continue
            place, whole = at[:size].astype(np.int64), np.ones(size, bool)
            for j in range(3):
                place <<= 8
                if j < n - 1:
                    place |= np.where(near[j:j + size], steps[j:j + size], 0)
                    whole &= near[j:j + size]
            runs = shingles(keys.view(np.uint64), n)[whole]
            kinds = np.where(occurrences(mixed(runs + group[:size][whole])) > 0, LATER, FIRST).astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (runs.view(np.int64), doc[:size][whole], place[whole], kinds)], ["seed", "doc_id", "at", "kind"])


def _matched_words(group: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct matches ``(group, own, other)`` of single seeds, sorted, from the places of seeds and runs."""
    steps = [np.column_stack([x >> 24, *(x >> shift & 255 for shift in (16, 8, 0))]) for x in (own, other)]
    held = steps[0] > 0
    held[:, 0] = True
    own, other = (np.cumsum(x, axis=1)[held] for x in steps)
    group = np.repeat(group, held.sum(axis=1))
    order = np.lexsort((other, own, group))
    group, own, other = group[order], own[order], other[order]
    new = np.ones(len(own), bool)
    new[1:] = (group[1:] != group[:-1]) | (own[1:] != own[:-1]) | (other[1:] != other[:-1])
    return group[new], own[new], other[new]


def chains(own: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """The chains of matches ``(own[i], other[i])``, each as rising positions in both texts.

    A chain gains for each match and pays for every word that it skips in either text. Each match is in
    one chain at most. Single matches are no chain, nor are those whose own words all are in better chains.
    ``own`` must be sorted.
    """
    ranks = np.unique(other, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = np.zeros(len(own)), np.full(len(own), -1)
    begin = 0
    for i in range(len(own)):
        while own[begin] < own[i]:  # matches enter the tree once the scan is past their word
            entry, r = (score[begin] + SKIP_COST * (own[begin] + other[begin]), begin), ranks[begin]
            while r <= size:
                tree[r] = max(tree[r], entry)
                r += r & -r
            begin += 1
        best, r = (-np.inf, -1), ranks[i] - 1
        while r:
            best = max(best, tree[r])
            r -= r & -r
        linked = best[0] - SKIP_COST * (own[i] + other[i])
        score[i] = MATCH_GAIN + max(0.0, linked)
        before[i] = best[1] if linked >= 0 else -1
    free, taken, out = np.ones(len(own), bool), np.zeros(len(own), bool), []
    word = np.searchsorted(own, own)
    for end in np.argsort(-score, kind="stable"):
        path = []
        while end >= 0 and free[end]:
            free[end] = False
            path.append(end)
            end = before[end]
        if path:
            path = np.array(path[::-1])
            gaps = np.maximum(np.diff(own[path]), np.diff(other[path])) > MAX_GAP
            for part in np.split(path, np.flatnonzero(gaps) + 1):
                if len(part) > 1 and not taken[word[part]].all():
                    taken[word[part]] = True
                    out.append(part)
    return out


def _chain_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, edges in whole_groups(batches, "doc_id"):
        doc, origin, own, other = (table.column(c).to_numpy() for c in ("doc_id", "origin", "at", "origin_at"))
        inner = np.union1d(edges, np.flatnonzero(origin[1:] != origin[:-1]) + 1)
        doc, origin = doc[inner[:-1]], origin[inner[:-1]]
        group, own, other = _matched_words(np.repeat(np.arange(len(doc)), np.diff(inner)), own, other)
        inner = np.searchsorted(group, np.arange(len(doc) + 1))
        rows = []
        for i, (low, high) in enumerate(zip(inner[:-1], inner[1:], strict=True)):
            if high - low > 1:
                for path in chains(own[low:high], other[low:high]):
                    a, b = own[low:high][path], other[low:high][path]
                    rows.append((doc[i], origin[i], a, b, max(0, a[0] - MARGIN), a[-1] + MARGIN, max(0, b[0] - MARGIN), b[-1] + MARGIN))
        columns = list(zip(*rows, strict=True)) or [()] * 8
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CHAIN.types, strict=True)], _CHAIN.names)


_CHAIN = pa.schema([("doc_id", pa.int64()), ("origin", pa.int64()), ("own_at", pa.list_(pa.int32())), ("other_at", pa.list_(pa.int32())),
                    ("own_first", pa.int32()), ("own_last", pa.int32()), ("other_first", pa.int32()), ("other_last", pa.int32())])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes, cut to 32 bits, of the asked ranges of each text."""
    for batch in batches:
        rows = []
        for doc_id, ranges, (hashes, _, _) in zip(batch.column("id").to_pylist(), batch.column("ranges").to_pylist(), words(batch.column("text")), strict=True):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            rows += [(doc_id, r["first"], r["last"], short[r["first"]:r["last"]].tobytes()) for r in ranges]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int32(), pa.binary()], strict=True)], ["id", "first", "last", "words"])


def aligned(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word of x its partner in y, or -1, when the texts are aligned through a chain of matches.

    Before the first match and after the last, and between matches of one diagonal, words are compared in
    step. Where words were put in or left out, the texts are compared from both ends of the gap.
    """
    partner = np.full(len(x), -1)

    def compare(low: int, high: int, shift: int) -> None:
        low, high = max(low, shift, 0), min(high, len(x), len(y) + shift)
        if low < high:
            at = np.flatnonzero(x[low:high] == y[low - shift:high - shift]) + low
            partner[at] = at - shift

    shifts = a - b
    compare(0, a[0], shifts[0])
    for i in range(len(a) - 1):
        if shifts[i] == shifts[i + 1]:
            compare(a[i], a[i + 1], shifts[i])
        else:
            low, high = x[a[i]:a[i + 1]], y[b[i]:b[i + 1]]
            n = min(len(low), len(high))
            same = low[:n] == high[:n]
            forth = n if same.all() else int(np.argmin(same))
            same = low[::-1][:n - forth] == high[::-1][:n - forth]
            back = n - forth if same.all() else int(np.argmin(same))
            compare(a[i], a[i] + forth, shifts[i])
            compare(a[i + 1] - back, a[i + 1], shifts[i + 1])
    compare(a[-1], len(x), shifts[-1])
    return partner


def stretches(found: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """The longest stretches, ``least`` words or more, of which four words in five are found."""
    out, open_parts = [], [(0, len(found))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < least:
            continue
        total = np.concatenate([[0], np.cumsum(np.where(found[low:high], 1, -4))])
        rise = total - np.minimum.accumulate(total)
        end = int(np.argmax(rise))
        start = int(np.flatnonzero(total[:end + 1] == total[:end + 1].min())[0])
        if rise[end] <= 0:
            continue
        if end - start >= least:
            out.append((low + start, low + end))
        open_parts += [(low, low + start), (low + end, high)]
    return sorted(out)


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            x, y = np.frombuffer(r["own_words"], np.uint32), np.frombuffer(r["other_words"], np.uint32)
            partner = aligned(x, y, np.array(r["own_at"]) - r["own_first"], np.array(r["other_at"]) - r["other_first"])
            for low, high in stretches(partner >= 0):
                rows.append((r["doc_id"], r["own_first"] + low, high - low, int((partner[low:high] >= 0).sum()), r["origin"], r["other_first"] + int(partner[low])))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()], strict=True)],
                                         ["doc_id", "start_word", "n_words", "matched_words", "other_doc_id", "other_start_word"])


def _with_origins(found: DataFrame) -> DataFrame:
    """``found (seed, doc_id, at, kind)`` with the first document that has the seed, and its first place there.

    Seeds that only one document has are left out.
    """
    origins = found.where(F.col("kind") != LATER).groupBy("seed").agg(F.min("doc_id").alias("origin"), F.min_by("at", "doc_id").alias("origin_at"), F.max("doc_id").alias("final")).where("origin < final").drop("final")
    return found.join(origins, "seed").select("seed", "doc_id", "at", "kind", "origin", "origin_at")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of ``docs (doc_id, text)`` that an earlier document, by doc_id, has too.

    ``(doc_id, start_word, n_words, matched_words, other_doc_id, other_start_word)``; words count from 0. The
    first document that has a passage gets no row for it. Repeats within one document, rows that repeat a
    doc_id, and rows without a doc_id or text are left out. Other columns are ignored, and no rows give none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    found = saved(docs.withColumnRenamed("id", "doc_id").mapInArrow(_seed_rows, "seed long, doc_id long, at int, kind byte"), "seeds")
    single = saved(_with_origins(found), "shared_seeds")
    runs = saved(single.where(F.col("kind") != NUMBERED).select("seed", "doc_id", "at").repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(_run_rows, "seed long, doc_id long, at long, kind byte"), "runs")
    places = single.withColumns({c: F.shiftleft(F.col(c).cast("long"), 24) for c in ("at", "origin_at")})
    matches = places.unionByName(_with_origins(runs)).where("doc_id <> origin").select("doc_id", "origin", "at", "origin_at")
    columns = "doc_id long, origin long, own_at array<int>, other_at array<int>, own_first int, own_last int, other_first int, other_last int"
    chained = saved(matches.repartition("doc_id").sortWithinPartitions("doc_id", "origin").mapInArrow(_chain_rows, columns), "chains")

    ranges = chained.select(F.col("doc_id").alias("id"), F.col("own_first").alias("first"), F.col("own_last").alias("last")).unionByName(
        chained.select(F.col("origin").alias("id"), F.col("other_first").alias("first"), F.col("other_last").alias("last"))
    ).distinct()
    asked = ranges.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    slices = saved(docs.join(asked, "id").mapInArrow(_slices, "id long, first int, last int, words binary"), "slices")
    for side, doc in (("own", "doc_id"), ("other", "origin")):
        chained = chained.join(slices.select(F.col("id").alias(doc), F.col("first").alias(f"{side}_first"), F.col("last").alias(f"{side}_last"), F.col("words").alias(f"{side}_words")), [doc, f"{side}_first", f"{side}_last"])
    return chained.mapInArrow(_passages, "doc_id long, start_word int, n_words int, matched_words int, other_doc_id long, other_start_word int").distinct()


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(read_documents(spark, data_dir))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each passage left only in the first document that has it.

    A document that consists of such passages alone goes; all others stay, with ``n_chars`` counted anew.
    """
    cuts = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("cuts")).withColumnRenamed("doc_id", "cut_id")
    rows = docs.select(F.struct("*").alias("doc")).join(cuts, F.col("doc.doc_id") == F.col("cut_id"), "left")
    left = F.filter(F.split("doc.text", WORD_END), lambda _, i: ~F.exists("cuts", lambda c: (i >= c["start_word"]) & (i < c["start_word"] + c["n_words"])))
    rows = rows.withColumn("new_text", F.when(F.col("cuts").isNotNull(), F.array_join(left, "")).otherwise(F.col("doc.text")))
    rows = rows.where(F.col("cuts").isNull() | F.col("new_text").rlike(WORD))
    own = {"text": F.col("new_text"), "n_chars": F.when(F.col("cuts").isNull(), F.col("doc.n_chars")).otherwise(F.length("new_text"))}
    return rows.select(*[(own[c] if c in own else F.col("doc")[c]).alias(c) for c in docs.columns])
