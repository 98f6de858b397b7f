"""Word sequences that occur together more often than chance, by sorting suffix pointers.

1. Words are counted. Those below the frequency limit end every phrase, so a fixed-size bitmap of the others
   is sent to all tasks; a chance hit in it costs time, never a phrase.
2. Every place where a phrase can begin gives a suffix of up to five words. Equal suffixes of a block of texts
   are counted once, so that a passage found in a third of all texts stays small.
3. Suffixes are routed by their leading words, in ranges of about equal size whose borders come from a sample. A block's
   suffixes for one range travel together, in order and compressed. Pointers to the suffixes of a range are sorted by
   multikey three-way quicksort: a partition of suffixes that begin with the same words is a phrase, and its size is the
   phrase's count. Partitions below the limit are abandoned unsorted.
4. A phrase can lie across the border of two ranges. Partitions with the first or the last suffix of
   a range are therefore never abandoned, and their counts are added up.
"""

from __future__ import annotations

import bisect
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents, saved
from tagpulse.llm.words import text_buffers

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
BLOCK_BYTES = 1 << 21
RANGE_ROWS = 1 << 19
SAMPLED_PER_RANGE, SAMPLED_EVERY, BORDER_BYTES = 100, 50, 64
BITMAP_BITS = 1 << 27
HASH_SEED = 42  # of Spark's xxhash64
SCORE = "(cast(a as decimal(18)) * cast(1000 * n as decimal(19))) div (cast(l as decimal(18)) * cast(r as decimal(18)))"

# Words are joined by the byte 0, which sorts before all others; the control characters 0 to 8 move up by one to make room.
JOINER = b"\0"
_stored = bytes.maketrans(string.ascii_uppercase.encode() + bytes(range(9)), string.ascii_lowercase.encode() + bytes(range(1, 10)))
_shown = bytes.maketrans(JOINER + bytes(range(1, 10)), b" " + bytes(range(9)))
_codes = np.frombuffer(_stored, np.uint8)
_gap = np.isin(np.arange(256), [*b" \t.,;:!?\n\x0b\x0c\r"])
_stop = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """For blocks of texts: each word's row, whether the next word continues its piece, its number, and the words by number."""
    data, offsets = text_buffers(batch.column("text"))
    first = 0
    while first < len(batch):
        last = min(max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1), len(batch))
        part, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        begins = np.zeros(len(part) + 1, bool)
        begins[edges] = True
        solid = ~_gap[part]
        before = np.concatenate([[False], solid[:-1]]) & ~begins[:-1]
        starts = np.flatnonzero(solid & ~before)
        if len(starts):
            # Without the gaps, the words lie one behind the other.
            ends = np.append((np.cumsum(solid) - solid)[starts], solid.sum()).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(_codes[part[solid]])]).dictionary_encode()
            piece = np.cumsum(_stop[part] | begins[:-1])[starts]
            yield (first + np.searchsorted(edges, starts, "right") - 1, np.append(piece[1:] == piece[:-1], False),
                   words.indices.to_numpy().astype(np.int64), words.dictionary)
        first = last


def _languages(batch: pa.RecordBatch) -> tuple[np.ndarray, list[str]]:
    """The number of each row's language, and the languages in order of their bytes."""
    lang = batch.column("lang").dictionary_encode()
    names = lang.dictionary.to_pylist()
    languages = sorted(names, key=str.encode)
    number = {x: i for i, x in enumerate(languages)}
    return np.array([number[x] for x in names], np.int64)[lang.indices.to_numpy()], languages


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, languages = _languages(batch)
        for row, _, word, words in _word_blocks(batch):
            found, n = np.unique(lang[row] * len(words) + word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([languages[i] for i in found // len(words)], pa.string()), words.take(pa.array(found % len(words))).cast(pa.binary()), pa.array(n)], ["lang", "word", "n"])


def _block_suffixes(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[tuple[list[str], np.ndarray, pa.Array, np.ndarray]]:
    """Distinct suffixes of two to five words that are marked in the bitmap, in order of language and bytes, with their counts."""
    lang, languages = _languages(batch)
    for row, joined, word, words in _word_blocks(batch):
        order = pc.sort_indices(words).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(1, len(order) + 1)
        bits = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words.to_pylist()), np.uint64, len(words)) % BITMAP_BITS
        known = ((frequent[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).astype(bool)[word]
        joined = joined & known & np.append(known[1:], False)
        at = np.flatnonzero(joined)
        if not len(at):
            continue
        following, alive = [rank[word[at]]], np.ones(len(at), bool)
        for k in range(1, LONGEST):
            alive = alive & joined[np.minimum(at + k - 1, len(word) - 1)]
            following.append(np.where(alive, rank[word[np.minimum(at + k, len(word) - 1)]], 0))
        keys = [(x << 32) | y for x, y in zip([lang[row[at]], *following[1::2]], following[::2], strict=True)]
        ordered = np.lexsort(keys[::-1])
        keys = [k[ordered] for k in keys]
        new = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))
        first, *others = [part for k in keys for part in (k[new] >> 32, k[new] & 0xFFFFFFFF)]
        sorted_words = words.take(pa.array(order))
        columns = [sorted_words.take(pa.array(c - 1, mask=c == 0)) for c in others]
        suffixes = pc.binary_join_element_wise(*columns, pa.scalar(JOINER, pa.large_binary()), null_handling="skip")
        yield languages, first, suffixes, np.diff(np.append(new, len(at)))


def _sample(frequent: np.ndarray) -> Callable:
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for languages, lang, suffixes, _ in _block_suffixes(batch, frequent):
                some = np.arange(len(lang) * 5 // 8 % SAMPLED_EVERY, len(lang), SAMPLED_EVERY)
                yield pa.RecordBatch.from_arrays([pa.array([languages[i] for i in lang[some]], pa.string()), pc.binary_slice(suffixes.take(pa.array(some)), 0, BORDER_BYTES).cast(pa.binary())], ["lang", "suffix"])

    return sample


def _deal(frequent: np.ndarray, borders: list[tuple[bytes, bytes]]) -> Callable:
    """The suffixes of a block that fall between the same borders, packed into one row."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in batches:
            for languages, lang, suffixes, n in _block_suffixes(batch, frequent):
                cuts = {bisect.bisect_left(range(len(n)), border, key=lambda i: (languages[lang[i]].encode(), suffixes[i].as_py())): k + 1 for k, border in enumerate(borders)}
                cuts = {0: 0} | cuts
                starts = np.union1d(np.flatnonzero(np.diff(lang)) + 1, sorted(cuts)).astype(int)
                starts = starts[starts < len(n)]
                part = np.maximum.accumulate([cuts.get(x, 0) for x in starts.tolist()])
                rows = []
                for x, y in zip(starts.tolist(), [*starts[1:].tolist(), len(n)], strict=True):
                    text = b"\n".join(suffixes[x:y].to_pylist())
                    rows.append((languages[lang[x]], packer.compress(text), packer.compress(n[x:y].astype("<i8").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.binary(), pa.binary()), strict=True))], ["part", "lang", "suffixes", "counts"])

    return deal


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefixes that columns of ``keys`` share, as (one such column, length of the prefix, total weight).

    Columns end with zeros. Multikey quicksort: pointers to columns are parted by whether their next key is less than, equal to or
    greater than a pivot, all partitions in one step. Those of a weight under ``least`` are abandoned, except with a column marked in ``kept``.
    """
    random = np.random.default_rng(len(weights))
    columns, sizes, depths = np.arange(len(weights)), np.array([len(weights)]), np.array([0])
    found = [(np.zeros(0, np.int64),) * 3]
    while len(columns):
        group = np.repeat(np.arange(len(sizes)), sizes)
        middle = np.cumsum(sizes) - sizes + (random.random(len(sizes)) * sizes).astype(np.int64)
        pivots = keys[depths, columns[middle]]
        key, pivot = keys[depths[group], columns], pivots[group]
        parts = []
        for side in (key < pivot, (key == pivot) & (pivot > 0), key > pivot):
            inside, own = columns[side], group[side]
            size = np.bincount(own, minlength=len(sizes))
            weight = np.bincount(own, weights[inside], len(sizes)).astype(np.int64)
            stays = (size > 0) & ((weight >= least) | (np.bincount(own, kept[inside], len(sizes)) > 0))
            inside, size, depth = inside[stays[own]], size[stays], depths[stays]
            if len(parts) == 1:
                depth = depth + 1
                found.append((inside[np.cumsum(size) - size], depth, weight[stays]))
                open_ = depth < len(keys)
                inside, size, depth = inside[np.repeat(open_, size)], size[open_], depth[open_]
            parts.append((inside, size, depth))
        columns, sizes, depths = (np.concatenate(x) for x in zip(*parts, strict=True))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _shown_texts(stored: list[bytes]) -> pa.Array:
    return pa.array([x.translate(_shown).decode() for x in stored], pa.string())


def _count_phrases(least: int) -> Callable:
    def count(rows: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [unpack(x) for x in rows.column("suffixes").to_pylist()]
        weights = [np.frombuffer(unpack(x), "<i8") for x in rows.column("counts").to_pylist()]
        suffix = pc.split_pattern(pa.array([b"\n".join(texts)], pa.large_binary()), b"\n").flatten()
        texts, names = None, rows.column("lang").to_pylist()
        languages = sorted(set(names), key=str.encode)
        lang = np.repeat([languages.index(x) for x in names], [len(x) for x in weights])

        words = pc.split_pattern(suffix, JOINER)
        size = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        keys = np.zeros((LONGEST + 1, len(lang)), np.int32)
        keys[0] = lang + 1
        row = np.repeat(np.arange(len(lang)), size)
        keys[1 + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size), row] = coded.indices.to_numpy() + 1

        edges = np.zeros(len(lang), bool)
        for edge, outer in (("min", lang.min()), ("max", lang.max())):
            outer = np.flatnonzero(lang == outer)
            own = suffix.take(pa.array(outer))
            edges[outer[pc.index(own, pc.min_max(own)[edge]).as_py()]] = True

        column, depth, n = frequent_prefixes(keys, np.concatenate(weights), least, edges)
        phrases = depth > 2
        column, depth, n = column[phrases], depth[phrases], n[phrases]
        texts = coded.dictionary.to_pylist()
        found = [JOINER.join(texts[w - 1] for w in k[1:d]) for k, d in zip(keys[:, column].T.tolist(), depth.tolist(), strict=True)]
        return pa.table({"lang": pa.array([languages[i] for i in lang[column]], pa.string()), "phrase": _shown_texts(found), "n": n})

    return count


def _show_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("lang"), _shown_texts(batch.column("word").to_pylist()), batch.column("n")], ["lang", "phrase", "n"])


def _bitmap(words: DataFrame) -> np.ndarray:
    """One bit per hash value, set for those of ``words``: 16 MB however many words there are."""
    bit = F.pmod(F.xxhash64("word"), F.lit(BITMAP_BITS)) + 1
    chunks = words.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // 8 // 4096, 4096), np.uint8)
    for chunk, bits in chunks.collect():
        bitmap[chunk - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _borders(texts: DataFrame, frequent: np.ndarray, total: int) -> list[tuple[bytes, bytes]]:
    """Borders between ranges of about RANGE_ROWS suffixes, from a sample of the texts. They decide who counts a phrase, not its count."""
    ranges = total // RANGE_ROWS + 1
    share = min(1.0, ranges * SAMPLED_PER_RANGE * SAMPLED_EVERY / max(total, 1))
    sample = texts.sample(share, seed=1).mapInArrow(_sample(frequent), "lang string, suffix binary")
    sample = sorted((lang.encode(), bytes(suffix)) for lang, suffix in sample.collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` for all phrases of one to five words found ``least`` times, and ``(lang, n)`` for all words.

    ``docs`` has the columns ``text`` and ``lang``. A null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = saved(words, "words")
    known = words.where(F.col("n") >= least)
    frequent = _bitmap(known)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = texts.mapInArrow(_deal(frequent, _borders(texts, frequent, total)), "part int, lang string, suffixes binary, counts binary")
    parts = parts.groupBy("part").applyInArrow(_count_phrases(least), "lang string, phrase string, n long")
    phrases = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    single = known.mapInArrow(_show_words, "lang string, phrase string, n long")
    return saved(single.unionByName(phrases), "phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _joined(words: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the strongest phrases of two to five words in each language.

    Words are runs without spaces and tabs, with A-Z in lower case. Punctuation marks and line ends part phrases. ``a`` counts the
    phrase, ``l`` and ``r`` the two parts it is cut into, and ``n`` all words. The score, floor(1000 a n / (l r)), is the lowest
    of all cuts, and of equal ones that of the shortest first part. A phrase that always lies in the same longer one is left out.

    Null and empty texts have no words, repeated rows count each, other columns are ignored, and no rows give no phrases. Texts of any
    length are read whole. Equal scores are ordered by count and then by phrase.
    """
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    phrases = counts.withColumnRenamed("n", "a").withColumn("words", words).withColumn("size", F.size("words")).where("size > 1")

    # What holds a phrase in each of its places also holds it with one word more, in as many places.
    longer = phrases.where("size > 2")
    inner = longer.select("lang", "a", F.explode(F.array(*[_joined(F.col("words"), i, F.col("size") - 1) for i in (1, 2)])).alias("phrase"))
    phrases = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"), _joined(F.col("words"), F.col("k") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(totals, "lang")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return collocations(read_documents(spark, data_dir))
