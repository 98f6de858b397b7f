"""How the tokens of two tokenizers lie over the same text.

Tokens of both cover the same bytes. Two tokens are linked if they share a byte, and where both tokenizers end a
token, the text is cut into groups, the smallest stretches that both can express.

1. Tokens of a block of texts are merged in lockstep. The tokens are dealt to lanes, which begin where both tokenizers begin a token.
   One vector holds the place of every lane, and each step links one pair per lane and moves past the token that ends first. Finished
   lanes are dropped. Long texts fill many lanes, so a step always has many of them.
2. The number of texts that link two ids is counted over all texts.
3. The counts go back to the blocks that hold the pair, each block once, however many of its texts do.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents, saved

BLOCK_BYTES = 1 << 20
LANE_TOKENS = 128
CACHED_CHARACTERS = 1 << 22
BEFORE_WORD = re.compile(r"(?<=\S) ")
SPACE = "▁"  # how the second tokenizer writes a space

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, pairs array<long>, times array<int>"
DIGEST = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """Both tokenizers, with the bytes of each id, and the ids of text parts met before.

    No token of either goes on from another character into a space, so texts are cut before such spaces and each distinct part is encoded once.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        special = {x["content"] for x in json.loads(tokenizer_json)["added_tokens"]}
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            bytes_a[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.b.get_piece_size())]
        self.spelled = bytes_a, bytes_b
        self.sizes = [np.array([len(x) for x in spelled]) for spelled in self.spelled]
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.held = 0
        self.same = np.zeros(0, bool)
        self.starts = [np.zeros(1, np.int64) for _ in self.spelled]
        self.flat = [np.zeros(0, np.int64) for _ in self.spelled]

    def learn(self, parts: list[str]) -> None:
        """Encodes each part after a space. A part that either tokenizer changes has no ids."""
        self.places.update(zip(parts, range(len(self.places), len(self.places) + len(parts)), strict=True))
        self.held += sum(map(len, parts))
        found = [x.ids for x in self.a.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)], self.b.encode(parts, num_threads=1)
        whole = [b" " + p.encode() for p in parts]
        same = np.ones(len(parts), bool)
        for spelled, ids in zip(self.spelled, found, strict=True):
            if [len(x) for x in whole] != [sum(map(len, map(spelled.__getitem__, x))) for x in ids] or b"".join(map(spelled.__getitem__, chain.from_iterable(ids))) != b"".join(whole):
                same &= [b"".join(map(spelled.__getitem__, x)) == w for x, w in zip(ids, whole, strict=True)]
        self.same = np.append(self.same, same)
        for k, ids in enumerate(found):
            kept = [x if s else [] for x, s in zip(ids, same, strict=True)]
            self.starts[k] = np.append(self.starts[k], self.starts[k][-1] + np.cumsum([len(x) for x in kept], dtype=np.int64))
            self.flat[k] = np.append(self.flat[k], np.fromiter(chain.from_iterable(kept), np.int64))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts after a space, one behind the other, and their number in each text, by both tokenizers."""
        if self.held > CACHED_CHARACTERS:
            self.clear()
        parts = [BEFORE_WORD.split(t) if t else [] for t in texts]
        changed = range(len(texts))
        while len(changed):  # a text with a changed part is encoded whole
            self.learn([p for p in dict.fromkeys(chain.from_iterable(parts[i] for i in changed)) if p not in self.places])
            changed = [i for i in changed if len(parts[i]) > 1 and not self.same[[self.places[p] for p in parts[i]]].all()]
            for i in changed:
                parts[i] = [texts[i]]
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(parts)), np.int64)
        edges = np.cumsum([0] + [len(p) for p in parts])
        ids, counts = [], []
        for starts, flat in zip(self.starts, self.flat, strict=True):
            begin, n = starts[place], starts[place + 1] - starts[place]
            total = np.concatenate([[0], np.cumsum(n)])
            ids.append(flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], n)])
            counts.append(np.diff(total[edges]))
        return ids, counts


@functools.lru_cache(1)
def both_tokenizers(tokenizer_json: str, model: bytes) -> Tokens:
    return Tokens(tokenizer_json, model)


def lockstep_links(ends_a: np.ndarray, ends_b: np.ndarray, lane_tokens: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share a byte, as two arrays, and whether both tokens of the pair end together.

    The tokens lie one behind the other and are given by the bytes where they end; both lists end at the same byte.
    """
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    # Lanes end at the common ends among every so many tokens, and at the last one.
    last_a = np.append(np.arange(lane_tokens - 1, len(ends_a) - 1, lane_tokens), len(ends_a) - 1)
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    common = ends_b[last_b] == ends_a[last_a]
    stop = last_a[common] + 1
    a = np.concatenate([[0], stop[:-1]])
    b = np.concatenate([[0], last_b[common][:-1] + 1])
    linked = []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        linked.append((a, b, end_a == end_b))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        running = a < stop
        if not running.all():
            a, b, stop = a[running], b[running], stop[running]
    return tuple(np.concatenate(x) for x in zip(*linked, strict=True))


@functools.lru_cache(1)
def _numbers(n: int) -> pa.Array:
    """Each number below ``n`` in decimal, followed by a comma, by a bar and by a semicolon."""
    return pa.array([b"%d%c" % (i, mark) for i in range(n) for mark in b",|;"], pa.large_binary())


def _group_texts(ids: list[np.ndarray], groups: list[np.ndarray], edges: np.ndarray, vocabulary: int) -> list[bytes]:
    """``a1,a2|b1;a3|b2`` for each text: ids of both tokenizers by group, where ``edges`` are the first groups of texts."""
    # The order of all tokens: by group, and in it the first tokenizer's before the other's.
    n = len(groups[0]) + len(groups[1])
    place = [np.arange(len(g)) + np.searchsorted(other, g, side) for g, other, side in zip(groups, groups[::-1], ("left", "right"), strict=True)]
    token, group, kind = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    for k in (0, 1):
        token[place[k]], group[place[k]], kind[place[k]] = ids[k], groups[k], k
    # After a token: a comma, a bar before the other tokenizer's, a semicolon after a group.
    after = np.where(np.append(group[1:] != group[:-1], True), 2, np.append(kind[1:] != kind[:-1], False).astype(int))
    if not n:
        return [b""] * (len(edges) - 1)
    _, offsets, data = _numbers(vocabulary).take(pa.array(token * 3 + after)).buffers()
    offsets, data = np.frombuffer(offsets, np.int64), memoryview(data)
    at = offsets[np.searchsorted(group, edges)].tolist()
    return [bytes(data[x:y - 1]) if y > x else b"" for x, y in zip(at[:-1], at[1:], strict=True)]


def aligned_block(ids: list[np.ndarray], counts: list[np.ndarray], sizes: list[np.ndarray]) -> list[tuple]:
    """For each text: tokens of both kinds, groups, links, digest of the groups, linked pairs of ids and how often each is linked."""
    n = len(counts[0])
    ends = [np.cumsum(size[x]) for size, x in zip(sizes, ids, strict=True)]
    a, b, cut = lockstep_links(*ends)
    text = np.repeat(np.arange(n), counts[0])
    cuts = np.sort(ends[0][a[cut]])
    groups = [np.searchsorted(cuts, x) for x in ends]
    n_groups = np.bincount(text[a[cut]], minlength=n)
    edges = np.concatenate([[0], np.cumsum(n_groups)])
    texts = _group_texts(ids, groups, edges, max(map(len, sizes)))

    all_pairs = len(sizes[0]) * len(sizes[1])
    linked = np.sort(text[a] * all_pairs + ids[0][a] * len(sizes[1]) + ids[1][b])
    new = np.flatnonzero(np.diff(linked, prepend=-1))
    times = np.diff(np.append(new, len(linked)))
    owner, pair = np.divmod(linked[new], all_pairs)
    at = np.searchsorted(owner, np.arange(n + 1))
    n_links = np.bincount(text[a], minlength=n)
    digests = [hashlib.sha256(x).hexdigest() if x else "" for x in texts]
    return [(*row, pair[x:y], times[x:y]) for *row, x, y in zip(counts[0].tolist(), counts[1].tolist(), n_groups.tolist(), n_links.tolist(), digests, at[:-1], at[1:], strict=True)]


def _align(tokenizer_json: str, model: bytes) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
                        ("block", pa.int64()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        both = both_tokenizers(tokenizer_json, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            first = 0
            ends = np.cumsum([0] + [len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])
            while first < len(batch):
                last = min(max(int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1, first + 1), len(batch))
                part = batch.slice(first, last - first)
                rows = aligned_block(*both.encode([t or "" for t in part.column("text").to_pylist()]), both.sizes)
                columns = [part.column("doc_id"), *zip(*rows, strict=True)]
                columns.insert(6, [block] * len(part))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, schema, strict=True)], schema=schema)
                first, block = last, block + 1

    return align


def _add_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the counts of the pairs linked in each text of a block."""
    order = np.argsort(counts.column("pair").to_numpy())
    pair, n, best = (counts.column(c).to_numpy()[order] for c in ("pair", "n", "best"))
    linked, times = (documents.column(c).combine_chunks() for c in ("pairs", "times"))
    at = np.searchsorted(pair, linked.flatten().to_numpy())
    times = times.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(np.diff(linked.offsets.to_numpy()))])
    sums = []
    for value in (np.where(n == best, 1, 0), n):
        total = np.concatenate([[0], np.cumsum(times * value[at])])
        sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
    plain = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return plain.append_column("n_best", sums[0]).append_column("count_sum", sums[1]).append_column("groups_sha256", documents.column("groups_sha256"))


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """The alignment of each text of ``docs (doc_id, text)``, and how closely ids of both tokenizers belong together.

    The first result holds, for each row, the numbers of tokens, groups and links, a digest of the groups, and the distinct linked
    pairs of ids with their frequency in the text; a X. The second holds ``(pair, n, best)``: in
    how many rows a pair is linked, and the largest such number of its first id.

    Null and empty texts, and those that a tokenizer changes, have no tokens. Repeated rows count each, other
    columns are ignored, and no rows give no results. Texts of any length are aligned whole.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(model_path, "rb") as file:
        model = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = saved(texts.mapInArrow(_align(tokenizer_json, model), ALIGNED), "aligned")
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    second_ids = len(both_tokenizers(tokenizer_json, model).sizes[1])
    first = F.expr(f"pair div {second_ids}")
    best = counts.groupBy(first.alias("id")).agg(F.max("n").alias("best"))
    return aligned, counts.withColumn("id", first).join(best, "id").select("pair", "n", "best")


def token_alignment(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row of ``docs``; see ``align_tokens``.

    ``count_sum`` adds up, over all links, the number of rows that link the same ids, and ``n_best`` counts the links for
    which no other partner of the first id has a larger number.
    """
    aligned, counts = align_tokens(docs, tokenizer_path, model_path)
    asked = aligned.select(F.col("block").alias("home"), F.explode("pairs").alias("pair")).distinct()
    known = asked.join(counts, "pair").select("home", "pair", "n", "best")
    return aligned.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(_add_counts, DIGEST)


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in a byte-level and a piece-wise vocabulary. The tokenizers' folder is TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
