"""Packs tokenised documents into training sequences by vector best-fit.

Only documents longer than a sequence are cut. A sequence has three capacities: tokens, documents, and
attention cost (the sum of the squared lengths, the work of attention within documents). Pieces are placed
from the longest to the shortest. A piece goes to the open sequence that can take it under every capacity
and fits best, by the weighted norm of what would remain free or by the weighted dot product of the
piece's needs and the free space. If none can take it, it opens a sequence.

Pieces are dealt by hash over groups of some thousands, which are packed in parallel. A group can leave
one sequence part empty beyond what a single pass over all pieces would, out of thousands.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents
from tagpulse.llm.words import words

SEQUENCE_TOKENS = 4096
GROUP_ROWS = 8192
CACHED_WORDS = 500_000
CHUNK_WORDS = 400_000
ENCODED_WORDS = 20_000


class WordTokens:
    """Token ids of words, each distinct word encoded once.

    The tokenizer must treat words apart from each other and drop the space between them.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [x["content"].encode() for x in json.loads(tokenizer_json)["added_tokens"]]
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.starts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def whole(self, text: bytes) -> np.ndarray | None:
        """The ids of a text that holds one of the tokenizer's added tokens, such as ``<|endoftext|>``; null for other texts.

        Those tokens are found as written, also within words, so such texts are encoded as they are.
        """
        if not any(x in text for x in self.added):
            return None
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def learn(self, hashes: list[int], texts: list[str]) -> None:
        self.places.update(zip(hashes, range(len(self.places), len(self.places) + len(hashes)), strict=True))
        lengths, flat = [], [self.flat]
        for i in range(0, len(texts), ENCODED_WORDS):  # the tokenizer's results take some KB a word
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[i:i + ENCODED_WORDS], add_special_tokens=False)]
            lengths += map(len, found)
            flat.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.flat = np.concatenate(flat)

    def encode(self, documents: list[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        """The ids of each document, given as its text, word hashes, and the words' first and last bytes."""
        hashes = np.concatenate([x[1] for x in documents])
        inverse, distinct = pd.factorize(hashes)
        first = np.empty(len(distinct), np.int64)
        first[inverse[::-1]] = np.arange(len(hashes))[::-1]
        if len(self.places) > CACHED_WORDS:
            self.clear()
        edges = np.cumsum([0] + [len(x[1]) for x in documents])
        new = [i for i, x in enumerate(distinct.tolist()) if x not in self.places]
        if new:
            at = first[new]
            row = np.searchsorted(edges, at, "right") - 1
            low, high = (np.concatenate([x[i] for x in documents])[at].tolist() for i in (2, 3))
            self.learn(distinct[new].tolist(), [documents[d][0][a:b].decode() for d, a, b in zip(row.tolist(), low, high, strict=True)])
        place = np.fromiter(map(self.places.__getitem__, distinct.tolist()), np.int64, len(distinct))[inverse]
        begin, count = self.starts[place], self.starts[place + 1] - self.starts[place]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], count)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield ids[total[a]:total[b]]


@functools.lru_cache(2)
def word_tokens(tokenizer_json: str) -> WordTokens:
    return WordTokens(tokenizer_json)


def _pieces(tokenizer_json: str, end_id: int, size: int) -> Callable:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)

        def rows(documents: list, wholes: list, ids: list) -> pa.RecordBatch:
            out = []
            for doc_id, whole, own in zip(ids, wholes, tokens.encode(documents), strict=True):
                own = own if whole is None else whole
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                out += [(doc_id, i, s, len(own[s:s + size]), zlib.crc32(own[s:s + size])) for i, s in enumerate(range(0, len(own), size))]
            columns = zip(*out, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()], strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

        for batch in batches:
            documents, wholes, ids, held = [], [], [], 0
            texts = batch.column("text")
            for i, (hashes, starts, ends) in enumerate(words(texts)):
                text = texts[i].as_buffer().to_pybytes() if texts[i].is_valid else b""
                wholes.append(tokens.whole(text))
                apart = slice(None if wholes[-1] is None else 0)
                documents.append((text, hashes[apart], starts[apart], ends[apart]))
                ids.append(batch.column("doc_id")[i].as_py())
                held += len(hashes)
                if held >= CHUNK_WORDS:
                    yield rows(documents, wholes, ids)
                    documents, wholes, ids, held = [], [], [], 0
            if documents:
                yield rows(documents, wholes, ids)

    return cut


def best_fit(needs: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each item, where ``needs`` has a row per item and a column per capacity.

    Items are placed from the largest first need to the smallest. ``rule`` is ``norm`` (the least weighted norm
    of the free space left) or ``dot`` (the greatest weighted dot product of needs and free space).
    """
    share = needs / capacity
    order = np.argsort(-share[:, 0], kind="stable")
    least = share.min(axis=0)
    chosen = np.zeros(len(needs), np.int64)
    free = np.zeros((64, needs.shape[1]))
    names = np.zeros(64, np.int64)
    used = bins = 0
    for i in order:
        after = free[:used] - share[i]
        fits = np.flatnonzero((after >= -1e-12).all(axis=1))
        if len(fits):
            value = (after[fits] ** 2) @ weights if rule == "norm" else -(free[fits] * share[i]) @ weights
            at = fits[np.argmin(value)]
            free[at] = after[at]
        else:
            if used == len(free):
                free, names = np.concatenate([free, np.zeros_like(free)]), np.concatenate([names, np.zeros_like(names)])
            at, free[used], names[used] = used, 1 - share[i], bins
            used, bins = used + 1, bins + 1
        chosen[i] = names[at]
        if (free[at] < least - 1e-12).any():  # no item fits any more
            used -= 1
            free[at], names[at] = free[used], names[used]
    return chosen


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS, sequence_documents: int = SEQUENCE_TOKENS,
         attention_cost: int = SEQUENCE_TOKENS**2, weights: tuple[float, float, float] = (1.0, 0.01, 0.01), rule: str = "norm") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece of ``docs (doc_id, text)``.

    ``end_id`` follows each document. A null or empty text is that id alone. Repeated rows are packed as
    documents of their own. Other columns are ignored, and no rows give no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_pieces(tokenizer_json, end_id, sequence_tokens), columns)
    capacity = np.array([sequence_tokens, sequence_documents, attention_cost], float)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        length = group["length"].to_numpy(float)
        bins = best_fit(np.stack([length, np.ones_like(length), length**2], 1), capacity, np.array(weights), rule)
        group["sequence_id"] = group["group"].astype("int64") * (1 << 32) + bins
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInPandas(place, columns + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens. The tokenizers' folder is TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
