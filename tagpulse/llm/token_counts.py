"""Counts the tokens of texts under a unigram vocabulary, without tokenising any word twice.

The tokens of a word are the pieces of its likeliest split. The forward pass that finds it gives a score for
each prefix of the word, and that score does not depend on what follows. So distinct words are visited as a
trie, in depth-first order: a word keeps the scores of the prefix it shares with the word before, and adds
those of its own letters. The count at a word's last letter is stored for the word.
"""

from __future__ import annotations

import functools
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents
from tagpulse.llm.words import words

SPACE = "▁"
CACHED_WORDS = 500_000
CHUNK_WORDS = 200_000


def piece_scores(model_path: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with log probabilities.

    The pieces are listed by rank, and ranks are given probabilities by Zipf's law: proportional to 1 / rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - norm for r, p in enumerate(pieces, 1)}


class PrefixCounter:
    """Token counts of words. A character that no piece covers costs one token for each of its bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.byte_score = min(scores.values(), default=0.0) - 10
        lengths = defaultdict(set)
        for piece in scores:
            lengths[piece[-2:]].add(len(piece))
        self.lengths = {tail: sorted(n) for tail, n in lengths.items()}

    def counts(self, ordered: Iterable[str]) -> Iterator[int]:
        """The counts of sorted words."""
        scores, lengths = self.scores, self.lengths
        before, best, count = "", [0.0], [0]
        for word in ordered:
            text = SPACE + word
            shared = len(os.path.commonprefix([before, text]))
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode())
                top, tokens = best[end - 1] + size * self.byte_score, count[end - 1] + size
                for n in (*lengths.get(text[end - 1], ()), *lengths.get(text[max(0, end - 2):end], ())):
                    if n <= end and (score := scores.get(text[end - n:end])) is not None and best[end - n] + score > top:
                        top, tokens = best[end - n] + score, count[end - n] + 1
                best.append(top)
                count.append(tokens)
            before = text
            yield count[-1]


@functools.lru_cache(2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> tuple[PrefixCounter, dict[int, int]]:
    return PrefixCounter(dict(pieces)), {}


def _count(pieces: tuple[tuple[str, float], ...]):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(pieces)

        def totals(held: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], texts: pa.Array) -> list[int]:
            hashes = np.concatenate([x[1] for x in held])
            edges = np.cumsum([0] + [len(x[1]) for x in held])
            inverse, distinct = pd.factorize(hashes)
            first = np.empty(len(distinct), np.int64)
            first[inverse[::-1]] = np.arange(len(hashes))[::-1]
            if len(known) > CACHED_WORDS:
                known.clear()
            fresh = np.array([i for i, h in enumerate(distinct.tolist()) if h not in known], np.int64)
            row = (np.searchsorted(edges, first[fresh], "right") - 1).tolist()
            low, high = (np.concatenate([x[i] for x in held])[first[fresh]].tolist() for i in (2, 3))
            data = {d: memoryview(texts[held[d][0]].as_buffer()) for d in set(row)}
            new = {str(data[d][a:b], "utf-8"): h for d, a, b, h in zip(row, low, high, distinct[fresh].tolist(), strict=True)}
            ordered = sorted(new)
            known.update(zip((new[w] for w in ordered), counter.counts(ordered), strict=True))
            counts = np.fromiter(map(known.__getitem__, distinct.tolist()), np.int64, len(distinct))[inverse]
            return np.diff(np.concatenate([[0], np.cumsum(counts)])[edges]).tolist()

        for batch in batches:
            texts, held, size, n_words, n_tokens = batch.column("text"), [], 0, [], []
            for row, found in enumerate(words(texts, fold_case=False)):
                held.append((row, *found))
                n_words.append(len(found[0]))
                size += n_words[-1]
                if size >= CHUNK_WORDS:
                    n_tokens += totals(held, texts)
                    held, size = [], 0
            if held:
                n_tokens += totals(held, texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return count


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for each row of ``docs (doc_id, text)``.

    ``scores`` has the log probability of each piece; a piece that starts a word begins with U+2581. Null
    texts and texts without words have no tokens. Repeated rows get equal counts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_count(tuple(scores.items())), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents. The tokenizers' folder is TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_documents(spark, data_dir), piece_scores(os.path.join(folder, "piece_bpe_32k.model")))
