"""Near duplicates of whole texts, found with HyperMinHash sketches and confirmed on full word sets.

A text is the set of its 5-word shingles. Its sketch has 256 registers of 16 bits. A register keeps the
smallest shingle hash of its bucket as a leading-zero count (6 bits) and a mantissa (10 bits). An empty
register borrows the value of another one, by the same probe order in every sketch (densification), so
two registers agree with a probability near the sets' Jaccard similarity, however short the texts.

1. Texts with equal sets form one class, and only its smallest id goes on. A text copied a million times
   costs as much as one text.
2. Seven registers make a band. Classes that share one of 36 bands are candidates: at a similarity of 0.80
   two texts in 10,000 pairs share none, at 0.85 one in a million.
3. In each band's group, every class is compared with the group's hub, the member with the largest groups.
   This finds the clusters around an original with as many pairs as there are rows.
4. Members that did not join their hub's component are compared with the rest of the group, sketch against
   sketch, in blocks of a bounded size. This makes the search exact for the groups where a hub is not enough.
5. A pair whose corrected estimate comes near the threshold is confirmed on the full shingle sets before it
   becomes a link. Only links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.components import connected_components
from tagpulse.llm.groups import whole_groups
from tagpulse.llm.storage import read_documents, saved
from tagpulse.llm.words import mixed, shingles, words

REGISTERS = 256
MANTISSA_BITS = 10
BAND, BANDS = 7, 36
BLOCK_ROWS = 1000
ESTIMATE_SLACK = 0.12  # five standard deviations of an estimate from 256 registers
SMALLEST = 4  # two different sets reach 0.8 only if one has 5 members and the other 4 or more

_probes = np.random.default_rng(11).integers(0, REGISTERS, (2048, REGISTERS))


def sketch(members: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes, given sorted and without repeats; it must not be empty."""
    buckets = (members >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    value = (members[first] << np.uint64(8)) | np.uint64(1)
    fraction, exponent = np.frexp(value.astype(np.float64))
    zeros = np.minimum(64 - exponent, 63)
    registers, full = np.zeros(REGISTERS, np.uint16), np.zeros(REGISTERS, bool)
    registers[buckets[first]] = (zeros << MANTISSA_BITS) | ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    full[buckets[first]] = True
    empty = np.flatnonzero(~full)
    for probe in _probes:
        if not len(empty):
            break
        source = probe[empty]
        found = full[source]
        registers[empty[found]] = registers[source[found]]
        empty = empty[~found]
    return registers


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the matches expected by chance.

    Registers of different hashes agree if both the zeros and the mantissa do. That is likeliest for sets
    of one size and falls with their ratio.
    """
    ratio = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    chance = 4 * ratio / (1 + ratio) ** 2 / (3 << MANTISSA_BITS)
    return np.clip(((a == b).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, checks, registers = [], [], [], []
        for hashes, _, _ in words(batch.column("text")):
            members = np.unique(shingles(hashes))
            sizes.append(len(members))
            sums.append(int(members.sum(dtype=np.uint64).view(np.int64)) if len(members) else 0)
            checks.append(int(mixed(members).sum(dtype=np.uint64).view(np.int64)) if len(members) else 0)
            registers.append(sketch(members).tobytes() if len(members) >= SMALLEST else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(checks, pa.int64()), pa.array(registers, pa.binary())],
            ["doc_id", "n_shingles", "set_sum", "set_check", "registers"],
        )


def _confirmed(percent: int):
    """Keeps the pairs whose full sets reach the similarity."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            sizes = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            near = np.flatnonzero(estimated_similarity(a, b, *sizes) >= percent / 100 - ESTIMATE_SLACK)
            batch = batch.take(pa.array(near))
            keep = []
            for (x, _, _), (y, _, _) in zip(words(batch.column("text_a")), words(batch.column("text_b")), strict=True):
                x, y = np.unique(shingles(x)), np.unique(shingles(y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    for side in ("a", "b"):
        own = texts.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "registers", "text")))
        pairs = pairs.join(own, side)
    return pairs.mapInArrow(_confirmed(percent), "a long, b long")


def _block_links(percent: int):
    """Links between the asking rows of each block and its members, confirmed on the full sets.

    A link joins the labels of its ends within the block, so that texts that are already connected are not
    compared again.
    """

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "block"):
            ids, labels, sizes, asks, member = (table.column(c).to_numpy() for c in ("id", "label", "size", "asks", "member"))
            labels, texts = labels.copy(), table.column("text")
            registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            sets: dict[int, np.ndarray] = {}

            def full(row: int) -> np.ndarray:
                if ids[row] not in sets:
                    sets[ids[row]] = np.unique(shingles(next(words(texts.slice(row, 1)))[0]))
                return sets[ids[row]]

            found = set()
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                members = low + np.flatnonzero(member[low:high])
                for i in low + np.flatnonzero(asks[low:high]):
                    others = members[labels[members] != labels[i]]
                    likely = estimated_similarity(registers[i], registers[others], sizes[i], sizes[others])
                    order = np.argsort(-likely, kind="stable")
                    for x in others[order[likely[order] >= percent / 100 - ESTIMATE_SLACK]]:
                        if labels[x] != labels[i]:
                            a, b = full(i), full(x)
                            both = len(np.intersect1d(a, b, assume_unique=True))
                            if 100 * both >= percent * (len(a) + len(b) - both):
                                found.add((int(ids[i]), int(ids[x])))
                                labels[low:high][labels[low:high] == labels[x]] = labels[i]
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return link


def _other_links(members: DataFrame, hubs: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of the members outside their hub's component with all others of the group."""
    labelled = members.join(components, "id", "left").withColumn("label", F.coalesce("component", "id"))
    of_hub = hubs.join(components.withColumnRenamed("id", "hub"), "hub", "left").select("key", F.coalesce("component", "hub").alias("hub_label"))
    marked = labelled.join(of_hub, "key").withColumn("outside", F.col("label") != F.col("hub_label"))
    marked = marked.join(marked.where("outside").select("key").distinct(), "key", "left_semi").withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    part, every = F.expr("pmod(xxhash64(id), parts)").cast("int"), F.explode(F.expr("sequence(0, parts - 1)"))
    asking = marked.where("outside").select("key", "id", "label", part.alias("part"), every.alias("other"), F.lit(True).alias("asks"), F.lit(False).alias("member"))
    asked = marked.select("key", "id", "label", part.alias("other"), every.alias("part"), F.lit(False).alias("asks"), F.lit(True).alias("member"))
    rows = asking.unionByName(asked).groupBy(F.xxhash64("key", "part", "other").alias("block"), "id", "label").agg(F.max("asks").alias("asks"), F.max("member").alias("member"))
    return rows.join(texts, "id").repartition("block").sortWithinPartitions("block").mapInArrow(_block_links(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs (doc_id, text)``.

    Texts are linked when ``100 * |A and B| >= percent * |A or B|`` for their sets of 5-word shingles; a text
    of fewer words is one shingle. ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the row that has it. Texts without words, null ones included, are linked with nothing. A null
    doc_id has a null component and is kept. Repeated rows get equal results. Other columns are ignored, and
    no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = saved(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_sum long, set_check long, registers binary"), "sketches")
    same = ["n_shingles", "set_sum", "set_check"]
    classes = rows.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"))
    rows = rows.join(classes, same, "left").withColumn("id", F.coalesce("id", "doc_id"))
    sketches = rows.where("doc_id = id and registers is not null").select("id", F.col("n_shingles").alias("size"), "registers")

    width = 2 * BAND
    keys = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, {width} * i + 1, {width})))")
    bands = sketches.select("id", F.explode(keys).alias("key"))
    members = saved(bands.join(bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "band_members")
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = saved(members.join(weights, "id").groupBy("key").agg(F.max(F.struct("weight", -F.col("id"))).alias("top")).select("key", (-F.col("top.col2")).alias("hub")), "hubs")
    candidates = sketches.join(members.select("id").distinct(), "id", "left_semi")
    texts = saved(docs.withColumnRenamed("doc_id", "id").join(candidates, "id"), "candidate_texts")

    stars = members.join(hubs, "key").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = saved(_links(stars, texts, percent), "hub_links")
    others = saved(_other_links(members, hubs, connected_components(links), texts, percent), "other_links")
    components = connected_components(links.unionByName(others))
    return rows.join(components, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, at a similarity of 0.85 or more."""
    return near_duplicates(read_documents(spark, data_dir), percent=85)


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    Of rows that repeat a kept doc_id and its text, one stays; different texts under one doc_id all stay. Rows without a doc_id stay.
    """
    kept = near_duplicates(docs, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
