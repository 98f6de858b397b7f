"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

A 64-bit code is cut into four segments of 16 bits, and a block of codes is sorted by each segment. A query
first looks up codes that agree with it in a whole segment, then those that differ in one bit of a segment,
in two bits, and so on. Once radius r is done for all segments, every code within a distance of 4r + 3 has
been seen. The search ends when the k-th best distance is within it, so the result is exact.

Queries and codes are dealt into blocks, and each task searches one block of codes for one block of queries.
The k best of each block meet in a last ranking.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.groups import whole_groups
from tagpulse.llm.storage import read_documents

SEGMENTS, SEGMENT_BITS = 4, 16
QUERY_BLOCK, CODE_BLOCK = 2048, 65536

_flips: list[np.ndarray] = []


def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    while len(_flips) <= radius:
        _flips.append(np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), len(_flips))], np.uint16))
    return _flips[radius]


class CodeIndex:
    """Codes with ids, sorted by each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes.view(np.uint64), ids
        self.order, self.starts = [], []
        for values in self.segments(self.codes):
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))]))

    @staticmethod
    def segments(codes: np.ndarray) -> list[np.ndarray]:
        return [((codes >> np.uint64(SEGMENT_BITS * s)) & np.uint64(0xFFFF)).astype(np.uint16) for s in range(SEGMENTS)]

    def nearest(self, code: int, k: int) -> list[tuple[int, int]]:
        """The k best ``(distance, id)``, smaller ids first among equal distances."""
        query = np.array([code], np.int64).view(np.uint64)
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            new = []
            for s, value in enumerate(self.segments(query)):
                probes = value ^ flips(radius)
                low, count = self.starts[s][probes], self.starts[s][probes.astype(np.int64) + 1] - self.starts[s][probes]
                total = np.concatenate([[0], np.cumsum(count)])
                found = self.order[s][np.arange(total[-1]) + np.repeat(low - total[:-1], count)]
                found = found[~seen[found]]
                seen[found] = True
                new.append(found)
            found = np.concatenate(new)
            rows = np.concatenate([rows, found])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[found] ^ query).astype(np.int64)])
            covered = SEGMENTS * (radius + 1) - 1
            if len(rows) == len(self.codes) or len(rows) >= k and np.partition(distances, k - 1)[k - 1] <= covered:
                break
        best = np.lexsort((self.ids[rows], distances))[:k]
        return list(zip(distances[best].tolist(), self.ids[rows[best]].tolist(), strict=True))


def _search(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "cell"):
            ids, codes, asks = (table.column(c).to_numpy() for c in ("id", "code", "asks"))
            out = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                own = asks[low:high]
                index = CodeIndex(codes[low:high][~own], ids[low:high][~own])
                if len(index.ids):
                    out += [(code, other, d) for code in np.unique(codes[low:high][own]).tolist() for d, other in index.nearest(code, k)]
            columns = list(zip(*out, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32()], strict=True)], ["code", "neighbour", "distance"])

    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query, rank, neighbour, distance)``: the k nearest rows of ``codes`` for each row of ``queries``.

    Both have ``id`` and ``code``, a 64-bit number. Distances are numbers of differing bits; equal ones rank by
    id. A query that is itself among the codes finds itself. Rows without an id or a code are left out.
    Repeated rows of ``codes`` count once. With fewer than k codes, all are returned.
    """
    codes = codes.where("id is not null and code is not null").select("id", "code").distinct()
    queries = queries.where("id is not null and code is not null").select("id", "code").distinct()
    # Of equal codes only the k smallest ids can be among the k best.
    codes = codes.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k).drop("n")
    asked = queries.select("code").distinct()
    code_blocks, query_blocks = max(1, -(-codes.count() // CODE_BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: int, other: int, asks: bool) -> DataFrame:
        block, every = F.pmod(F.xxhash64("code", "id"), F.lit(own)).cast("long"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long")))
        df = df.select("id", "code", F.lit(asks).alias("asks"), block.alias("own"), every.alias("other"))
        return df.select("id", "code", "asks", (F.col("own") * code_blocks + F.col("other") if asks else F.col("other") * code_blocks + F.col("own")).alias("cell"))

    cells = dealt(codes, code_blocks, query_blocks, False).unionByName(dealt(asked.withColumn("id", F.lit(0).cast("long")), query_blocks, code_blocks, True))
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_search(k), "code long, neighbour long, distance int")
    rank = F.row_number().over(Window.partitionBy("code").orderBy("distance", "neighbour"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return queries.join(best, "code").select(F.col("id").alias("query"), "rank", "neighbour", "distance")


def sign_code(vector: str) -> F.Column:
    """64 signs as the bits of a number; null for a null vector.

    They are the signs of the vector's numbers. One of more than 64 numbers is first projected on 64 fixed random directions, so that
    each bit depends on all numbers.
    """
    def projected(i: F.Column) -> F.Column:
        turned = F.transform(vector, lambda x, j: F.when(F.xxhash64(i, j) > 0, x).otherwise(-x).cast("double"))
        return F.aggregate(turned, F.lit(0.0), lambda total, x: total + x)

    n = F.size(vector)
    numbers = F.when(n <= 64, F.transform(vector, lambda x: x.cast("double"))).otherwise(F.transform(F.sequence(F.lit(0), F.lit(63)), projected))
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by their signs, of each one whose id is divisible by 50."""
    codes = read_documents(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0"))
