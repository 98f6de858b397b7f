"""Exact-match lookups from a small fixed table, evaluated row by row inside the JVM.

Spark looks a key up in a map column by scanning every entry, which costs thousands of string
comparisons per word for a lexicon of thousands of tokens. Here the table is cut into small
maps by a hash of the key (a power-of-two number of them), and the lookup hashes the word,
picks its map and scans only that map's few entries. The whole lookup is one literal in the plan, so it needs no join and no
regrouping, which also lets it run in front of a streaming aggregation.

Only tables with a known small size belong here (lexicons, modifier lists); the size is checked.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ENTRIES = 200_000
ENTRIES_PER_MAP = 4


class LiteralLookup:
    """Maps a string key to a value taken from a small table.

    ``table`` holds the key and value columns; a repeated key keeps its first value.
    """

    def __init__(self, table: DataFrame, key: str, value: str, value_type: str = "double",
                 max_entries: int = MAX_ENTRIES):
        rows = (
            table.where(F.col(key).isNotNull())
            .select(F.col(key).alias("k"), F.col(value).cast(value_type).alias("v"),
                    F.hash(F.col(key)).alias("h"))
            .limit(max_entries + 1)
            .collect()
        )
        if len(rows) > max_entries:
            raise ValueError(f"lookup table has more than {max_entries} entries")
        self.value_type = value_type
        self.size = len(rows)
        buckets = 1
        while buckets * ENTRIES_PER_MAP < self.size:
            buckets *= 2
        self.buckets = buckets
        grouped: list[dict] = [dict() for _ in range(buckets)]
        for r in sorted(rows, key=lambda r: r.k):
            grouped[r.h & (buckets - 1)].setdefault(r.k, r.v)
        self.keys = frozenset(k for g in grouped for k in g)
        # Parsed once, when the plan is optimised: a map call for each bucket would make thousands of nodes.
        self._maps = F.from_json(F.lit(json.dumps(grouped)), f"array<map<string,{value_type}>>")

    def get(self, key: Column) -> Column:
        """The value stored for ``key``, or null when the key is absent; ``key`` must not be null."""
        if self.size == 0:
            return F.lit(None).cast(self.value_type)
        bucket = F.hash(key).bitwiseAND(F.lit(self.buckets - 1)) + F.lit(1)
        return F.element_at(F.element_at(self._maps, bucket), key)

    def contains(self, key: Column) -> Column:
        return self.get(key).isNotNull()
