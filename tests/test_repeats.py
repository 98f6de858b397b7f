"""Repeated rows are left out by their place in the files."""

from __future__ import annotations

from collections import Counter

import pytest

from tagpulse.plans.common import Inputs
from tagpulse.sources import repeats
from tagpulse.sources.tables import POSTS_SCHEMA


def rows(ids):
    return [(i, None, None, 1, None, None, None, None if i % 7 == 0 else f"text {i}") for i in ids]


@pytest.mark.parametrize("broadcast_rows", [repeats.BROADCAST_ROWS, 0])
def test_one_row_of_each_key_stays(spark, scratch_dir, monkeypatch, broadcast_rows):
    monkeypatch.setattr(repeats, "BROADCAST_ROWS", broadcast_rows)
    ids = [*range(200), *range(0, 200, 3), 2**60, 2**60, -5] + [12] * 500
    spark.createDataFrame(rows(ids), POSTS_SCHEMA).repartition(7).write.parquet(f"{scratch_dir}/t")
    table = spark.read.parquet(f"{scratch_dir}/t")
    copies = repeats.later_copies(table, "post_id")
    assert copies.count() == len(ids) - len(set(ids))
    kept = repeats.without_copies(table, copies, "post_id")
    assert kept.columns == table.columns
    assert sorted((r.post_id, r.text) for r in kept.collect()) == sorted((r[0], r[7]) for r in rows(set(ids)))


def test_added_files_renew_the_list(spark, scratch_dir):
    path = f"{scratch_dir}/posts.parquet"
    spark.createDataFrame([], POSTS_SCHEMA).write.parquet(path)
    assert Inputs(spark, scratch_dir).distinct_posts().count() == 0
    for _ in range(3):
        spark.createDataFrame(rows([1, 2, 2]), POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        assert Counter(r.post_id for r in Inputs(spark, scratch_dir).distinct_posts().collect()) == {1: 1, 2: 1}
