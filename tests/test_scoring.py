"""Scores of whole batches against those of expressions over single words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.scoring import WordTable
from tagpulse.functions.sentiment import SentimentModel


def test_remembered_words_are_few():
    """A worker that meets ever more different words forgets the old ones."""
    table = WordTable({}, [], "but")
    for i in range(0, 400_000, 10_000):
        table.look_up([f"word{j}" for j in range(i, i + 10_000)])
        assert len(table.numbers) == len(table.rows) <= 120_000 and len(table.gaps) <= 120_000


@pytest.mark.parametrize("tables", ["full", "empty"])
def test_batch_scores_equal_word_expressions(spark, tables):
    lexicon = [("good", 1.9), ("bad", -2.5), ("GR8", 3.1), (":)", 2.0), (":D", 2.2), ("meh", -0.3), ("été", 1.0)]
    modifiers = [("not", "negation", -0.74), ("very", "booster", 0.293), ("barely", "dampener", -0.293), ("Meh", "booster", 0.293)]
    if tables == "empty":
        lexicon, modifiers = [], []
    model = SentimentModel.from_tables(spark.createDataFrame(lexicon, "token string, valence double"),
                                       spark.createDataFrame(modifiers, "token string, kind string, scalar double"))
    rng = random.Random(4)
    words = ["good", "GOOD", "bad!", "(Bad)", "gr8", "GR8", ":)", ":D", ":d", "meh", "MEH", "été", "ÉTÉ.", "not", "Not,", "very", "barely", "but", "BUT", "x", "...", "plain", "ß", "!!", "​"]
    lines = [None, "", " ", "!", "but", "BUT good"] + [rng.choice([" ", "\xa0", "\t ", "\x1c"]).join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(500)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").repartition(3)
    got, want = (sorted(map(tuple, x.collect())) for x in (model.score(df), model.sum_up(model.weigh(df), df.columns)))
    assert got == want
    assert got[0][2:] == (None,) * 4

    unknown = model.weigh(df).select("i", F.coalesce(F.array_distinct(F.array_compact("_unknown")), F.array()))
    assert {r.i: r.gaps for r in model.score(df, gaps="gaps").collect()} == {r[0]: r[1] for r in unknown.collect()}
